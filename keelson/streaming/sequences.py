"""Streaming port-knock detection: given ports hit in order by one source within a time limit.

Knocks (kernel firewall events with ``SRC=`` and ``DPT=``) belong to their
source, (host, src). Most sources knock once or twice, so
``applyInPandasWithState`` handles them by the slot that their hash falls in:
a batch calls the state function once for each of ``SLOTS`` slots, however
many sources it holds. A slot's state holds the knocks not yet decided,
de-duplicated by whole event (a repeated row counts once). A knock at ``ts``
is decided once the watermark passes ``ts + within``: every knock that could
follow it in a match is known by then, so whether it starts a match (the next
knocks of its source in (ts, port) order hit the given ports in order, the
last within ``within`` of it) is final. Decided knocks leave the state, so it
only spans the watermark delay plus the time limit. A knock that belongs to a
match already found is marked and begins no other.

Knocks still undecided when a bounded input ends are decided from the
table's last delay + limit of events with the batch rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keelson.plans.syslog import (COLUMNS, DEFAULT_PORTS, KNOCK_DPT, KNOCK_SRC, knocks, match_knocks)
from keelson.session import run_dir
from keelson.sources.tables import read_table, table_path
from keelson.streaming.files import join_on_keys, stream_table
from keelson.streaming.windows import _seconds

MATCH_SCHEMA = "host string, src string, first_us long, last_us long"
STATE_SCHEMA = "host array<string>, src array<string>, ts_us array<long>, port array<int>, row array<string>, used array<boolean>"
STATE_COLUMNS = {"host": "object", "src": "object", "ts_us": "int64", "port": "int64", "row": "object", "used": "bool"}
SLOTS = 256  # part of what a checkpoint means: the state of a source stays in its slot


def matcher(ports: list[int], within_us: int):
    """The state function of one slot of (host, src) groups for ``applyInPandasWithState``.

    The state holds the knocks that may still begin a match; those ``used``
    belong to a match already found.
    """
    n = len(ports)

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        stored = state.get if state.exists else [[]] * len(STATE_COLUMNS)
        parts = [pd.DataFrame({c: pd.Series(v, dtype=t) for (c, t), v in zip(STATE_COLUMNS.items(), stored)})]
        if not state.hasTimedOut:
            parts.extend(f.assign(used=False)[list(STATE_COLUMNS)].astype(STATE_COLUMNS) for f in frames)
        knocks = pd.concat(parts, ignore_index=True).drop_duplicates(["host", "src", "ts_us", "row"])
        source = knocks.groupby(["host", "src"], dropna=False, sort=False).ngroup()
        knocks = knocks.assign(source=source).sort_values(["source", "ts_us", "port"], kind="mergesort", ignore_index=True)
        source, ts, port, used = (knocks[c].to_numpy(copy=True) for c in ("source", "ts_us", "port", "used"))
        decided = ts + within_us < state.getCurrentWatermarkMs() * 1000
        places = max(0, len(ts) - n + 1)
        last = slice(n - 1, n - 1 + places)
        fits = decided[:places] & (source[last] == source[:places]) & (ts[last] - ts[:places] <= within_us)
        for i, wanted in enumerate(ports):
            fits &= port[i:i + places] == wanted
        starts = []
        for start in np.flatnonzero(fits):
            if not used[start]:
                used[start:start + n] = True
                starts.append(start)
        rest = knocks.assign(used=used)[~decided]
        if len(rest):
            state.update(tuple(rest[c].tolist() for c in STATE_COLUMNS))
            state.setTimeoutTimestamp((int(rest["ts_us"].min()) + within_us) // 1000 + 1)
        elif state.exists:
            state.remove()
        if starts:
            begin = knocks.iloc[starts]
            yield pd.DataFrame({"host": begin["host"].array, "src": begin["src"].array, "first_us": begin["ts_us"].array,
                                "last_us": ts[np.array(starts) + n - 1]})

    return step


def knock_events(events: DataFrame) -> DataFrame:
    """Knock rows with their source, port and a text of the whole event for de-duplication."""
    is_knock = ((F.col("program") == "kernel") & F.col("message").rlike(KNOCK_SRC)
                & F.col("message").rlike(KNOCK_DPT))
    whole = F.to_json(F.struct("program", "facility", "severity", "message"))
    return events.filter(is_knock).select(
        "ts", "host", F.regexp_extract("message", KNOCK_SRC, 1).alias("src"),
        F.regexp_extract("message", KNOCK_DPT, 1).cast("int").alias("port"),
        F.unix_micros("ts").alias("ts_us"), whole.alias("row"))


def stream_sequence_match(spark: SparkSession, data_dir: str, ports: list[int] | None = None,
                          within: int = 10, delay: str = "3 hours", root: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Detect knock sequences on the system log read as a stream; return all matches once read."""
    seq = ports or DEFAULT_PORTS
    root = root or run_dir(spark, "stream_sequence_match")
    within_us = within * 1_000_000

    def found(events: DataFrame) -> DataFrame:
        timed = events.filter(F.col("ts").isNotNull()).withWatermark("ts", delay)
        slotted = knock_events(timed).withColumn("slot", F.pmod(F.xxhash64("host", "src"), F.lit(SLOTS)))
        return slotted.groupBy("slot").applyInPandasWithState(
            matcher(seq, within_us), MATCH_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)

    stream_table(spark, table_path(data_dir, "syslog"), lambda events: (
        found(events).writeStream.format("parquet").outputMode("append").option("path", f"{root}/matches")),
        f"{root}/checkpoint", files_per_batch, COLUMNS)
    emitted = spark.read.schema(MATCH_SCHEMA).parquet(f"{root}/matches").select(
        "host", "src", F.timestamp_micros("first_us").alias("first_ts"),
        F.timestamp_micros("last_us").alias("last_ts"))
    table = read_table(spark, data_dir, "syslog", COLUMNS)
    last = table.agg(F.max("ts")).first()[0]
    if last is None:
        return emitted
    start = F.lit(last) - F.expr(f"INTERVAL {_seconds(delay) + within + 1} SECONDS")
    # Where a match reaches into the tail, the tail begins with it, so that its knocks are not used again.
    reaching = (emitted.filter(F.col("last_ts") >= start).groupBy(F.col("host").alias("h"), F.col("src").alias("s"))
                .agg(F.max("first_ts").alias("begin")))
    tail = knocks(table.filter(F.col("ts") >= F.lit(last) - F.expr(f"INTERVAL {_seconds(delay) + 2 * within + 1} SECONDS")))
    tail = tail.join(reaching, F.col("host").eqNullSafe(F.col("h")) & (F.col("src") == F.col("s")), "left").filter(
        F.col("ts") >= F.coalesce("begin", start)).select("ts", "host", "src", "port")
    pending = match_knocks(tail, seq, within)
    return emitted.unionByName(join_on_keys(pending, emitted, ["host", "src", "first_ts"], "left_anti"))
