"""Streaming rate limit: pass at most ``burst`` events per source and window, count the rest.

A source is (host, program); windows are aligned intervals of ``width`` on
``ts``. Most windows hold an event or two, so ``applyInPandasWithState``
handles them by the slot that their hash falls in: a batch calls the state
function once for each of ``SLOTS`` slots, however many windows it touches.
A slot's state holds the running event count of each open window and at most
``burst`` of its events, the earliest by ``ts`` seen so far, so state stays
bounded however busy one source is. When the watermark passes a window's end,
its kept events are written downstream as the passed events of that window,
each carrying the window's total, and leave the state. A late event (within
the watermark delay) still competes for its window's places by ``ts``.

The report per (source, window) (events, passed, suppressed) is an
aggregation over the passed events. Windows still open when a bounded
input ends are completed from the table's last delay + width of events
with the batch rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keelson.plans.syslog import COLUMNS, passed_events
from keelson.session import run_dir
from keelson.sources.tables import read_table, table_path
from keelson.streaming.files import join_on_keys, stream_table
from keelson.streaming.windows import _seconds

KEY = ["host", "program", "window_us"]
FIELDS = ["ts_us", "facility", "severity", "message"]
PASSED_SCHEMA = ("host string, program string, window_us long, events long, ts_us long, "
                 "facility string, severity int, message string")
STATE_SCHEMA = ("host array<string>, program array<string>, window_us array<long>, events array<long>, ts_us array<long>, "
                "facility array<string>, severity array<int>, message array<string>")
COLUMN_TYPES = {"window_us": "int64", "events": "int64", "ts_us": "int64", "severity": "Int32"}
SLOTS = 256  # part of what a checkpoint means: the state of a window stays in its slot
PASSED_COLUMNS = ["host", "program", "window_us", "events", *FIELDS]
REPORT_COLUMNS = ["host", "program", "window_start", "events", "passed", "suppressed"]


def _typed(columns: dict) -> pd.DataFrame:
    return pd.DataFrame({c: pd.Series(v, dtype=COLUMN_TYPES.get(c, "object")) for c, v in columns.items()})


def _keep_earliest(kept: pd.DataFrame, new: pd.DataFrame, burst: int) -> pd.DataFrame:
    """The earliest ``burst`` events of each window, each with the events counted so far in its window.

    ``kept`` has the counts up to now; each row of ``new`` is one more event.
    """
    rows = pd.concat([kept, new.assign(events=0)[list(kept.columns)].astype(kept.dtypes)], ignore_index=True)
    added = pd.Series(np.arange(len(rows)) >= len(kept))
    window = rows.groupby(KEY, dropna=False, sort=False).ngroup()
    rows["events"] = rows["events"].groupby(window).transform("max") + added.groupby(window).transform("sum")
    full = window.groupby(window).transform("size") > burst
    if not full.any():
        return rows
    busy = rows[full].sort_values(FIELDS, kind="mergesort", na_position="last")
    return pd.concat([rows[~full], busy[busy.groupby(window[busy.index]).cumcount() < burst]], ignore_index=True)


def limiter(burst: int, width_us: int):
    """The state function of one slot of (source, window) groups for ``applyInPandasWithState``."""
    names = PASSED_COLUMNS

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = _typed(dict(zip(names, state.get if state.exists else [[]] * len(names))))
        if not state.hasTimedOut:
            for frame in frames:
                kept = _keep_earliest(kept, frame, burst)
        ended = kept["window_us"] + width_us <= state.getCurrentWatermarkMs() * 1000
        still_open = kept[~ended]
        if len(still_open):
            state.update(tuple([None if pd.isna(v) else v for v in still_open[c].tolist()] for c in names))
            state.setTimeoutTimestamp((int(still_open["window_us"].min()) + width_us) // 1000)
        elif state.exists:
            state.remove()
        if ended.any():
            yield kept[ended]

    return step


def limit_report(passed: DataFrame) -> DataFrame:
    """(source, window) totals from passed events that carry their window's event count."""
    agg = passed.groupBy("host", "program", "window_start").agg(
        F.max("events").alias("events"), F.count(F.lit(1)).alias("passed"))
    return agg.select(*REPORT_COLUMNS[:5], (F.col("events") - F.col("passed")).alias("suppressed"))


def _batch_report(events: DataFrame, burst: int, width: str) -> DataFrame:
    w = F.window("ts", width)
    counted = events.groupBy("host", "program", w.alias("w")).agg(F.count(F.lit(1)).alias("events"))
    cap = F.least("events", F.lit(burst).cast("bigint"))
    return counted.select("host", "program", F.col("w.start").alias("window_start"), "events",
                          cap.alias("passed"), (F.col("events") - cap).alias("suppressed"))


def stream_rate_limit(spark: SparkSession, data_dir: str, burst: int = 1000, width: str = "30 seconds",
                      delay: str = "3 hours", root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Rate-limit the system log as a stream; return the per-window report once the input is read.

    Passed events are stored in ``<root>/passed``; those of windows still
    open at the end of the input in ``<root>/passed_tail``.
    """
    root = root or run_dir(spark, "stream_rate_limit")
    width_us = _seconds(width) * 1_000_000

    def limited(events: DataFrame) -> DataFrame:
        return (events.filter(F.col("ts").isNotNull()).withWatermark("ts", delay)
                .select("host", "program", F.col("ts"),
                        (F.floor(F.unix_micros("ts") / width_us) * width_us).cast("bigint").alias("window_us"),
                        F.unix_micros("ts").alias("ts_us"), "facility", "severity", "message")
                .withColumn("slot", F.pmod(F.xxhash64(*KEY), F.lit(SLOTS))).groupBy("slot").applyInPandasWithState(
                    limiter(burst, width_us), PASSED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))

    stream_table(spark, table_path(data_dir, "syslog"), lambda events: (
        limited(events).writeStream.format("parquet").outputMode("append").option("path", f"{root}/passed")),
        f"{root}/checkpoint", files_per_batch, COLUMNS)
    passed = spark.read.schema(PASSED_SCHEMA).parquet(f"{root}/passed").select(
        "host", "program", F.timestamp_micros("window_us").alias("window_start"), "events",
        F.timestamp_micros("ts_us").alias("ts"), "facility", "severity", "message")
    emitted = limit_report(passed)
    table = read_table(spark, data_dir, "syslog", COLUMNS)
    last = table.agg(F.max("ts")).first()[0]
    if last is None:
        return emitted
    horizon = _seconds(delay) + _seconds(width)
    tail = table.filter(F.col("ts") >= F.lit(last) - F.expr(f"INTERVAL {horizon} SECONDS"))
    keys = ["host", "program", "window_start"]
    pending = _batch_report(tail, burst, width)
    lo = pending.agg(F.min("window_start")).first()[0]
    done = emitted.filter(F.col("window_start") >= F.lit(lo))
    open_windows = join_on_keys(pending, done, keys, "left_anti")
    tail_events = passed_events(tail, burst, width).withColumn("window_start", F.window("ts", width).start)
    tail_passed = join_on_keys(tail_events, open_windows, keys, "left_semi")
    tail_passed.write.mode("errorifexists").parquet(f"{root}/passed_tail")
    return emitted.unionByName(open_windows).select(*REPORT_COLUMNS)
