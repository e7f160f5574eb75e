"""Applying a row-level change feed to a keyed table.

A feed row carries ``source``, ``table_name``, ``txn_id``, ``seq``,
``commit_ts``, ``op`` (I, U, D) and the row images ``before`` and ``after``.
Each change becomes key events: a *put* of ``after`` under its key (I, U)
and a *removal* of the ``before`` key (D, and U when the key changes). The
state of a key after a feed depends only on its last event, so applying a
feed is an aggregation (the last event per key, partially aggregated
map-side) plus one full outer join with the starting table. Splitting the
feed into seq-ordered batches and applying them in turn gives the same
result, and a replay of already applied changes is filtered out by the
recorded last ``seq`` per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_KEY = ["source", "seq"]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``(source, seq)``; redelivered copies are identical."""
    return changes.dropDuplicates(FEED_KEY)


def tables_like(changes: DataFrame, allow: list[str], ignore: list[str] | None = None,
                col: str = "table_name") -> DataFrame:
    """Changes whose table matches some ``allow`` LIKE pattern and no ``ignore`` one."""
    name = F.col(col)
    keep = F.lit(False)
    for p in allow:
        keep = keep | name.like(p)
    for p in ignore or []:
        keep = keep & ~name.like(p)
    return changes.filter(keep)


def key_events(changes: DataFrame, key: str, extra_keys: list[str] | None = None) -> DataFrame:
    """Key events of the changes.

    Columns: ``extra_keys``, ``key``, ``source``, ``seq``, ``txn_id``,
    ``commit_ts``, ``op``, ``sub`` (0 removal, 1 put, the order within one
    change), ``put`` and ``row`` (the ``after`` image of a put).
    """
    extra = extra_keys or []
    before_k = F.col(f"before.{key}")
    after_k = F.col(f"after.{key}")
    op = F.col("op")
    row_type = changes.schema["after"].dataType
    put = F.when(op.isin("I", "U"), F.struct(
        after_k.alias("_k"), F.lit(1).alias("sub"), F.lit(True).alias("put"), F.col("after").alias("row")))
    removal = F.when((op == "D") | ((op == "U") & ~before_k.eqNullSafe(after_k)), F.struct(
        before_k.alias("_k"), F.lit(0).alias("sub"), F.lit(False).alias("put"),
        F.lit(None).cast(row_type).alias("row")))
    ev = changes.select(*extra, "source", "seq", "txn_id", "commit_ts", "op",
                        F.explode(F.array(removal, put)).alias("e"))
    return (ev.filter(F.col("e").isNotNull() & F.col("e._k").isNotNull())
            .select(*extra, F.col("e._k").alias(key), "source", "seq", "txn_id", "commit_ts", "op",
                    "e.sub", "e.put", "e.row"))


def event_order() -> Column:
    """Order of events within one key: seq order of the publisher's changes."""
    return F.struct("source", "seq", "sub")


def last_events(events: DataFrame, keys: list[str]) -> DataFrame:
    """The last event of each key: ``keys``, ``put``, ``row``, ``last_seq``."""
    return events.groupBy(*keys).agg(
        F.max_by(F.struct("put", "row", "seq"), event_order()).alias("_last")
    ).select(*keys, "_last.put", "_last.row", F.col("_last.seq").alias("last_seq"))


def apply_events(start: DataFrame, events: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Next state of ``start`` (unique on ``keys``) after ``events``.

    A key whose last event is a put holds that put's row; a key whose last
    event is a removal is absent; a key without events keeps its row.
    """
    last = last_events(events, keys)
    s = start.select(*keys, F.lit(True).alias("_s"), *[F.col(c).alias("_s_" + c) for c in value_cols])
    m = s.join(last, keys, "full")
    has_event = F.col("put").isNotNull()
    present = F.when(has_event, F.col("put")).otherwise(F.col("_s").isNotNull())
    return m.filter(present).select(
        *keys, *[F.when(has_event, F.col(f"row.{c}")).otherwise(F.col("_s_" + c)).alias(c)
                 for c in value_cols])


def apply_changes(start: DataFrame, changes: DataFrame, key: str, value_cols: list[str],
                  extra_keys: list[str] | None = None) -> DataFrame:
    """Next state of a keyed table after a batch of (distinct) changes."""
    extra = extra_keys or []
    return apply_events(start, key_events(changes, key, extra), extra + [key], value_cols)


def events_with_prior_state(start: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """Each event with whether its key was present just before it.

    Adds ``was_present`` and ``live_since_seq`` (seq of the put that made the
    key present, null when it comes from ``start``). The window runs per
    key; keys are row identities, so no single key is hot.
    """
    in_start = start.select(*keys).distinct().withColumn("_in_start", F.lit(True))
    w = Window.partitionBy(*keys).orderBy("source", "seq", "sub")
    ev = events.join(in_start, keys, "left")
    prev_put = F.lag("put").over(w)
    prev_seq = F.lag("seq").over(w)
    first = F.row_number().over(w) == 1
    ev = ev.withColumn("_first", first).withColumn("_prev_put", prev_put).withColumn("_prev_seq", prev_seq)
    was = F.when(F.col("_first"), F.coalesce(F.col("_in_start"), F.lit(False))).otherwise(F.col("_prev_put"))
    since = F.when(~F.col("_first") & F.col("_prev_put"), F.col("_prev_seq"))
    return (ev.withColumn("was_present", was).withColumn("live_since_seq", since)
            .drop("_first", "_prev_put", "_prev_seq", "_in_start"))
