"""Runs of consecutive integers (islands) and the gaps between them.

The classic ``value - row_number()`` trick needs a window over a whole
group, and one publisher can hold a third of all rows. Here values are cut
into fixed buckets (``value div bucket``) and runs found per (group, bucket).
Only a run that touches its bucket's border can go on in the next bucket, so
a second pass joins those alone: two rows per bucket at most, however many
gaps a group has. Gaps are found the same way: inside a bucket from its own
runs, and across buckets from one row for each of them.

Group columns must not be null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 1 << 20


def merged_runs(runs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Join runs (``group_cols``, first, last) that follow each other without a gap; none may overlap."""
    order = Window.partitionBy(*group_cols).orderBy("first")
    new = F.coalesce(F.lag("last").over(order) + 1 != F.col("first"), F.lit(True))
    numbered = runs.withColumn("_new", new.cast("long")).withColumn("_run", F.sum("_new").over(order))
    return numbered.groupBy(*group_cols, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def consecutive_runs(df: DataFrame, group_cols: list[str], value_col: str, bucket: int = BUCKET) -> DataFrame:
    """Maximal runs of consecutive distinct values: ``group_cols``, first, last. Null values are left out."""
    vals = df.select(*group_cols, F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    vals = vals.withColumn("_b", F.floor(F.col("_v") / bucket))
    w = Window.partitionBy(*group_cols, "_b").orderBy("_v")
    local = (vals.withColumn("_grp", F.col("_v") - F.row_number().over(w))
             .groupBy(*group_cols, "_b", "_grp")
             .agg(F.min("_v").alias("first"), F.max("_v").alias("last")))
    at_border = (F.col("first") == F.col("_b") * bucket) | (F.col("last") == (F.col("_b") + 1) * bucket - 1)
    # Runs inside a bucket stay in a group of their own bucket, so the values are read and grouped once for both kinds.
    kinds = local.select(*group_cols, "first", "last", F.when(~at_border, F.col("_b")).alias("_inside"))
    return merged_runs(kinds, [*group_cols, "_inside"]).drop("_inside")


def gaps_between(runs: DataFrame, group_cols: list[str], bucket: int = BUCKET) -> DataFrame:
    """Missing runs between neighbouring runs: ``group_cols``, first, last."""
    placed = runs.withColumn("_b", F.floor(F.col("first") / bucket))
    following = (placed.groupBy(*group_cols, "_b").agg(F.min("first").alias("_first"))
                 .withColumn("_after", F.lead("_first").over(Window.partitionBy(*group_cols).orderBy("_b"))).drop("_first"))
    inside = F.lead("first").over(Window.partitionBy(*group_cols, "_b").orderBy("first"))
    after = (placed.withColumn("_inside", inside).join(following, [*group_cols, "_b"])
             .withColumn("_next", F.coalesce("_inside", "_after")))
    return (after.filter(F.col("_next").isNotNull())
            .select(*group_cols, (F.col("last") + 1).alias("first"), (F.col("_next") - 1).alias("last")))
