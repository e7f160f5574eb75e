"""Range joins expressed as equi-joins.

Longest-prefix match of addresses against CIDR blocks: each address is
paired with the handful of distinct prefix lengths in the block table (a
bounded, parameter-sized list), so the join is an equality on
``(prefix, address >> (32 - prefix))`` against the broadcast block table;
no address is compared with every block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def longest_prefix_match(df: DataFrame, addr_col: str, blocks: DataFrame,
                         key_cols: list[str] | None = None) -> DataFrame:
    """Add ``subnet`` and ``prefix`` of the most specific block holding ``addr_col``.

    ``blocks`` has ``subnet``, ``prefix``, ``network`` and is small by
    construction (it comes from a parameter list). Rows matching no block,
    or with a null address, keep null ``subnet`` and ``prefix``. Rows of
    ``df`` must be unique on ``key_cols`` (default: all its columns).
    """
    prefixes = sorted({r["prefix"] for r in blocks.select("prefix").distinct().collect()})
    keyed = blocks.select(
        F.col("prefix").alias("_p"),
        F.expr("shiftright(network, 32 - prefix)").alias("_k"),
        F.col("subnet").alias("_subnet"))
    keys = key_cols or df.columns
    candidates = (df.withColumn("_p", F.explode(F.array(*[F.lit(p) for p in prefixes])))
                  .withColumn("_k", F.expr(f"shiftright(`{addr_col}`, 32 - _p)")))
    hits = candidates.join(F.broadcast(keyed), ["_p", "_k"], "left")
    best = hits.groupBy(*keys).agg(
        F.max_by(F.col("_subnet"), F.when(F.col("_subnet").isNotNull(), F.col("_p"))).alias("subnet"),
        F.max(F.when(F.col("_subnet").isNotNull(), F.col("_p"))).alias("prefix"))
    return best
