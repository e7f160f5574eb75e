"""Order reports over the shared ``orders`` and ``lineitem`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_table


def order_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct order, the number of its line items (0 for none).

    The correlated ``COUNT(*)`` per order is decorrelated into one grouped
    count of line items (partially aggregated before the shuffle) joined
    back to the distinct orders.
    """
    orders = read_table(spark, data_dir, "orders", ["o_orderkey"]).distinct()
    lines = (read_table(spark, data_dir, "lineitem", ["l_orderkey"])
             .groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count(F.lit(1)).alias("lines")))
    return orders.join(lines, "o_orderkey", "left").select("o_orderkey", F.coalesce("lines", F.lit(0)).alias("lines"))


ORDER_LINE_COUNTS_SQL = """
SELECT o.o_orderkey, (SELECT count(*) FROM lineitem l WHERE l.l_orderkey = o.o_orderkey) AS lines
FROM (SELECT DISTINCT o_orderkey FROM orders) o
"""
