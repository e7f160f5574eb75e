"""Continuous routing of system-log events into per-destination, per-day folders.

The stream is stateless: each micro-batch routes its events by the same
rules as the batch job and appends them to a Parquet sink partitioned by
``destination`` and ``day`` (the UTC date of ``ts``). Late events simply
land under their own day. The sink's commit log records which files each
batch wrote, so a batch replayed after a restart replaces nothing and adds
nothing twice, and readers of the sink only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.syslog import COLUMNS, route
from keelson.session import run_dir
from keelson.sources.tables import table_path
from keelson.streaming.files import stream_table

ROUTED_COLUMNS = ["destination", "day", *COLUMNS]


def routed_with_day(events: DataFrame) -> DataFrame:
    return route(events).withColumn("day", F.to_date("ts"))


def stored_routes(spark: SparkSession, path: str) -> DataFrame:
    """The routed rows stored at ``path``, columns in their stored order."""
    return spark.read.parquet(path).select(
        "destination", F.col("day").cast("date").alias("day"), *COLUMNS)


def syslog_stream_routing(spark: SparkSession, data_dir: str, root: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Route the system log as a stream; return everything stored once the input is read."""
    root = root or run_dir(spark, "syslog_stream_routing")
    stream_table(spark, table_path(data_dir, "syslog"), lambda events: (
        routed_with_day(events).writeStream.format("parquet").outputMode("append")
        .partitionBy("destination", "day").option("path", f"{root}/routes")), f"{root}/checkpoint", files_per_batch, COLUMNS)
    return stored_routes(spark, f"{root}/routes")


SYSLOG_STREAM_ROUTING_SQL = """
SELECT destination, CAST(ts AS DATE) AS day, ts, host, program, facility, severity, message FROM (
  SELECT 'critical' AS destination, * FROM syslog WHERE severity <= 2
  UNION ALL SELECT 'web', * FROM syslog WHERE facility = 'local6')
"""
