"""Reading the stored Parquet tables a job works on.

Each table lives at ``<data_dir>/<name>.parquet``. Readers select only the
columns a job needs so the Parquet scan prunes the rest, and leave filters
to Catalyst so they reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OPERATIONAL_TABLES = (
    "access_log", "segments", "goods", "goods_prices", "sales_snapshot",
    "row_changes", "syslog", "server_log", "lock_samples", "metrics",
    "txn_log", "cluster_status",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               cols: list[str] | None = None) -> DataFrame:
    """Scan one table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*cols) if cols else df
