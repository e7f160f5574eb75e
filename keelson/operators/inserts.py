"""Inserting rows that leave columns out.

A table's defaults are stored with its schema in the catalog. An insert names
the columns it brings; Spark fills every other column with its default, or
with null where none is set. A null that a row brings stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def create_table(spark: SparkSession, name: str, schema: T.StructType, defaults: dict[str, str], location: str) -> None:
    """Create an empty table at ``location``; ``defaults`` maps columns to constant SQL expressions."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
                        for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{location}'")


def insert_rows(rows: DataFrame, name: str) -> None:
    """Append ``rows``, which may have any of the table's columns in any order."""
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)
