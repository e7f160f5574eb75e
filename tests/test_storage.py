"""Stored layouts: schema widening, compaction, export and restore, range copies, lookups, migration."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from keelson.operators.quality import same_multiset
from keelson.plans import segments


def test_same_multiset_counts_repeats_and_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "x"), (1, None), (1, None)], "k int, v string")
    c = spark.createDataFrame([(2, "x"), (1, None)], "k int, v string")
    assert same_multiset(a, b)
    assert not same_multiset(a, c)


def _tables(spark, data):
    rows = [(i, f"name {i % 7}", None if i % 5 == 0 else float(i)) for i in range(2_500)]
    rows += rows[:10]
    spark.createDataFrame(rows, "id long, name string, score double").repartition(37) \
        .write.parquet(f"{data}/row_changes.parquet")
    spark.createDataFrame([(1, "a")], "goods_id long, good_name string").write.parquet(f"{data}/goods.parquet")


def test_migration_keeps_the_old_table_and_checks_rejects(spark, data_root, tmp_path):
    data = os.path.join(data_root, "odd")
    segments.segments_partition_migration(spark, data, str(tmp_path / "migration"))
    other = spark.newSession()
    assert same_multiset(other.table("segments_old").select(*segments.COLUMNS), segments.segments(other, data))
    assert other.table("segments").where("fare_conditions = 'Economy'").count() > 0
    before = other.sql("SHOW CREATE TABLE segments").first()[0]
    report = segments.storage_report(spark, data)
    assert report.count() == 3 and other.sql("SHOW CREATE TABLE segments").first()[0] == before
    migration = segments.Migration(spark, str(tmp_path / "other"))
    source = segments.segments(spark, data)
    with pytest.raises(ValueError, match="differs"):
        migration.verify(source, source.where("fare_conditions = 'Economy'"))
