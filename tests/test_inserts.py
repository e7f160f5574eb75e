"""Inserts that leave columns out, and the staged load's rejects."""

import os

from pyspark.sql import types as T

from keelson.operators.inserts import create_table, insert_rows
from keelson.plans import sales


def test_left_out_columns_take_their_defaults(spark, tmp_path):
    schema = T.StructType.fromDDL("id long, class string, price decimal(10,2), note string")
    create_table(spark, "fares", schema, {"class": "'Economy'", "price": "9.50"}, str(tmp_path / "fares"))
    insert_rows(spark.createDataFrame([(1,), (2,)], "id long"), "fares")
    insert_rows(spark.createDataFrame([("x", None, 3)], "note string, class string, id long"), "fares")
    insert_rows(spark.createDataFrame([(4, "Business", None, "y")], schema), "fares")
    got = sorted((r.id, r["class"], r.price and str(r.price), r.note) for r in spark.table("fares").collect())
    assert got == [(1, "Economy", "9.50", None), (2, "Economy", "9.50", None), (3, None, "9.50", "x"), (4, "Business", None, "y")]
    spark.sql("DROP TABLE fares")


def test_staged_sales_are_inserted_or_rejected(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.01")
    after = sales.sales_staged_load(spark, data, root=str(tmp_path / "load"))
    rejected = spark.read.parquet(str(tmp_path / "load" / "rejected"))
    staged = (spark.read.parquet(f"{data}/row_changes.parquet").where("table_name = 'tmp.sales_import' and op = 'I'")
              .select("source", "seq").distinct().count())
    assert after.count() == spark.read.parquet(f"{data}/sales_snapshot.parquet").count() + staged - rejected.count()
    assert rejected.where("reason is null or good_id is null").count() == 0
