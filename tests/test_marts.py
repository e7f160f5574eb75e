"""Laws of mart maintenance and the exact trigger replay."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelson.plans import replication, sales
from tests.oracle import spark_rows


def trigger_model(start: dict, legs: list) -> dict:
    """Row-by-row model of the summary trigger: legs are (name, kind, amount) in order."""
    mart = dict(start)
    for name, kind, amount in legs:
        if name in mart and mart[name] is None:
            continue  # a null total stays null
        if kind == "ins":
            mart[name] = mart.get(name, Decimal(0)) + amount if name in mart else amount
        elif kind == "del":
            if name in mart:
                mart[name] -= -amount
                if mart[name] <= 0:
                    del mart[name]
        elif name in mart:
            mart[name] += amount
    return mart


def _sale(i, good, qty):
    return (i, good, qty, dt.datetime(2026, 3, 1))


def _feed(spark, rows):
    schema = ("source string, table_name string, txn_id long, seq long, commit_ts timestamp, op string, "
              "before struct<sales_id:long,good_id:long,sales_qty:int,sold_at:timestamp>, "
              "after struct<sales_id:long,good_id:long,sales_qty:int,sold_at:timestamp>")
    out = []
    for seq, (op, before, after) in enumerate(rows, start=1):
        out.append(("p_main", "public.sales", seq, seq, dt.datetime(2026, 3, 10, 0, 0, seq), op, before, after))
    return spark.createDataFrame(out, schema)


def test_replica_same_for_any_batching_and_resumes(spark, data_root, tmp_path):
    path = os.path.join(data_root, "odd")
    one = spark_rows(replication.replica_apply(spark, path, str(tmp_path / "r1"), batches=1))
    root = str(tmp_path / "r2")
    many = spark_rows(replication.replica_apply(spark, path, root, batches=4))
    assert one == many
    # Running again over the same folder resumes from the recorded positions.
    again = spark_rows(replication.replica_apply(spark, path, root, batches=4))
    assert again == one
