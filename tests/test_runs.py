"""Runs and gaps against a plain scan, with runs that cross bucket borders."""

import random

import pytest

from keelson.operators.runs import consecutive_runs, gaps_between


@pytest.mark.parametrize("bucket", [4, 64, 1 << 20])
def test_runs_and_gaps(spark, bucket):
    rng = random.Random(bucket)
    values = {name: sorted(rng.sample(range(-100, 900), n)) for name, n in (("sparse", 100), ("dense", 900), ("one", 1))}
    values["all"] = list(range(-5, 70))
    runs, gaps = set(), set()
    for name, own in values.items():
        first = own[0]
        for a, b in zip(own, own[1:] + [None]):
            if b != a + 1:
                runs.add((name, first, a))
                if b is not None:
                    gaps.add((name, a + 1, b - 1))
                first = b
    rows = [(name, v) for name, own in values.items() for v in own] + [("all", 3), ("one", None)]
    found = consecutive_runs(spark.createDataFrame(rows, "name string, v long"), ["name"], "v", bucket)
    assert sorted(map(tuple, found.collect())) == sorted(runs)
    assert sorted(map(tuple, gaps_between(found, ["name"], bucket).collect())) == sorted(gaps)


def test_values_are_read_once(spark):
    runs = consecutive_runs(spark.range(5, 40).selectExpr("'a' AS g", "id AS v"), ["g"], "v", 16)
    assert runs._jdf.queryExecution().executedPlan().toString().count(" Range (") == 1
    assert [tuple(r) for r in runs.collect()] == [("a", 5, 39)]
