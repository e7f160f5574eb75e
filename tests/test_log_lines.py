"""Text logs: line numbers across splits, and access reports over text files."""

import gzip
import os
import random

import pytest

from keelson.plans import access


@pytest.fixture
def small_splits(spark):
    """Read files in pieces of 2,000 bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("2000b", "100b")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_empty_quoted_field_is_not_null(spark):
    # Made-up requests.
    line = '1.2.3.4 - - [02/Mar/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 5 "" "agent"'
    ends = {1: "", 2: ' ""', 3: ' "-"', 4: ' "10.0.0.1, \\"x\\""'}
    lines = spark.createDataFrame([("f", n, line + end) for n, end in ends.items()], "file string, line_no long, value string")
    got = {r.line_no: (r.forwarded_for, r.referrer) for r in access.parse_access_lines(lines).collect()}
    assert got == {1: (None, ""), 2: ("", ""), 3: (None, ""), 4: ('10.0.0.1, "x"', "")}


def test_counting_reports_shuffle_no_raw_text(spark, data_root):
    counts = access.top_clients(spark, os.path.join(data_root, "odd"))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    first = plan[plan.index("Aggregate [file"):].splitlines()[0]
    assert "ip" in first and not any(name in first for name in ("value", "url", "agent", "referrer"))
