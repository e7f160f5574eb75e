"""Exact percentiles against a plain sort."""

import math
import random

import pytest

from keelson.plans.loadtest import exact_percentile


@pytest.mark.parametrize("percent, steps", [(50, 1), (95, 4096), (100, 3), (1, 16)])
def test_percentiles_match_a_sort(spark, percent, steps):
    rng = random.Random(percent)
    groups = {"spread": [rng.lognormvariate(3, 2) for _ in range(900)], "few": [0.0, 2.5, 2.5, 8.0], "same": [7.0] * 50,
              "signed": [rng.gauss(0, 5) for _ in range(300)] + [0.0], "one": [1e-300], "wide": [1e-9, 1e9, 5.0, -1e9]}
    rows = [(name, v) for name, own in groups.items() for v in own] + [("few", None), ("none", None)]
    got = exact_percentile(spark.createDataFrame(rows, "name string, v double"), ["name"], "v", percent, steps)
    assert dict(map(tuple, got.collect())) == {
        name: sorted(own)[math.ceil(len(own) * percent / 100) - 1] for name, own in groups.items()}
