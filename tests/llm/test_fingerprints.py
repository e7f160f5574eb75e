"""Blocks of fingerprints: every near pair meets in one, and few others do."""

import random

from pyspark.sql import functions as F

from keelson.llm import decontaminate


def test_blocks_meet_for_near_fingerprints_and_hardly_for_others(spark):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    near = []
    for p in prints:
        flips = sum(1 << k for k in rng.sample(range(63), decontaminate.RADIUS))
        near.append(p ^ flips)
    left = spark.createDataFrame(list(enumerate(near)), "i long, p long").select("i", F.explode(decontaminate.blocks(F.col("p"))).alias("b"))
    right = (spark.createDataFrame(list(enumerate(prints)), "j long, p long").select("j", F.explode(decontaminate.blocks(F.col("p"))).alias("b"))
             .select("j", "b.block", F.explode(decontaminate.near_values(F.col("b.value"))).alias("value")))
    pairs = left.select("i", "b.*").join(right, ["block", "value"]).select("i", "j").distinct()
    assert pairs.where("i = j").count() == len(prints)
    assert pairs.count() < 0.06 * len(prints) ** 2  # a third of all pairs would meet in blocks of eight bits
