"""Clustering with bounds against a full search over all centroids."""

import hashlib
import math
import random

import pytest

from keelson.llm import centroids

TABLE = "vec_id long, embedding array<float>, cluster string, id int"


def full_search(rows, k, rounds, length):
    """The same clustering in plain Python, every distance computed."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [list(v) for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        members = {}
        for (_, v), (_, j) in zip(kept, assign()):
            members.setdefault(j, []).append(v)
        for j, own in members.items():
            centres[j] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = {j: sum(d for d, c in found if c == j) for _, j in found}
    return sorted((i, j, d, total[j], sum(total.values()), hashlib.sha256(",".join(map(str, centres[j])).encode()).hexdigest())
                  for (i, _), (d, j) in zip(kept, found))


@pytest.mark.parametrize("count, k, length", [(700, 16, 6), (300, 2, 1), (40, 1, 3), (5, 16, 2), (0, 16, 4)])
def test_clusters_match_a_full_search(spark, tmp_path, count, k, length):
    rng = random.Random(count)
    # Made-up vectors on a coarse grid, so that many distances are ties, with copies and broken ones.
    rows = [(i, [rng.randint(-6, 6) / 64 for _ in range(length)]) for i in range(count)]
    rows += [(count + i, rows[0][1]) for i in range(count // 3)] + rows[1:3]
    rows += [(9001, None), (9002, []), (9003, [None] * length), (9004, [float("nan")] * length),
             (9005, [float("inf")] * length), (9006, [0.5] * (length + 1))]
    spark.createDataFrame([(*r, "x", 1) for r in rows], TABLE).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = centroids.embedding_clusters(spark, str(tmp_path), k, 3, length)
    assert sorted(map(tuple, got.collect())) == full_search(rows, k, 3, length)


def test_stored_embeddings(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = centroids.embedding_clusters(spark, sample_dir).collect()
    assert sorted(map(tuple, got)) == full_search([tuple(r) for r in rows], 16, 3, 64)
