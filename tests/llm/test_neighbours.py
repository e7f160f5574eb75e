"""The graph search against brute force."""

import math
import random

from keelson.llm import neighbours

TABLE = "vec_id long, embedding array<float>, length string, shard int"


def brute_force(rows, k, every):
    good = sorted({(i, tuple(v)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)})
    return {i: sorted((math.dist(v, w), j) for j, w in good if j != i and len(w) == len(v))[:k] for i, v in good if i % every == 0}


def answers(frame):
    found = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


def test_stored_embeddings_recall(spark, data_root):
    path = f"{data_root}/sf0.1"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()]
    true, found = brute_force(rows, 10, 100), answers(neighbours.embedding_neighbours(spark, path))
    assert true.keys() == found.keys()
    hits = sum(len({j for _, j in true[q]} & {j for _, j in found[q]}) for q in true)
    assert hits >= 0.97 * sum(map(len, true.values()))
    assert all(math.isclose(s, math.dist(dict(rows)[q], dict(rows)[j]), rel_tol=1e-12) for q in found for s, j in found[q])


def test_copies_ties_and_broken_vectors(spark, tmp_path):
    rng = random.Random(3)
    # Made-up vectors: a third are copies of one, others lie on a grid with many ties.
    rows = [(i, [float(rng.randint(-3, 3)) for _ in range(3)]) for i in range(400)]
    rows += [(400 + i, [1.0, 2.0, 3.0]) for i in range(200)] + rows[100:102]
    rows += [(1000, None), (1100, []), (1200, [None] * 3), (1300, [float("nan")] * 3), (1400, [float("inf"), 0.0, 0.0]),
             (1500, [0.0] * 3), (1600, [1.0, 2.0]), (1601, [1.0, 2.5]), (1700, [7.0] * 5), (1801, [1e30, 0.0, 0.0])]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], TABLE).repartition(3)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    found, true = answers(neighbours.embedding_neighbours(spark, str(tmp_path))), brute_force(rows, 10, 100)
    assert found == {q: near for q, near in true.items() if near}
    # Many small shards and blocks of queries give the same.
    vectors = frame.selectExpr("vec_id as id", "embedding as vector", "length")
    index = neighbours.build_index(vectors, 50)
    assert index.select("shard").distinct().count() > 10
    assert answers(neighbours.search(index, vectors.where("id % 100 = 0"), 10)) == found


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "id long, vector array<float>")
    assert neighbours.search(neighbours.build_index(empty), empty, 10).count() == 0
