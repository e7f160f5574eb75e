"""Exact k-means over whole-number vectors, skipping most distances by bounds.

Every vector keeps, from one assignment to the next, the number of its
nearest and of its second-nearest centroid, an upper bound for the distance
to the first and a lower bound for all others. Bounds grow and shrink with
the way the centroids have moved. A vector whose bounds leave no doubt stays
where it is. For any other, the search starts at the closer of its two
remembered centroids and goes through that centroid's neighbours, sorted by
distance, within a ball that shrinks with each nearer centroid found. Those
that the ball leaves are compared by exact squared distances in whole
numbers, ties going to the smaller number, so results equal a full search.

Bounds are floating-point numbers with a margin wider than their error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

MARGIN = 1e-9
LARGEST = 2**26  # squared distances of up to 500 components of this size fit 64 bits
STATE = {"cluster": pa.int32(), "second": pa.int32(), "upper": pa.float64(), "lower": pa.float64()}


def squared(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gap = vectors - centre
    return np.einsum("ij,ij->i", gap, gap)


def nearest(vectors: np.ndarray, state: dict[str, np.ndarray], centres: np.ndarray, moved: np.ndarray) -> dict[str, np.ndarray]:
    """The state of ``vectors`` after the centroids have moved by ``moved`` to ``centres``."""
    first, second = state["cluster"].copy(), state["second"].copy()
    upper, lower = state["upper"] + moved[first], state["lower"].copy()
    if len(centres) > 1:
        far = np.sort(moved)[-2:]
        lower -= np.where(moved[first] == far[1], np.where((moved == far[1]).sum() > 1, far[1], far[0]), far[1])
    between = np.sqrt(((centres[:, None] - centres[None]).astype(float) ** 2).sum(2))
    order = np.argsort(between, axis=1, kind="stable")
    alone = np.where(np.eye(len(centres), dtype=bool), np.inf, between).min(1) / 2
    sure = np.maximum(lower, alone[first]) * (1 - MARGIN)
    unsure = np.flatnonzero(upper * (1 + MARGIN) >= sure)
    exact = np.sqrt(squared(vectors[unsure], centres[first[unsure]]))
    upper[unsure] = exact
    unsure = unsure[exact * (1 + MARGIN) >= sure[unsure]]

    other = squared(vectors[unsure], centres[second[unsure]])
    start = np.where(other < squared(vectors[unsure], centres[first[unsure]]), second[unsure], first[unsure])
    for centre in np.unique(start).tolist():
        rows = unsure[start == centre]
        own = vectors[rows]
        best = squared(own, centres[centre])
        radius = np.sqrt(best)
        number = np.full(len(rows), centre)
        next_best, next_number = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), centre)
        remembered = np.where(first[rows] == centre, second[rows], first[rows])
        ball = np.where(remembered == centre, np.inf, radius + np.sqrt(squared(own, centres[remembered])))
        for candidate in order[centre].tolist():
            if candidate == centre:
                continue
            inside = np.flatnonzero(between[centre, candidate] <= ball * (1 + MARGIN))
            if not len(inside):
                break  # later neighbours are farther still
            distance = squared(own[inside], centres[candidate])
            old, old_number = best[inside], number[inside]
            nearer = (distance < old) | (distance == old) & (candidate < old_number)
            best[inside] = np.where(nearer, distance, old)
            number[inside] = np.where(nearer, candidate, old_number)
            loser, loser_number = np.where(nearer, old, distance), np.where(nearer, old_number, candidate)
            closer = loser < next_best[inside]
            next_best[inside] = np.where(closer, loser, next_best[inside])
            next_number[inside] = np.where(closer, loser_number, next_number[inside])
            ball[inside] = np.minimum(ball[inside], radius[inside] + np.sqrt(next_best[inside]))
        first[rows], second[rows] = number, next_number
        upper[rows], lower[rows] = np.sqrt(best), np.sqrt(next_best)
    return {"cluster": first, "second": second, "upper": upper, "lower": lower}


def _assigned(rows: DataFrame, centres: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with the state brought up to ``centres`` and the squared ``distance`` to the own centroid."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                state = nearest(vectors, {name: batch.column(name).to_numpy() for name in STATE}, centres, moved)
                columns = {name: batch.column(name) for name in batch.schema.names}
                columns |= {name: pa.array(state[name], kind) for name, kind in STATE.items()}
                columns["distance"] = pa.array(squared(vectors, centres[state["cluster"]]))
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(assign, rows.withColumn("distance", F.lit(0).cast("long")).schema)


def _means(rows: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Each centroid's members' mean, rounded down; a centroid without members stays."""
    parts = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(centres.shape[1])]
    centres = centres.copy()
    for cluster, n, *sums in rows.groupBy("cluster").agg(F.count("*"), *parts).collect():  # one row per centroid
        centres[cluster] = [s // n for s in sums]
    return centres


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (id, vector of whole numbers) and return them with ``cluster`` and ``distance``, and the centroids.

    The first centroids are the ``k`` rows whose ``<seed>:<id>`` has the
    smallest SHA-256, so they depend neither on the order nor on the storage of
    the rows. With fewer rows than ``k``, each is a centroid. ``distance`` is
    squared. All vectors must be of one length; repeated rows are separate
    members. Rows are stored once per round in the shared folder, next to
    their bounds. A component beyond 2 ** 26 in size is an error, as
    distances would no longer fit a 64-bit number.
    """
    spark = vectors.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        return spark.read.parquet(write_parquet(rows, run_dir(spark, "centroids")))

    largest = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    rows = stored(vectors.select(
        "id", F.when(largest <= LARGEST, F.col("vector")).otherwise(
            F.raise_error(F.lit("cluster_vectors: a component is too large"))).alias("vector"),
        F.lit(0).alias("cluster"), F.lit(0).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")))
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "vector").limit(k)
    centres = np.array([r.vector for r in first.select("vector").collect()], np.int64)
    if not len(centres):
        return rows.select("id", "vector", "cluster", F.lit(0).cast("long").alias("distance")), centres
    moved = np.zeros(len(centres))
    for _ in range(rounds):
        rows = stored(_assigned(rows.drop("distance"), centres, moved))
        before, centres = centres, _means(rows, centres)
        moved = np.sqrt(squared(centres, before))
    rows = stored(_assigned(rows.drop("distance"), centres, moved))
    return rows.select("id", "vector", "cluster", "distance"), centres


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 16, rounds: int = 3,
                       length: int = 64, scale: int = 64) -> DataFrame:
    """Clusters of the stored embeddings, each vector with its distance and the sums of its cluster and of all.

    Components are multiplied by ``scale`` and rounded down to whole
    numbers. Vectors that are null, of another length, or hold a null or
    non-finite component are left out.
    """
    table = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows, centres = cluster_vectors(table.where((F.size("embedding") == length) & good).select(
        F.col("vec_id").alias("id"), whole.alias("vector")), k, rounds)
    digests = F.array(*[F.sha2(F.lit(",".join(map(str, c))), 256) for c in centres.tolist()]).cast("array<string>")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # one row per centroid
    by_cluster = dict(sums)
    inertia = F.array(*[F.lit(by_cluster.get(i, 0)).cast("long") for i in range(len(centres))]).cast("array<bigint>")
    return rows.select(F.col("id").alias("vec_id"), "cluster", "distance", inertia[F.col("cluster")].alias("cluster_inertia"),
                       F.lit(sum(by_cluster.values())).cast("long").alias("inertia"),
                       digests[F.col("cluster")].alias("centroid_sha256"))
