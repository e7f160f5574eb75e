"""Approximate nearest neighbours by Euclidean distance, from one graph per shard of the vectors.

Vectors are dealt to shards by a hash of their id, so that copies and
clusters spread evenly, and each shard's graph (see ``vamana``) is built in
one task. Equal vectors of a shard share a node that lists all their ids.
Queries are dealt to blocks, and each block searches each shard in a task of
its own; the shards' answers are merged by exact distance. A graph search
can miss a neighbour: on the embeddings at hand it finds over 98 percent.

Vectors of different lengths are never neighbours. Null, empty and all-zero
vectors, and those with null or non-finite components, are not indexed.
Repeated rows count once; an id with several vectors is as near as the
nearest of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm import vamana
from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

SHARD_ROWS = 8192
QUERY_BLOCK = 16384
BUILD_WIDTH = 64
SEARCH_WIDTH = 96

INDEX = "length int, shard long, node int, ids array<long>, vector array<double>, edges array<int>"
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` (id, vector) that can have neighbours, with doubles as components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select("id", F.col("vector").cast("array<double>").alias("vector")).where(
        finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())


def spread(rows: DataFrame, *key: str) -> GroupedData:
    """Group rows by ``key`` over a fixed number of tasks: by size alone, adaptive execution would put small but slow groups into one."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key).groupBy(*key)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS, width: int = BUILD_WIDTH) -> DataFrame:
    """Index all usable ``vectors`` (id, vector): one row per node, stored in the shared folder.

    The index has no parts that need each other: a lost task rebuilds its shard alone.
    """
    rows = usable(vectors).withColumn("length", F.size("vector"))
    counts = rows.groupBy("length").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))

    def graph(shard: pa.Table) -> pa.Table:
        every = _matrix(shard.column("vector"), shard.num_rows)
        nodes, member = np.unique(every, axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(nodes))
        centred = nodes - np.median(nodes, axis=0)  # small numbers keep distances exact; a mean would follow outliers
        entry = np.argmin((centred[order] ** 2).sum(1))
        order[[0, entry]] = order[[entry, 0]]
        place = np.argsort(order)[member.ravel()]
        ids = [[] for _ in order]
        for i, at in sorted(set(zip(shard.column("id").to_pylist(), place.tolist()))):
            ids[at].append(i)
        edges = vamana.build(centred[order], width)
        first = {name: shard.column(name)[0].as_py() for name in ("length", "shard")}
        return pa.table({
            "length": pa.array([first["length"]] * len(order), pa.int32()), "shard": [first["shard"]] * len(order),
            "node": pa.array(range(len(order)), pa.int32()), "ids": pa.array(ids, pa.list_(pa.int64())),
            "vector": pa.array(list(nodes[order]), pa.list_(pa.float64())),
            "edges": pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32()))})

    dealt = rows.join(counts, "length").withColumn("shard", F.pmod(F.xxhash64("id"), "shards"))
    index = spread(dealt.select("length", "shard", "id", "vector"), "length", "shard").applyInArrow(graph, INDEX)
    return vectors.sparkSession.read.parquet(write_parquet(index, run_dir(vectors.sparkSession, "neighbours")))


def _answers(nodes: pa.Table, queries: pa.Table, k: int, width: int) -> pa.Table:
    """The ``k`` nearest of one shard for each of ``queries``."""
    nodes = nodes.sort_by("node")
    vectors, asked = _matrix(nodes.column("vector"), nodes.num_rows), _matrix(queries.column("vector"), queries.num_rows)
    middle = np.median(vectors, axis=0)
    edges = _matrix(nodes.column("edges"), nodes.num_rows)
    ids = nodes.column("ids").combine_chunks()
    first, members = ids.offsets.to_numpy(), ids.values.to_numpy()
    own = queries.column("id").to_numpy()
    parts = []
    for start in range(0, len(asked), vamana.BATCH):
        part = asked[start:start + vamana.BATCH]
        beam, *_ = vamana.beam_search(vectors - middle, edges, part - middle, width)
        query, column = np.nonzero(beam >= 0)
        node = beam[query, column]
        score = np.sqrt(((vectors[node] - part[query]) ** 2).sum(1))
        # Equal vectors tie, so the k + 1 smallest of their ids are all that an answer of k can hold.
        count = np.minimum(first[node + 1] - first[node], k + 1)
        row = np.repeat(np.arange(len(node)), count)
        vec_id = members[first[node][row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)]
        query, score = query[row] + start, score[row]
        others = vec_id != own[query]
        query, score, vec_id = query[others], score[others], vec_id[others]
        order = np.lexsort((vec_id, score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < k
        parts.append(pa.table({"query_id": own[query[best]], "vec_id": vec_id[best], "score": score[best]}))
    return pa.concat_tables(parts)


def search(index: DataFrame, queries: DataFrame, k: int, width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query (id, vector), as (query_id, rank, vec_id, score).

    ``score`` is the exact distance; ties go to the smaller id. A vector is
    not its own neighbour: rows with the query's id are left out. ``width``
    is the number of candidates that each search keeps (at least ``k`` + 1).
    """
    queries = usable(queries).withColumn("length", F.size("vector"))
    blocks = -(-queries.count() // QUERY_BLOCK)
    shards = index.groupBy("length").agg(F.collect_set("shard").alias("shards"))
    asked = (queries.join(shards, "length").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))))
             .select("length", F.explode("shards").alias("shard"), "block", "id", "vector"))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, blocks) - 1).cast("long"))))
    key = ["length", "shard", "block"]
    empty = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}).empty_table()

    def answer(nodes: pa.Table, asking: pa.Table) -> pa.Table:
        return _answers(nodes, asking, k, max(width, k + 1)) if nodes.num_rows and asking.num_rows else empty

    found = spread(held, *key).cogroup(spread(asked, *key)).applyInArrow(answer, FOUND)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` nearest embeddings of each whose id is a multiple of ``every``, among all embeddings."""
    table = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    vectors = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(build_index(vectors), vectors.where(F.col("id") % every == 0), k)
