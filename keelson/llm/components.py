"""Connected components of an undirected graph by alternating large-star and small-star steps.

Edges are rows of a DataFrame and stay distributed. A node with very many
neighbours is only ever joined with its own minimum, so its neighbours are
spread over tasks, never gathered in one. Every step is checkpointed in the
shared folder, which survives lost executors and keeps plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (every edge has u > v)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; a component is named by its smallest node.

    ``edges`` has integer columns ``u`` and ``v``; self-links, repeated edges
    and edges with a null end are ignored. Without edges the result is empty.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
