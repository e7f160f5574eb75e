"""Lock-table snapshots: who waits for whom, wait chains and deadlock cycles.

Within one snapshot a backend waiting on a ``transactionid`` lock waits for
the backend holding that transaction's lock: a self-join of waiting rows to
granted rows on (snapshot, resource). Chains and cycles are path searches
over every snapshot's wait-for graph at once (``keelson.operators.graph``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.graph import chains, simple_cycles
from keelson.sources.tables import read_table


def wait_edges(samples: DataFrame) -> DataFrame:
    """Distinct wait-for edges: sample_id, node, sampled_at, waiting_pid, blocking_pid, resource."""
    tx = samples.filter((F.col("locktype") == "transactionid") & F.col("pid").isNotNull())
    waiting = tx.filter(~F.col("granted")).select("sample_id", "node", "sampled_at", "resource",
                                                  F.col("pid").alias("waiting_pid"))
    holding = tx.filter(F.col("granted")).select("sample_id", "resource", F.col("pid").alias("blocking_pid"))
    return (waiting.join(holding, ["sample_id", "resource"])
            .filter(F.col("waiting_pid") != F.col("blocking_pid"))
            .select("sample_id", "node", "sampled_at", "waiting_pid", "blocking_pid", "resource").distinct())


def blocking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who waits for whom in every lock snapshot."""
    return wait_edges(read_table(spark, data_dir, "lock_samples"))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    e = wait_edges(read_table(spark, data_dir, "lock_samples"))
    return e.select("sample_id", F.col("waiting_pid").alias("src"), F.col("blocking_pid").alias("dst")).distinct()


def lock_wait_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each waiting backend, the blockers at the end of its wait chains and their depth;
    a looping chain gives a row with null root and depth."""
    reached, looping = chains(graph_edges(spark, data_dir), ["sample_id"])
    roots = reached.select("sample_id", F.col("start").alias("waiting_pid"), F.col("root").alias("root_pid"),
                           F.col("depth").cast("int"))
    loops = looping.select("sample_id", F.col("start").alias("waiting_pid"),
                           F.lit(None).cast("int").alias("root_pid"), F.lit(None).cast("int").alias("depth"))
    return roots.unionByName(loops)


def lock_wait_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every simple cycle of each snapshot's wait-for graph, smallest pid first."""
    cycles = simple_cycles(graph_edges(spark, data_dir), ["sample_id"])
    info = read_table(spark, data_dir, "lock_samples").groupBy("sample_id").agg(
        F.first("node").alias("node"), F.first("sampled_at").alias("sampled_at"))
    return cycles.join(info, "sample_id").select("sample_id", "cycle", "node", "sampled_at",
                                                 F.size("cycle").alias("length"))


BLOCKING_PAIRS_SQL = """
WITH t AS (SELECT * FROM lock_samples WHERE locktype = 'transactionid' AND pid IS NOT NULL)
SELECT DISTINCT w.sample_id, w.node, w.sampled_at, w.pid AS waiting_pid, h.pid AS blocking_pid, w.resource
FROM t w JOIN t h ON w.sample_id = h.sample_id AND w.resource = h.resource
WHERE NOT w.granted AND h.granted AND w.pid <> h.pid
"""
