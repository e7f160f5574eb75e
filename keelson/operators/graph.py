"""Path search over many small directed graphs at once, with joins.

Each graph is identified by ``group`` columns (one lock snapshot), and edges
are ``(group, src, dst)``. Searches go one edge further per round by joining
the frontier with the edges, as a recursive query would, for all graphs in
parallel. Reachability keeps each pair of start and node once; only the
search for whole cycles follows separate paths, without repeated nodes. The
frontier is checkpointed so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def chains(edges: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame]:
    """Roots reached from every node with an outgoing edge, and nodes whose paths loop.

    Returns ``(reached, looping)``: ``reached`` has ``group, start, root,
    depth`` with the shortest depth at which ``root`` (a node without an
    outgoing edge) is reached from ``start``; ``looping`` has ``group, start``
    for starts from which some path returns to a node already on it.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(*group, "src", "dst").distinct()
    pair = [*group, "start", "node"]
    frontier = e.select(*group, F.col("src").alias("start"), F.col("dst").alias("node"), F.lit(1).alias("depth")).checkpoint()
    seen, depth = frontier, 1
    while not frontier.isEmpty():
        depth += 1
        step = frontier.join(e.withColumnRenamed("src", "node"), [*group, "node"]).select(*group, "start", F.col("dst").alias("node"))
        frontier = step.distinct().join(seen, pair, "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        seen = seen.unionByName(frontier)
    senders = e.select(*group, F.col("src").alias("node")).distinct()
    reached = seen.join(senders, [*group, "node"], "left_anti").select(*group, "start", F.col("node").alias("root"), "depth")
    on_cycle = seen.where("start = node").select(*group, "node")
    looping = seen.join(on_cycle, [*group, "node"], "left_semi").select(*group, "start").distinct()
    return reached, looping


def simple_cycles(edges: DataFrame, group: list[str]) -> DataFrame:
    """Every simple cycle of each graph once, as ``group, cycle`` with the smallest node first.

    Paths start at each node and extend only through larger nodes; a path
    closes into a cycle when an edge returns to its start.
    """
    e = edges.select(*group, "src", "dst").distinct()
    frontier = e.filter(F.col("dst") > F.col("src")).select(
        *group, F.col("src").alias("start"), F.col("dst").alias("cur"), F.array("src", "dst").alias("path"))
    two = e.alias("a").join(e.alias("b"), [F.col(f"a.{g}") == F.col(f"b.{g}") for g in group]
                            + [F.col("a.dst") == F.col("b.src"), F.col("b.dst") == F.col("a.src")])
    cycles = [two.filter(F.col("a.src") < F.col("a.dst")).select(*[F.col(f"a.{g}") for g in group],
                                                                 F.array("a.src", "a.dst").alias("cycle"))]
    round_no = 0
    while True:
        round_no += 1
        step = frontier.join(e.withColumnRenamed("src", "cur"), [*group, "cur"]).select(
            *group, "start", "dst", "path")
        closing = step.filter((F.col("dst") == F.col("start")) & (F.size("path") >= 3))
        cycles.append(closing.select(*group, F.col("path").alias("cycle")))
        nxt = step.filter((F.col("dst") > F.col("start")) & ~F.array_contains("path", F.col("dst"))).select(
            *group, "start", F.col("dst").alias("cur"), F.array_append("path", F.col("dst")).alias("path"))
        frontier = _cut(nxt, round_no)
        if frontier.limit(1).count() == 0:
            break
    out = cycles[0]
    for c in cycles[1:]:
        out = out.unionByName(c)
    return out.distinct()
