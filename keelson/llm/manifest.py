"""Merkle manifest of a dataset: one digest for all rows, a proof for each row, and versions that share nodes.

Rows are the leaves of binary hash trees, one for each value of a grouping
column; the trees' roots are the leaves of one more tree. A tree is cut into
aligned blocks of 2 ** block_levels neighbouring nodes. Each block is hashed
in a task of its own, the blocks' tops form the next, smaller tree, and so
on, so that no task holds more than one block however large a group is.

Trees are persistent. A changed leaf makes a version that consists of copies
of the leaf's ancestors only; all other nodes are those of the first tree.
A version is started in its leaf's block and goes on along the nodes above
that block, which are handed down to the block once for all its versions.

Digests are lower-case hexadecimal SHA-256 of the joined texts. A node
without a neighbour is hashed alone. Rows that are equal in all hashed
columns are separate leaves with equal digests, an empty dataset has no
tree, and null and the empty text have different digests.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

BLOCK_LEVELS = 10  # a block holds 1,024 nodes
NODE = "tree string, position long, digest string, height int"
ABOVE = {"siblings": pa.list_(pa.string()), "turns": pa.int64(), "subroot": pa.string(), "root": pa.string()}
ABOVE_DDL = "siblings array<string>, turns long, subroot string, root string"


def text_form(value: Column) -> Column:
    """A value as ``<bytes>:<text>``, or ``-`` for null, so that joined values cannot be confused."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*[text_form(v) for v in values]), 256)


def _join(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _levels(nodes: list[str], height: int) -> list[list[str]]:
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([_join(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def _siblings(levels: list[list[str]], position: int) -> list[str]:
    """The neighbour of each node between ``position`` and the top; empty where there is none."""
    found = []
    for level in levels[:-1]:
        found += level[position ^ 1:(position ^ 1) + 1] or [""]
        position >>= 1
    return found


def copied_path(leaf: str, siblings: list[str], turns: int) -> list[str]:
    """New ancestors for a leaf, the root last. Bit i of ``turns`` tells that sibling i stands on the left."""
    path = []
    for level, beside in enumerate(siblings):
        leaf = _join(beside, leaf) if turns >> level & 1 else _join(leaf, beside)
        path.append(leaf)
    return path


def _stored(rows: DataFrame) -> DataFrame:
    return rows.sparkSession.read.parquet(write_parquet(rows, run_dir(rows.sparkSession, "manifest")))


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``position`` in its tree, from 0, and the tree's ``height`` in levels.

    Leaves are sorted over all tasks by ranges of (tree, order). A position
    is the place within the range plus the leaves of the tree in earlier ones.
    """
    keys = ["tree", *order]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = _stored(leaves.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                     .withColumns({"__range": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}))
    tree = Window.partitionBy("tree")
    runs = (ranges.groupBy("tree", "__range").agg(F.min("__row").alias("first"), F.count("*").alias("n"))
            .select("tree", "__range", F.sum("n").over(tree).alias("__size"),
                    (F.sum("n").over(tree.orderBy("__range")) - F.col("n") - F.col("first")).alias("__shift")))
    height = F.when(F.col("__size") > 1, F.length(F.bin(F.col("__size") - 1))).otherwise(0)
    return ranges.join(runs, ["tree", "__range"]).select(
        *leaves.columns, (F.col("__row") + F.col("__shift")).alias("position"), height.alias("height"))


def _climb(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those tops' blocks, and so on up to one root per tree."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        first = block.slice(0, 1).to_pylist()[0]
        height = min(block_levels, first["height"])
        digest = _levels(block.column("digest").to_pylist(), height)[-1][0]
        return pa.table({"tree": [first["tree"]], "position": [first["position"] >> block_levels], "digest": [digest],
                         "height": pa.array([first["height"] - height], pa.int32())})

    rounds = [nodes]
    highest = nodes.agg(F.max("height")).first()[0] or 1
    for _ in range(0, highest, block_levels):
        part = rounds[-1].select("tree", "position", "digest", "height")
        rounds.append(_stored(part.groupBy("tree", F.shiftright("position", block_levels)).applyInArrow(top, NODE)))
    return rounds


def _descend(rounds: list[DataFrame], above: DataFrame, block_levels: int) -> DataFrame:
    """Hand the way from each root (``above``) down, block by block, to the nodes at the bottom.

    The bottom nodes get the columns of ``above`` and ``copied``: the nodes
    of the version that has ``changed`` in place of the leaf (the leaf's own
    ancestors, hashed anew, where nothing changed).
    """

    def ways(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        height = min(block_levels, block.column("height")[0].as_py())
        levels = _levels(block.column("digest").to_pylist(), height)
        over = upper.select(list(ABOVE)).to_pylist()[0]
        siblings = [_siblings(levels, i) + over["siblings"] for i in range(block.num_rows)]
        turns = [i | over["turns"] << height for i in range(block.num_rows)]
        values = {"siblings": siblings, "turns": turns, "subroot": [over["subroot"]] * block.num_rows,
                  "root": [over["root"]] * block.num_rows}
        for name, kind in ABOVE.items():
            block = block.append_column(name, pa.array(values[name], kind))
        if "changed" in block.column_names:
            leaves = [new or old for new, old in zip(block.column("changed").to_pylist(), levels[0])]
            block = block.append_column("copied", pa.array(map(copied_path, leaves, siblings, turns), ABOVE["siblings"]))
        return block.drop_columns(["block"])

    for nodes in reversed(rounds[:-1]):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        schema = f"{columns}, {ABOVE_DDL}" + (", copied array<string>" if "changed" in nodes.columns else "")
        above = above.select("tree", F.col("position").alias("block"), *ABOVE)
        above = (nodes.withColumn("block", F.shiftright("position", block_levels)).groupBy("tree", "block")
                 .cogroup(above.groupBy("tree", "block")).applyInArrow(ways, schema))
    return above


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Trees, proofs and versions of ``leaves`` (id, tree, digest, changed).

    Leaves stand in the order of ``id`` (nulls first), ties in that of their
    digests; ``tree`` names the group and may be null, which comes first.
    ``changed`` is the digest that replaces the leaf in a version of its own,
    or null. Each leaf comes back with the ``subroot`` of its tree, the
    ``root`` of all trees, its ``siblings`` on the way to the root (an empty
    text where a node has no neighbour), ``turns`` as in ``copied_path``, and
    the ``copied`` nodes of its version.
    """
    named = F.coalesce(F.concat(F.lit("="), "tree"), F.lit("-"))  # "-" sorts before "="
    leaves = _stored(leaves.select("id", named.alias("tree"), "digest", "changed"))
    trees = _climb(_placed(leaves, ["id", "digest"]), block_levels)
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _climb(_placed(subroots, ["name"]), block_levels)
    start = top[-1].select("tree", "position", F.array().cast("array<string>").alias("siblings"),
                           F.lit(0).cast("long").alias("turns"), F.lit(None).cast("string").alias("subroot"),
                           F.col("digest").alias("root"))
    over = _descend(top, start, block_levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"),
                                       "siblings", "turns", F.col("digest").alias("subroot"), "root")
    return _descend(trees, over, block_levels).withColumn("tree", F.when(F.col("tree") != "-", F.substring("tree", 2, 2**31 - 1)))


def version_nodes(proofs: DataFrame) -> DataFrame:
    """(id, level, digest) of the nodes that each version adds to the first tree; level 0 is the changed leaf."""
    own = F.concat(F.array("changed"), "copied")
    return proofs.where("changed is not null").select("id", F.posexplode(own).alias("level", "digest"))


def document_manifest(spark: SparkSession, data_dir: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs of all documents, one tree per language, and whether each document still matches the root.

    Documents whose id has a CRC-32 that 7 divides are checked with a text
    length that is one too large, so exactly those must fail (a null length
    stays null and passes).
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    length = F.col("n_chars").cast("long")
    leaf = row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))
    wrong = row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length + 1, F.col("text"))
    touched = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    proofs = manifest(docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("tree"), leaf.alias("digest"),
                                  F.when(touched, wrong).alias("changed")), block_levels)
    folded = F.coalesce(F.try_element_at("copied", F.lit(-1)), "changed", "digest")
    return proofs.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                         F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
                         folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))
