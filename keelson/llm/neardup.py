"""Near-duplicate documents by MinHash: banded signatures, exact confirmation, connected components.

A document is the set of its distinct five-word shingles; a shorter text is
one shingle, a text without words is linked with nothing. Documents with the
same set form a class, and only one of each class goes on. Many universal
hash minima of each set are banded; classes that share a band are candidates.

Groups may be very large, so no group's pairs are listed. First every class
is compared with the smallest id of each of its buckets, which joins almost
every group; then only pairs that lie in different components yet share a
bucket are left. A one-bit sketch of the signature filters candidates
inside the join, and the full sets confirm each link.

Rows that repeat a ``doc_id`` count as one document (the row with the
smallest set digest); rows without an id are left out. Columns other than
``doc_id`` and ``text`` are not read. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.words import batch, mix, shingles, slices, split_words
from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 20, 5
FUNCTIONS = 256
PLANES, CHUNKS = 4, 4
RANDOM_PAIRS = 2

SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>, bands array<long>"
SIGNATURES_ARROW = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_shingles", "set_a", "set_b")]
                             + [("sketch", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))])
SETS_ARROW = pa.schema([("doc_id", pa.int64()), ("shingles", pa.list_(pa.int64()))])


def hash_functions(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of ``count`` multiply-shift universal hash functions."""
    rng = np.random.default_rng(seed)
    return (rng.integers(0, 1 << 64, count, np.uint64) | np.uint64(1), rng.integers(0, 1 << 64, count, np.uint64))


def minima(hashes: np.ndarray, counts: np.ndarray, functions=None) -> np.ndarray:
    """(functions, texts) minima of 32-bit hashes over each text's shingles; every text must have one."""
    factors, offsets = functions or hash_functions(FUNCTIONS)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    out = np.empty((len(factors), len(counts)), np.uint32)
    with np.errstate(over="ignore"):
        for k, (a, b) in enumerate(zip(factors, offsets)):
            out[k] = np.minimum.reduceat(((hashes * a + b) >> np.uint64(32)).astype(np.uint32), first)
    return out


def _lists(columns: np.ndarray) -> pa.ListArray:
    """One list per column of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(columns.shape[1] + 1) * len(columns), pa.int32()),
                                    pa.array(np.ascontiguousarray(columns.T).reshape(-1).view(np.int64)))


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    functions = hash_functions(FUNCTIONS)
    weights = np.uint64(1) << np.arange(FUNCTIONS // CHUNKS, dtype=np.uint64)[:, None]
    for part in slices(batches):
        found, counts = shingles(split_words(part.column("text")), SHINGLE_WORDS)
        ids = part.column("doc_id")
        some = np.flatnonzero(counts)
        n = len(some)
        if n:
            least = minima(found, counts[some], functions).astype(np.uint64)
            with np.errstate(over="ignore"):
                digest = [np.add.reduceat(mix(found ^ np.uint64(seed)), np.concatenate([[0], np.cumsum(counts[some])[:-1]]))
                          for seed in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], n, axis=1)
                for k in range(BAND_ROWS):
                    keys = mix(keys * np.uint64(31) + least[k:BANDS * BAND_ROWS:BAND_ROWS])
            sketch = [((part_ >> np.uint64(plane) & np.uint64(1)) * weights).sum(axis=0, dtype=np.uint64)
                      for part_ in np.split(least, CHUNKS) for plane in range(PLANES)]
            yield batch(SIGNATURES_ARROW, ids.take(pa.array(some)), counts[some], *(x.view(np.int64) for x in digest),
                        _lists(np.array(sketch)), _lists(keys))
        none = np.flatnonzero(counts == 0)
        if len(none):
            zero = np.zeros(len(none), np.int64)
            empty = pa.array([[]] * len(none), pa.list_(pa.int64()))
            yield batch(SIGNATURES_ARROW, ids.take(pa.array(none)), zero, zero, zero, empty, empty)


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        found, counts = shingles(split_words(part.column("text")), SHINGLE_WORDS)
        yield batch(SETS_ARROW, part.column("doc_id"), pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(found.view(np.int64))))


def max_distance(percent: int) -> int:
    """Minima that may differ at the threshold: the expected number and four deviations more."""
    p = (100 - percent) / 100 * (1 - 0.5 ** PLANES)
    return ceil(FUNCTIONS * p + 4 * sqrt(FUNCTIONS * p * (1 - p)))


def distance(a: str, b: str) -> Column:
    """How many minima differ, judged by their last ``PLANES`` bits."""
    def differ(chunk: int) -> Column:
        bits = [F.col(a)[chunk * PLANES + k].bitwiseXOR(F.col(b)[chunk * PLANES + k]) for k in range(PLANES)]
        return F.bit_count(reduce(Column.bitwiseOR, bits))
    return reduce(Column.__add__, map(differ, range(CHUNKS)))


def confirm(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The (u, v) pairs whose full shingle sets reach the similarity."""
    wanted = pairs.select(F.col("u").alias("doc_id")).distinct().union(pairs.select("v").distinct()).distinct()
    sets = (docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_rows, "doc_id long, shingles array<long>"))
    shared = F.size(F.array_intersect("a", "b"))
    return (pairs.join(sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b")), "v")
            .select("u", "v", (F.size("a") + F.size("b")).alias("total"), shared.alias("shared"))
            .where(F.lit(100) * F.col("shared") >= F.lit(percent) * (F.col("total") - F.col("shared")))
            .select("u", "v"))


def some_pairs(pairs: DataFrame, component: str) -> DataFrame:
    """For each component its closest pair and ``RANDOM_PAIRS`` others, chosen by hash."""
    orders = [F.col("apart").cast("long"), *[F.xxhash64("u", "v", F.lit(i)) for i in range(RANDOM_PAIRS)]]
    first = F.array(*[F.min(F.struct(order.alias("order"), "u", "v", "x", "y")) for order in orders])
    return pairs.groupBy(F.col(component).alias("of")).agg(first.alias("first")).select(F.explode("first").alias("p")).select(
        "p.u", "p.v", "p.x", "p.y")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) with links from ``percent`` similarity on.

    The component is named by its smallest ``doc_id``, the one document that
    is kept.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    folder = run_dir(spark, "near_duplicates")
    signatures = spark.read.parquet(write_parquet(docs.mapInArrow(_signature_rows, SIGNATURES), f"{folder}/signatures"))

    documents = signatures.groupBy("doc_id").agg(
        F.min(F.struct("set_a", "set_b", "n_shingles")).alias("s")).select("doc_id", "s.*")
    classes = (documents.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
               .agg(F.min("doc_id").alias("class_id")))
    members = classes.select(F.col("class_id").alias("doc_id"), "set_a", "set_b")
    buckets = (signatures.select("doc_id", "set_a", "set_b", F.explode("bands").alias("bucket"))
               .join(members, ["doc_id", "set_a", "set_b"], "left_semi").select("doc_id", "bucket"))
    # Most buckets hold one class; only the others go on.
    heads = buckets.groupBy("bucket").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head < last")
    shared = spark.read.parquet(write_parquet(
        buckets.join(heads.select("bucket", "head"), "bucket").distinct(), f"{folder}/buckets"))
    sketches = (signatures.join(shared.select("doc_id").distinct(), "doc_id", "left_semi")
                .groupBy("doc_id").agg(F.min(F.struct("set_a", "set_b", "sketch")).alias("s")).select("doc_id", "s.sketch"))
    sketches = spark.read.parquet(write_parquet(sketches, f"{folder}/sketches"))

    # Every class against the head of one of its buckets, the one with the closest sketch.
    near = distance("sketch", "head_sketch")
    first = (shared.where("doc_id > head").select("doc_id", "head").distinct().join(sketches, "doc_id")
             .join(sketches.select(F.col("doc_id").alias("head"), F.col("sketch").alias("head_sketch")), "head")
             .where(near <= max_distance(percent))
             .groupBy(F.col("doc_id").alias("u")).agg(F.min(F.struct(near.alias("distance"), F.col("head").alias("v"))).alias("best"))
             .select("u", "best.v"))
    first = spark.read.parquet(write_parquet(first, f"{folder}/first"))
    links = spark.read.parquet(write_parquet(confirm(first, docs, percent), f"{folder}/links"))
    groups = connected_components(links)

    # Bucket mates that are still in different components; buckets of one component drop out first.
    placed = (shared.select("doc_id", "bucket").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    open_rows = (placed.join(mixed, "bucket", "left_semi").groupBy("doc_id", "component")
                 .agg(F.collect_set("bucket").alias("buckets")).join(sketches, "doc_id")
                 .select("*", F.explode("buckets").alias("bucket")))
    open_rows = spark.read.parquet(write_parquet(open_rows, f"{folder}/open"))
    rest = (open_rows.alias("x").join(open_rows.alias("y"), "bucket")
            .where((F.col("x.doc_id") > F.col("y.doc_id")) & (F.col("x.component") != F.col("y.component"))
                   & (distance("x.sketch", "y.sketch") <= max_distance(percent))
                   # A pair that shares several buckets is listed in the first of them.
                   & (F.array_min(F.array_intersect("x.buckets", "y.buckets")) == F.col("bucket")))
            .select(F.col("x.doc_id").alias("u"), F.col("y.doc_id").alias("v"), F.col("x.component").alias("x"),
                    F.col("y.component").alias("y"), distance("x.sketch", "y.sketch").alias("apart"))
            .join(first, ["u", "v"], "left_anti"))
    rest = spark.read.parquet(write_parquet(rest, f"{folder}/rest"))

    # A few pairs of each component first. They join most of a large group, whose other pairs then need no look at the texts.
    few = spark.read.parquet(write_parquet(some_pairs(rest, "x").union(some_pairs(rest, "y")).distinct(), f"{folder}/few"))
    found = spark.read.parquet(write_parquet(confirm(few.select("u", "v"), docs, percent).join(few, ["u", "v"]), f"{folder}/found"))
    joined = connected_components(found.select(F.col("x").alias("u"), F.col("y").alias("v")))
    apart = (rest.join(joined.toDF("x", "of_x"), "x", "left").join(joined.toDF("y", "of_y"), "y", "left")
             .where(F.coalesce("of_x", "x") != F.coalesce("of_y", "y")).select("u", "v"))
    apart = spark.read.parquet(write_parquet(apart, f"{folder}/apart"))
    known = groups.select(F.col("node").alias("u"), F.col("component").alias("v")).union(found.select("u", "v"))
    groups = connected_components(known.union(confirm(apart, docs, percent)))

    named = (classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select("set_a", "set_b", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
    return (documents.join(named, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies of a document with a smaller id.

    Rows that repeat an id come once; rows without an id all stay.
    """
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id")
    return (docs.where("doc_id is not null").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
            .select(docs.columns).union(docs.where("doc_id is null")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked at 85 percent similarity or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
