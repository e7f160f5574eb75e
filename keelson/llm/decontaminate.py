"""Finding benchmark items inside documents, with SimHash windows and exact confirmation.

A document is read through windows as long as an item. Each window and each
item has a 64-bit SimHash of its words; fingerprints within ``RADIUS`` bits
of an item's are found through four blocks of 16 bits, of which one differs
in at most three bits. A pair counts when the weighted five-word
shingles (a shingle weighs as often as it occurs) of window and item have a
Jaccard similarity of at least ``similarity``.

A window can only reach that similarity if it shares a shingle with the
item, so fingerprints are taken of the windows that line up with a shared
shingle, and equal windows are compared once however many documents hold
them. Everything runs as DataFrame expressions.

An item of fewer than five words has no shingle of its own and is found only
where it is a whole document. Words are compared in lower case. Null texts have no words and match
nothing, as do rows without an id. Items with equal words count as one, the
one with the smallest id. Rows that repeat an id are searched each, and
equal findings are returned once. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

SHINGLE_WORDS = 5
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 3
RADIUS = (BLOCK_RADIUS + 1) * BLOCKS - 1
WHITE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The lower-case words of a text as an array; no words for null."""
    bare = F.trim(F.lower(text), F.lit(WHITE))
    return F.when(F.length(bare) > 0, F.split(bare, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))


def shingles(word_array: Column) -> Column:
    """A hash for every run of five words, repeated ones included; shorter texts give one for all their words."""
    each = F.transform(word_array, lambda w, i: F.xxhash64(
        w, *(F.get(word_array, i + k) for k in range(1, SHINGLE_WORDS))))
    return F.slice(each, 1, F.greatest(F.size(word_array) - (SHINGLE_WORDS - 1), F.least(F.size(word_array), F.lit(1))))


def numbered(hashes: Column) -> Column:
    """Each hash with how often it has occurred so far, so that set overlap counts every occurrence."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(hashes, 1, i + 1), lambda x: x == h))))


def simhash(word_array: Column) -> Column:
    """64-bit fingerprint: bit k is set if it is set in more than half of the word hashes."""
    hashes = F.transform(word_array, lambda w: F.xxhash64(w))
    def votes(k):
        return F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, k).cast("int"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda print_, k: print_.bitwiseOR(
        F.when(votes(k) * 2 > F.size(word_array), F.call_function("shiftleft", F.lit(1).cast("long"), k))
        .otherwise(F.lit(0).cast("long"))))


def blocks(print_: Column) -> Column:
    """Array of (block, value) for the blocks of a fingerprint."""
    return F.array(*(F.struct(F.lit(b).alias("block"), F.shiftrightunsigned(print_, BLOCK_BITS * b).bitwiseAND(2**BLOCK_BITS - 1)
                              .cast("int").alias("value")) for b in range(BLOCKS)))


def near_values(value: Column) -> Column:
    """A block's value and all that differ from it in up to ``BLOCK_RADIUS`` bits."""
    masks = [m for m in range(2**BLOCK_BITS) if m.bit_count() <= BLOCK_RADIUS]
    return F.transform(F.lit(masks), lambda mask: value.bitwiseXOR(mask))


def benchmark_matches(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, n_words, similarity): where a document holds an item.

    ``start`` is the index of the window's first word. ``docs`` has doc_id and
    text, ``items`` item_id and text.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "benchmark_matches")
    read = docs.where("doc_id is not null").select("doc_id", words(F.col("text")).alias("words"))
    items = spark.read.parquet(write_parquet(
        items.where("item_id is not null").groupBy(words(F.col("text")).alias("words")).agg(F.min("item_id").alias("item_id"))
        .where(F.size("words") > 0)
        .select("item_id", F.size("words").alias("n_words"), shingles(F.col("words")).alias("shingles"),
                numbered(shingles(F.col("words"))).alias("item_set"), simhash(F.col("words")).alias("item_print")),
        f"{folder}/items"))
    seeds = spark.read.parquet(write_parquet(
        items.select("n_words", F.posexplode("shingles").alias("at", "shingle")).distinct(), f"{folder}/seeds"))

    # Windows that line up with a shared shingle, clipped to the document.
    places = (read.select("doc_id", F.size("words").alias("size"), F.posexplode(shingles(F.col("words"))).alias("pos", "shingle"))
              .join(seeds, "shingle")
              .select("doc_id", F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.col("size") - F.col("n_words")))
                      .alias("start"), "n_words")
              .groupBy("doc_id").agg(F.collect_set(F.struct("start", "n_words")).alias("windows")))
    places = spark.read.parquet(write_parquet(places, f"{folder}/places"))
    cut = (read.join(places, "doc_id").select("doc_id", "words", F.explode("windows").alias("w"))
           .select("doc_id", "w.*", F.slice("words", F.col("w.start") + 1, F.col("w.n_words")).alias("window"))
           .withColumn("digest", F.xxhash64("window")))
    cut = spark.read.parquet(write_parquet(cut, f"{folder}/windows"))

    distinct = (cut.select("digest", "window").distinct().select(
        "digest", "window", simhash(F.col("window")).alias("print"), numbered(shingles(F.col("window"))).alias("window_set")))
    distinct = spark.read.parquet(write_parquet(distinct, f"{folder}/distinct"))
    known = (items.select("item_id", "item_print", F.explode(blocks(F.col("item_print"))).alias("b"))
             .select("item_id", "item_print", "b.block", F.explode(near_values(F.col("b.value"))).alias("value")))
    near = (distinct.select("digest", "print", F.explode(blocks(F.col("print"))).alias("b"))
            .select("digest", "print", "b.*").join(known, ["block", "value"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("digest", "item_id").distinct())
    shared = F.size(F.array_intersect("window_set", "item_set"))
    found = (near.join(distinct, "digest").join(items.select("item_id", "item_set"), "item_id")
             .withColumn("similarity", shared / (F.size("window_set") + F.size("item_set") - shared))
             .where(F.col("similarity") >= similarity).select("window", "digest", "item_id", "similarity"))
    return (cut.join(found, ["digest", "window"]).select("doc_id", "item_id", "start", "n_words", "similarity").distinct())


def without_benchmark(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows without an id stay."""
    return docs.join(benchmark_matches(docs, items, similarity).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document repeats an item of the benchmark."""
    return benchmark_matches(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                             read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
