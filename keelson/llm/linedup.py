"""Removing lines that many documents share, with counts that can be taken back.

An exact reference table counts in how many documents each line is found. It
is cut into shards by line hash, and each shard has a cuckoo filter of its
common lines (those found in at least ``min_docs`` documents). Adding
documents raises counts and inserts lines that become common; removing the
same documents lowers the counts and deletes those lines again, so the
index returns to what it was. To clean documents, their distinct lines are
looked up in the filters, hits are confirmed in the reference table, and
the confirmed lines are cut from every document.

A line is compared without surrounding white space and with A-Z in lower
case; blank lines are never common. Every row counts as a document, also
rows that repeat an id or have none; a null text is one empty line. An
empty table gives an empty index and an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.cuckoo import CuckooFilter, Full
from keelson.llm.words import LOWER, OTHER_BASE, batch, range_hashes, slices, split_lines, split_words
from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

MIN_DOCS = 10
SHARD_LINES = 1 << 20

LINE_KEYS_ARROW = pa.schema([("doc_id", pa.int64()), ("key", pa.int64()), ("check", pa.int64())])
FILTERS_ARROW = pa.schema([("shard", pa.int64()), ("filter", pa.binary())])
KEYS_ARROW = pa.schema([("key", pa.int64()), ("check", pa.int64())])


class LineIndex(NamedTuple):
    """``counts`` (key, check, n_docs), ``filters`` (shard, filter) and the number of shards."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int


def _keys(texts: pa.Array):
    """Words, lines and the two hashes of each line's key; blank lines have equal first and last."""
    words = split_words(texts)
    lines = split_lines(words)
    low = LOWER[words.data]
    return words, lines, *(range_hashes(low, lines.first, lines.last, base).view(np.int64)
                           for base in (0x9E3779B97F4A7C15, OTHER_BASE))


def line_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, key, check) for each distinct line with a word in each row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, lines, key, check = _keys(part.column("text"))
            filled = np.flatnonzero(lines.last > lines.first)
            order = filled[np.lexsort((key[filled], lines.text[filled]))]
            new = np.ones(len(order), bool)
            new[1:] = (key[order[1:]] != key[order[:-1]]) | (lines.text[order[1:]] != lines.text[order[:-1]])
            order = order[new]
            yield batch(LINE_KEYS_ARROW, part.column("doc_id").take(pa.array(lines.text[order])), key[order], check[order])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, key long, check long")


def _shard(shards: int):
    return F.pmod(F.col("key"), F.lit(shards)).alias("shard")


def _update_filter(key: tuple, lines: pa.Table, old: pa.Table) -> pa.Table:
    """Bring one shard's filter from the lines that were common to those that are."""
    hashes = lines.column("key").to_numpy().view(np.uint64)
    was, now = (lines.column(c).to_numpy(zero_copy_only=False) for c in ("was", "now"))
    if old.num_rows:
        kept = CuckooFilter.load(old.column("filter")[0].as_py())
        try:
            kept.delete(hashes[was & ~now])
            kept.insert(hashes[now & ~was])
            return pa.Table.from_batches([batch(FILTERS_ARROW, [key[0].as_py()], [kept.dump()])])
        except Full:
            pass
    size = int(now.sum())
    while True:
        made = CuckooFilter(size)
        try:
            made.insert(hashes[now])
            return pa.Table.from_batches([batch(FILTERS_ARROW, [key[0].as_py()], [made.dump()])])
        except Full:
            size = 2 * size + 1


def _changed(index: LineIndex | None, spark: SparkSession, keys: DataFrame, sign: int, min_docs: int) -> LineIndex:
    folder = run_dir(spark, "line_index")
    change = keys.groupBy("key", "check").agg((F.count("*") * sign).alias("n"))
    if index:
        min_docs = index.min_docs
        change = change.withColumn("was", F.lit(0)).union(
            index.counts.select("key", "check", F.col("n_docs"), F.col("n_docs").alias("was")))
    else:
        change = change.withColumn("was", F.lit(0))
    counts = spark.read.parquet(write_parquet(
        change.groupBy("key", "check").agg(F.sum("n").alias("n_docs"), F.sum("was").alias("was")), f"{folder}/counts"))
    shards = index.shards if index else 1 + counts.count() // SHARD_LINES
    # Only lines that are or were common reach a filter; a shard holds at most its share of all lines.
    common = counts.where(F.greatest("n_docs", "was") >= min_docs).select(
        _shard(shards), "key", (F.col("was") >= min_docs).alias("was"), (F.col("n_docs") >= min_docs).alias("now"))
    old = index.filters if index else spark.createDataFrame([], "shard long, filter binary")
    filters = (common.groupBy("shard").cogroup(old.groupBy("shard"))
               .applyInArrow(_update_filter, "shard long, filter binary"))
    filters = spark.read.parquet(write_parquet(filters, f"{folder}/filters"))
    return LineIndex(counts.where("n_docs > 0").select("key", "check", "n_docs"), filters, shards, min_docs)


def add_documents(index: LineIndex | None, keys: DataFrame, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index after adding documents, given by their ``line_keys``; None starts a new index."""
    return _changed(index, keys.sparkSession, keys, 1, min_docs)


def remove_documents(index: LineIndex, keys: DataFrame) -> LineIndex:
    """The index after taking back documents that were added before."""
    return _changed(index, keys.sparkSession, keys, -1, index.min_docs)


def _probe(lines: pa.Table, filters: pa.Table) -> pa.Table:
    """The lines of one shard that its filter may hold."""
    if not lines.num_rows or not filters.num_rows:
        return KEYS_ARROW.empty_table()
    found = CuckooFilter.load(filters.column("filter")[0].as_py()).contains(lines.column("key").to_numpy().view(np.uint64))
    return lines.select(["key", "check"]).filter(pa.array(found))


def common_lines(index: LineIndex, keys: DataFrame) -> DataFrame:
    """(key, check) of the given documents' lines that are common: found by the filters, confirmed by the counts."""
    distinct = keys.select("key", "check").distinct().select(_shard(index.shards), "key", "check")
    maybe = (distinct.groupBy("shard").cogroup(index.filters.groupBy("shard"))
             .applyInArrow(_probe, "key long, check long"))
    return maybe.join(index.counts.where(F.col("n_docs") >= index.min_docs), ["key", "check"], "left_semi")


def drop_common_lines(docs: DataFrame, index: LineIndex, keys: DataFrame | None = None) -> DataFrame:
    """``docs`` with common lines cut from ``text``, and the columns ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts lines before cutting. Columns of these two names in
    ``docs`` are replaced. ``keys`` may hold the ``line_keys`` of ``docs``.
    """
    spark = docs.sparkSession
    keys = line_keys(docs) if keys is None else keys
    folder = run_dir(spark, "common_lines")
    common = spark.read.parquet(write_parquet(common_lines(index, keys), folder))
    found = (keys.join(common, ["key", "check"], "left_semi").groupBy("doc_id")
             .agg(F.collect_set("key").alias("__common")).withColumnRenamed("doc_id", "__doc"))
    docs = docs.drop("n_lines", "n_dropped")
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["__doc"]), "left").drop("__doc")
    schema = joined.drop("__common").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, lines, key, _ = _keys(part.column("text"))
            count = np.bincount(lines.text, minlength=part.num_rows)
            first = np.concatenate([[0], np.cumsum(count)])
            dropped = np.zeros(part.num_rows, np.int64)
            texts = part.column("text").to_pylist()
            common = part.column("__common")
            for i in np.flatnonzero(common.is_valid().to_numpy(zero_copy_only=False)).tolist():
                own = slice(first[i], first[i + 1])
                gone = np.isin(key[own], common[i].values.to_numpy()) & (lines.last[own] > lines.first[own])
                dropped[i] = gone.sum()
                kept = ~gone
                texts[i] = b"\n".join(words.data[a:b].tobytes() for a, b in zip(
                    lines.begin[own][kept].tolist(), lines.end[own][kept].tolist())).decode()
            out = part.drop_columns(["__common"])
            out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, out.schema.field("text").type))
            yield out.append_column("n_lines", pa.array(count, pa.int64())).append_column("n_dropped", pa.array(dropped))

    return joined.mapInArrow(cut, schema)


def without_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``drop_common_lines`` against an index of the documents themselves."""
    spark = docs.sparkSession
    keys = spark.read.parquet(write_parquet(line_keys(docs), run_dir(spark, "line_keys")))
    return drop_common_lines(docs, add_documents(None, keys, min_docs), keys)


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and a digest of the text that stays."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return without_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
