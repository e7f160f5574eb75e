"""Removing passages that an earlier document already holds, byte by byte.

A passage is any ``LENGTH`` bytes; it is removed where the same bytes also
start in a document with a smaller id. Comparing the suffixes at every byte
would move the corpus many times over, so only sampled suffixes are moved and
the rest follows from them. Every window of ``LENGTH`` bytes is represented by
the position in it whose ``ANCHOR`` bytes have the smallest hash: equal windows
choose the same position, and neighbours mostly share one. All text around an
anchor goes to one task, where the windows that chose it are compared. Common
phrases make anchors with too many surroundings for one task; their windows
are sent one by one, each to the task of its own hash.

The anchors are handled in ``PASSES`` rounds of disjoint hashes, so the disk
holds a fraction of them at a time. Passages that repeat within a slice of
the input are settled there, so one that very many documents share is thinned
out before it is moved.

Texts are UTF-8 bytes; a null text is empty. Passages never span documents.
Rows without an id lose nothing and take nothing from others. Rows that
repeat an id do not count as earlier than each other. Other columns are not
read. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.pieces import spread_ranges
from keelson.llm.words import Hasher, batch, slices, text_bytes
from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

LENGTH = 50
ANCHOR = 12
PASSES = 4
TASK_BYTES = 16 << 20
BLOCK = 8 << 20
CACHED = 1 << 15
MOST_ROWS = 100_000
SAMPLE = 64

AROUND = "key long, doc_id long, begin int, windows int, around binary"
AROUND_ARROW = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("begin", pa.int32()), ("windows", pa.int32()),
                          ("around", pa.binary())])
SPANS_ARROW = pa.schema([("doc_id", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())])
KEPT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept", pa.binary())])


def _choices(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of the anchor of every window of ``data``, which is shorter than 16 MB."""
    n = len(data) - LENGTH + 1
    start = np.arange(len(data) - ANCHOR + 1)
    hashes = Hasher(data)(start, start + ANCHOR)
    least = (hashes & ~np.uint64((1 << 24) - 1)) | start.astype(np.uint64)  # the position decides between equal hashes
    width, span = LENGTH - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span:width - span + n])
    chosen = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    return hashes[chosen], chosen


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor, the first window that chose it and how many windows in a row did."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, chosen = np.zeros(n, np.uint64), np.zeros(n, np.int64)
    for at in range(0, n, CACHED):  # short pieces stay in the processor's cache
        own = slice(at, at + CACHED)
        hashes[own], chosen[own] = _choices(data[at:at + CACHED + LENGTH - 1])
        chosen[own] += at
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    valid = np.arange(n) + LENGTH <= offsets[text + 1]
    new = np.ones(n, bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.add.reduceat(valid.astype(np.int64), first)
    first, count = first[count > 0], count[count > 0]
    return hashes[first], first, count


def repeated(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Is there an equal hash with a smaller document id?"""
    order = np.lexsort((docs, hashes))
    h, d = hashes[order], docs[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    least = d[np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.zeros(len(h), bool)
    out[order] = d > least
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Every window of the texts in one block: the block, its text offsets and where in each text it begins."""
    for part in slices(batches):
        data, offsets = text_bytes(part.column("text"))
        for begin in range(0, len(data), BLOCK):
            block = data[begin:begin + BLOCK + LENGTH - 1]
            yield part, block, np.clip(offsets - begin, 0, len(block)), np.maximum(begin - offsets[:-1], 0)


def frequent_anchors(docs: DataFrame, most_rows: int = MOST_ROWS, sample: int = SAMPLE) -> np.ndarray:
    """Sorted hashes of the anchors with more than about ``most_rows`` rows, judged by one document in ``sample``.

    They only decide how windows travel, so a wrong estimate changes no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets, _ in _blocks(batches):
            key, n = np.unique(anchors(data, offsets)[0], return_counts=True)
            yield batch(pa.schema([("key", pa.int64()), ("n", pa.int64())]), key.view(np.int64), n)

    rows = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample)) == 0).select("text").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") * sample > most_rows).select("key").toArrow())
    return np.sort(rows.column("key").to_numpy().view(np.uint64))


def _around(number: int, frequent: np.ndarray):
    """Rows of one pass: the bytes around each anchor, or null where the slice itself holds an earlier copy.

    Each window of a ``frequent`` anchor has a row of its own, under its own hash.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets, skipped in _blocks(batches):
            key, first, count = anchors(data, offsets)
            own = np.flatnonzero(key % np.uint64(PASSES) == np.uint64(number))
            key, first, count = key[own], first[own], count[own]
            if not len(key):
                continue
            hashes = Hasher(data)
            if len(frequent):
                many = np.isin(key, frequent)
                at = spread_ranges(first[many], count[many])
                key = np.concatenate([key[~many], hashes(at, at + LENGTH)])
                first, count = np.concatenate([first[~many], at]), np.concatenate([count[~many], np.ones(len(at), np.int64)])
            text = np.searchsorted(offsets, first, "right") - 1
            docs = part.column("doc_id").to_numpy()[text]
            size = count + LENGTH - 1
            settled = repeated(hashes(first, first + size) + key * np.uint64(2), docs)
            size[settled] = 0
            around = pa.Array.from_buffers(pa.binary(), len(key), [
                pa.py_buffer(np.packbits(~settled, bitorder="little")),
                pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)),
                pa.py_buffer(data[spread_ranges(first, size)])])
            yield batch(AROUND_ARROW, key.view(np.int64), docs, first - offsets[text] + skipped[text], count, around)

    return rows


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of one task's windows that an earlier document holds."""
    kept = []
    for part in batches:
        settled = part.filter(part.column("around").is_null())
        begin = settled.column("begin").to_numpy()
        yield batch(SPANS_ARROW, settled.column("doc_id"), begin, begin + settled.column("windows").to_numpy() + (LENGTH - 1))
        kept.append(part.filter(part.column("around").is_valid()))
    if not kept or not sum(p.num_rows for p in kept):
        return
    rows = pa.Table.from_batches(kept)
    at = rows.schema.get_field_index("around")  # 64-bit offsets keep all rows in one piece, whatever their size
    rows = rows.set_column(at, "around", rows.column(at).cast(pa.large_binary())).combine_chunks().to_batches()
    for part in rows:
        key, docs, begin, count = (part.column(c).to_numpy() for c in ("key", "doc_id", "begin", "windows"))
        # Only anchors that several documents have can hold a repeated window.
        order = np.lexsort((docs, key))
        new = np.append(True, key[order][1:] != key[order][:-1])
        group = np.cumsum(new) - 1
        heads = np.flatnonzero(new)
        several = docs[order][heads] < docs[order][np.append(heads[1:], len(order)) - 1]
        rows_ = np.sort(order[several[group]])
        if not len(rows_):
            continue
        _, offsets, data = part.column("around").buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.column("around").offset:]
        data = np.frombuffer(data, np.uint8)
        at = spread_ranges(offsets[rows_].astype(np.int64), count[rows_].astype(np.int64))
        row = np.repeat(rows_, count[rows_])
        found = repeated(Hasher(data)(at, at + LENGTH), docs[row])
        window = begin[row] + at - offsets[row]
        edge = np.append(True, row[1:] != row[:-1])
        first = np.flatnonzero(found & (edge | ~np.append(False, found[:-1])))
        last = np.flatnonzero(found & (np.append(edge[1:], True) | ~np.append(found[1:], False)))
        yield batch(SPANS_ARROW, docs[row[first]], window[first], window[last] + LENGTH)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): for each document with repeated passages the byte ranges to remove, which may overlap."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    folder, parts = run_dir(spark, "repeated_spans"), []
    frequent = frequent_anchors(docs)
    for number in range(PASSES):
        spans = (docs.mapInArrow(_around(number, frequent), AROUND)
                 .repartition(1 + int(total * 4 / PASSES) // TASK_BYTES, F.coalesce(F.when(F.col("around").isNotNull(), F.col("key")), "doc_id"))
                 .mapInArrow(_compare, "doc_id long, begin int, end int"))
        parts.append(write_parquet(spans, f"{folder}/{number}"))
        spark.sparkContext._jvm.System.gc()  # lets Spark drop the shuffle files of the finished pass
    return spark.read.parquet(*parts).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row; ``kept`` are the remaining bytes."""
    spans = repeated_spans(docs).withColumnRenamed("doc_id", "id")
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            spans = part.column("spans")
            size = np.diff(np.concatenate([[0], np.cumsum(spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]))
            ranges, base = spans.flatten(), np.repeat(offsets[:-1], size)
            end = np.repeat(offsets[1:], size)
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, np.minimum(base + ranges.field("begin").to_numpy(), end), 1)
            np.add.at(depth, np.minimum(base + ranges.field("end").to_numpy(), end), -1)
            gone = np.cumsum(depth)[:-1] > 0
            begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
            begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
            places = np.concatenate([[0], np.cumsum(gone)])[offsets]
            removed = np.diff(places)
            kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer((offsets - places).astype(np.int32)),
                                                                      pa.py_buffer(data[~gone])])
            yield batch(KEPT_ARROW, part.column("doc_id"), np.diff(offsets), removed,
                        np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets]), kept)

    return docs.join(spans, docs["doc_id"] == spans["id"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and spans, and a digest of what stays."""
    return remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
