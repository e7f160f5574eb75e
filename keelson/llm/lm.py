"""Language-model scores by deleted interpolation over words and characters.

The model predicts a text token by token: its words, lower-cased, and an end
mark. Four estimates of a token's probability are mixed: how often it follows
the word before it, how often it occurs at all, how often the text itself has
had it so far, and how it is spelled. Spelling is a model of the same kind
over characters, each of which is a symbol of its own, after up to three
others. All estimates are maximum-likelihood estimates; an unseen context
counts as the next shorter one. The weights of a mixture depend on how
frequent the context is, and expectation-maximisation learns them from texts
that are held back from the counts they are applied to.

Documents are dealt to groups of a few megabytes. Each group asks for the
totals of its distinct n-grams, packed by ranges of their hashes, and gets
them back in the same order, so counts cover the whole corpus and no n-gram
is shuffled once per occurrence. What a group or a range holds is bounded.

Beside the model stands a baseline: smoothed relative frequencies of tokens,
which gives every unseen word the same share.

A null or empty text is just the end mark. Each row gets the scores of its
own text, also where ids repeat. Other columns are not read. Without training
documents only the spelling counts, and every character is equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.words import LOWER, Words, mix, split_words
from keelson.session import run_dir
from keelson.sources.store import write_parquet
from keelson.sources.tables import read_table

GROUP_BYTES = 4 << 20
LEAST_GROUPS = 20
HELD_BACK = 10  # one group in ten sets the mixture weights
WORD_ORDER, CHARACTER_ORDER = 2, 4
START, END = np.uint64(1), np.uint64(2)
EVERY = np.array([4, 6], np.uint64)
CHARACTERS = 0x110000
BUCKETS = 12
LEVELS = 12  # of each estimate, where texts are summed up for learning weights
STEPS = 40

GRAMS = "part long, dealt long, grams binary, n binary, held binary"
TOTALS = "part long, dealt long, n binary, held binary, words long"
CELLS = "bucket int, levels array<int>, n long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, words long, logs double, score double"


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove shuffle files as soon as the query that wrote them has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Sequences(NamedTuple):
    """Symbols of many sequences, each from a start mark to an end mark."""

    symbols: np.ndarray
    first: np.ndarray  # where each sequence starts
    sizes: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def sequences(symbols: np.ndarray, counts: np.ndarray) -> Sequences:
    sizes = counts + 2
    first = np.cumsum(sizes) - sizes
    out = np.empty(int(sizes.sum()), np.uint64)
    inner = np.ones(len(out), bool)
    inner[first] = inner[first + sizes - 1] = False
    out[first], out[first + sizes - 1], out[inner] = START, END, symbols
    return Sequences(out, first, sizes)


def codes(found: Sequences, order: int, seed: int, mark: bool) -> np.ndarray:
    """Row k: a hash of the last k + 1 symbols at each place, or of all symbols since the start if there are fewer.

    Hashes are even, but with ``mark`` those of one symbol are odd.
    """
    one = np.uint64(1)
    with np.errstate(over="ignore"):
        own = (found.symbols + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
        rows = np.empty((order, len(own)), np.uint64)
        rows[0] = mix(own) & ~one
        start = rows[0][found.first]  # start marks are contexts only
        if mark:
            rows[0] |= one
            rows[0][found.first] = start
        for k in range(1, order):
            rows[k, 1:] = mix(own[1:] ^ (rows[k - 1, :-1] * np.uint64(0xD6E8FEB86659FD93))) & ~one
            rows[k][found.first] = start
    return rows


def places(found: Sequences) -> np.ndarray:
    """The place of each symbol in its sequence, from 0."""
    return np.arange(len(found.symbols)) - np.repeat(found.first, found.sizes)


def distinct(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The sorted distinct values of all columns, and for each column its values' places among them.

    Columns must not share values. Each is looked up alone, as a small table of many repeats is far quicker.
    """
    encoded = [pa.array(values.ravel()).dictionary_encode() for values in columns]
    names = np.concatenate([e.dictionary.to_numpy() for e in encoded])
    order = np.argsort(names)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    ranks = np.split(rank, np.cumsum([len(e.dictionary) for e in encoded])[:-1])
    return names[order], *[own[e.indices.to_numpy()].reshape(v.shape) for own, e, v in zip(ranks, encoded, columns)]


class Group(NamedTuple):
    """The n-grams of a group's texts; ``grams`` are sorted, all other fields but the sequences point to them or to words.

    ``every`` holds the places of two numbers that count all tokens and all characters.
    """

    grams: np.ndarray
    every: np.ndarray
    texts: Sequences
    tokens: np.ndarray
    names: Sequences  # the distinct words, letter by letter, the empty word of the end mark last
    letters: np.ndarray
    word: np.ndarray  # the distinct word of each token
    earlier: np.ndarray  # how often the text has had the token before


def _spelled(words: Words, at: np.ndarray) -> Sequences:
    """The characters of the words at the given indexes and of an empty one."""
    sizes = (words.ends - words.starts)[at]
    data = LOWER[words.data[np.arange(int(sizes.sum())) + np.repeat(words.starts[at] - (np.cumsum(sizes) - sizes), sizes)]]
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    ends = np.cumsum(sizes)
    return sequences(points.astype(np.uint64) + np.uint64(3), np.append(leads[ends] - leads[ends - sizes], 0))


def read_group(texts: pa.Array) -> Group:
    words = split_words(texts)
    found = sequences(words.hashes | np.uint64(4), words.counts)
    names, word = distinct(words.hashes)
    at = np.empty(len(names), np.int64)
    at[word] = np.arange(len(word))
    spelled = _spelled(words, at)
    own = np.full(len(found.symbols), len(names))
    own[(found.symbols != START) & (found.symbols != END)] = word

    key = found.owner * (len(names) + 1) + own
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])[:len(key)]
    earlier = np.empty(len(key), np.int32)
    earlier[order] = np.arange(len(key)) - np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    earlier[(found.symbols == START) | (found.symbols == END)] = 0

    tokens, letters = codes(found, WORD_ORDER, 11, True), codes(spelled, CHARACTER_ORDER, 12, False)
    grams, every, tokens, letters = distinct(EVERY, tokens, letters)
    return Group(grams, every, found, tokens, spelled, letters, own, earlier)


def word_weights(group: Group, train: np.ndarray) -> np.ndarray:
    """For each character of the distinct words, how many of the texts marked in ``train`` have its word."""
    new = (group.earlier == 0) & (group.texts.symbols > END) & train[group.texts.owner]
    return np.repeat(np.bincount(group.word[new], minlength=len(group.names.sizes)), group.names.sizes)


def gram_counts(group: Group, train: np.ndarray) -> np.ndarray:
    """How often the texts marked in ``train`` have each n-gram; characters count once per text and word."""
    total = np.zeros(len(group.grams), np.int64)
    for every, found, rows, weight in ((group.every[0], group.texts, group.tokens, train[group.texts.owner]),
                                       (group.every[1], group.names, group.letters, word_weights(group, train))):
        place = places(found)
        for k, row in enumerate(rows):  # a string that is shorter than its row counts in an earlier one
            total += np.bincount(row, weight * (place >= k), len(total)).astype(np.int64)
        total[every] += int(weight[found.symbols != END].sum())
    return total


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def unpacked(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64)


def packed_grams(grams: np.ndarray) -> bytes:
    """Sorted hashes as their gaps, highest bytes first of all, which are mostly zero and so compress well."""
    return np.diff(grams, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_grams(data: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">u8").ravel()
    return np.cumsum(gaps.astype(np.uint64), dtype=np.uint64)


def parts_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes begins among the sorted ``grams``, and the end."""
    borders = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(grams, borders), [len(grams)]])


def estimates(rows: np.ndarray, every: int, totals: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Per place the estimate after no symbol, one, two, ..., and the frequency bucket of the longest context."""
    out, before = [], np.full(rows.shape[1], totals[every], np.float32)
    for row in rows:
        count = totals[row].astype(np.float32)
        shorter = out[-1] if out else np.float32(0)
        out.append(np.where(before > 0, count / np.maximum(before, 1), shorter))
        last, before = before, np.roll(count, 1)
    return out, np.minimum(np.ceil(np.log2(last + 1)), BUCKETS - 1).astype(np.int8)


def mixed(parts: list[np.ndarray], bucket: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sum(weights[:, k][bucket] * part for k, part in enumerate(parts))


def spelling(group: Group, totals: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    found, bucket = estimates(group.letters, group.every[1], totals)
    return [*found, np.full(len(bucket), 1 / CHARACTERS, np.float32)], bucket


def token_parts(group: Group, totals: np.ndarray, letter_weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    log = np.log(mixed(*spelling(group, totals), letter_weights))
    log[group.names.first] = 0
    spelled = np.exp(np.maximum(np.add.reduceat(log, group.names.first), -600))
    found, bucket = estimates(group.tokens, group.every[0], totals)
    return [*found, group.earlier / np.maximum(places(group.texts) - 1, 1), spelled[group.word]], bucket


def cells(parts: np.ndarray, bucket: np.ndarray, weight: np.ndarray, steps: list[float]) -> pa.Table:
    """Places summed up by bucket and by the level of each part, of which there are ``LEVELS`` at most."""
    level = np.zeros(len(bucket), np.int64)
    bucket = bucket.astype(np.int64)
    for part, step in zip(parts, steps):
        with np.errstate(divide="ignore"):
            own = np.where(part > 0, np.minimum(np.round(-np.log2(part) / step), LEVELS - 2), LEVELS - 1)
        level = level * LEVELS + own.astype(np.int64)
    key, at = distinct(bucket * LEVELS ** len(parts) + level)
    n = np.bincount(at, weight, len(key)).astype(np.int64)
    levels = [key // LEVELS ** k % LEVELS for k in reversed(range(len(parts)))]
    return pa.table({"bucket": pa.array(key // LEVELS ** len(parts), pa.int32()),
                     "levels": pa.array(list(np.stack(levels, 1).astype(np.int32)), pa.list_(pa.int32())), "n": n})


def learn_weights(rows: DataFrame, steps: list[float]) -> np.ndarray:
    """(buckets, parts) mixture weights by expectation-maximisation, from at most BUCKETS * LEVELS ** parts sums."""
    sums = rows.groupBy("bucket", "levels").agg(F.sum("n").alias("n")).orderBy("bucket", "levels").toArrow()
    bucket, n = sums.column("bucket").to_numpy(), sums.column("n").to_numpy().astype(float)
    level = np.array(sums.column("levels").to_pylist(), float).reshape(len(n), len(steps))
    part = np.where(level < LEVELS - 1, 2.0 ** (-level * steps), 0)
    weights = np.full((BUCKETS, len(steps)), 1 / len(steps))
    for _ in range(STEPS):
        share = weights[bucket] * part
        share *= (n / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        # A little of the mixture over all buckets keeps rare buckets sensible and every weight above zero.
        every = (share.sum(axis=0) + 1e-3) / (share.sum() + 1e-3 * len(steps))
        total = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(len(steps))], axis=1) + 5 * every
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def document_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Model and baseline scores of every row; rows where ``held_out`` holds are scored but not learned from."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(LEAST_GROUPS, -(-size // GROUP_BYTES))
    dealt = docs.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))

    def ask(table: pa.Table) -> pa.Table:
        group = read_group(table.column("text").combine_chunks())
        number = table.column("dealt")[0].as_py()
        n = gram_counts(group, ~table.column("held_out").to_numpy())
        border = parts_of(group.grams, groups)
        some = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(border.tolist(), border[1:].tolist())) if a < b]
        return pa.table({"part": [i for i, _ in some], "dealt": [number] * len(some),
                         "grams": [packed_grams(group.grams[s]) for _, s in some], "n": [packed(n[s]) for _, s in some],
                         "held": [packed(n[s] * (number % HELD_BACK == 0)) for _, s in some]})

    def answer(table: pa.Table) -> pa.Table:
        grams = [unpacked_grams(g) for g in table.column("grams").to_pylist()]
        sizes = [len(g) for g in grams]
        names, at = distinct(np.concatenate(grams))
        out = {"part": table.column("part"), "dealt": table.column("dealt")}
        for column in ("n", "held"):
            own = np.concatenate([unpacked(v, k) for v, k in zip(table.column(column).to_pylist(), sizes)])
            total = np.bincount(at, own, len(names)).astype(np.int64)
            out[column] = [packed(v) for v in np.split(total[at], np.cumsum(sizes)[:-1])]
            if column == "n":
                words = int(((names & np.uint64(1) == 1) & (total > 0)).sum())
        return pa.table(out | {"words": [words] + [0] * (len(sizes) - 1)})

    asked = dealt.groupBy("dealt").applyInArrow(ask, GRAMS)
    with dropped_shuffles(spark):
        totals = spark.read.parquet(write_parquet(asked.groupBy("part").applyInArrow(answer, TOTALS), run_dir(spark, "ngram_totals")))

    def with_totals(rows: Column, read: Callable[[pa.Table, Group, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
        """Apply ``read`` to each group with the totals of its n-grams, all and held back."""

        def apply(table: pa.Table, answers: pa.Table) -> pa.Table:
            group = read_group(table.column("text").combine_chunks())
            answers = answers.sort_by("part")
            border = parts_of(group.grams, groups)
            sizes = [k for k in np.diff(border).tolist() if k]
            n, held = (np.concatenate([unpacked(v, k) for v, k in zip(answers.column(c).to_pylist(), sizes, strict=True)])
                       for c in ("n", "held"))
            return read(table, group, n, held)

        return dealt.where(rows).groupBy("dealt").cogroup(totals.where(rows).groupBy("dealt")).applyInArrow(apply, schema)

    letter_steps, token_steps = [1.5, 1.0, 1.0, 1.0, 20.0], [2.0, 1.0, 1.0, 6.0]
    held_groups = F.col("dealt") % HELD_BACK == 0

    def letter_cells(table: pa.Table, group: Group, n: np.ndarray, held: np.ndarray) -> pa.Table:
        weight = word_weights(group, ~table.column("held_out").to_numpy())
        return cells(*spelling(group, n - held), weight * (group.names.symbols != START), letter_steps)

    letter_weights = learn_weights(with_totals(held_groups, letter_cells, CELLS), letter_steps)

    def token_cells(table: pa.Table, group: Group, n: np.ndarray, held: np.ndarray) -> pa.Table:
        train = ~table.column("held_out").to_numpy()
        use = (group.texts.symbols != START) & train[group.texts.owner]
        return cells(*token_parts(group, n - held, letter_weights), use, token_steps)

    token_weights = learn_weights(with_totals(held_groups, token_cells, CELLS), token_steps)

    def score(table: pa.Table, group: Group, n: np.ndarray, held: np.ndarray) -> pa.Table:
        log = np.log10(mixed(*token_parts(group, n, letter_weights), token_weights))
        own, first = n[group.tokens[0]], group.texts.first
        real = group.texts.symbols != START
        tokens = int(n[group.every[0]])
        return pa.table({
            "doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": group.texts.sizes - 1,
            "n_known": np.add.reduceat((real & (own > 0)).astype(np.int64), first), "train_tokens": [tokens] * table.num_rows,
            "words": [0] * table.num_rows, "logs": np.add.reduceat(np.where(real, np.log10(own + 0.5), 0), first),
            "score": np.add.reduceat(np.where(real, log, 0), first)})

    kinds = totals.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    norm = F.log10(F.col("train_tokens") + 0.5 * (kinds + 1))
    return with_totals(F.lit(True), score, SCORES).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens",
        (F.col("logs") - F.col("n_tokens") * norm).alias("base_score"), "score")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; one in five, by the checksum of its id, is not learned from."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return document_scores(read_table(spark, data_dir, "documents", ["doc_id", "text"]), fold == 1)
