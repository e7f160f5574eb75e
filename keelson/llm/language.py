"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds every substring of a bounded
sample of labelled text. A document is read left to right and cut into the
longest phrases that occur in the sample; the language whose sample needs
the fewest phrases per character wins. Only letters and the gaps between
them count, in lower case.

Whole texts are parsed, in blocks of 256 characters side by side: a phrase
ends at a block's end, which adds the same for every language. A null text
or one without a letter is ``und`` with score 0. Ties go to the language
that sorts first. Without labelled text every document is ``und``. Rows are
predicted one by one, so repeated rows get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.words import batch, slices, sums, text_bytes
from keelson.sources.tables import read_table

SAMPLE_CHARS = 20_000
SAMPLE_DOCS = 100
BLOCK = 256

PREDICTIONS = "doc_id long, lang_pred string, score double"
PREDICTIONS_ARROW = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])


class LanguageModel(NamedTuple):
    """``moves[l][state * width + symbol]`` is twice the next state's row, plus 1 where a new phrase begins."""

    languages: list[str]
    alphabet: str
    moves: list[np.ndarray]


def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _symbol_table(alphabet: str, letters: np.ndarray) -> np.ndarray:
    """Symbol of each code point: 0 a gap, 1.. the alphabet in both cases, the last one any other letter."""
    table = np.where(letters, len(alphabet) + 1, 0).astype(np.int64)
    for k, c in enumerate(alphabet, 1):
        for form in (c, c.upper()):
            if len(form) == 1:
                table[ord(form)] = k
    return table


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """(states, width) transitions of the automaton of all substrings; -1 where there is none."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    table = np.full((len(moves), width), -1, np.int32)
    for state, own in enumerate(moves):
        table[state, list(own)] = list(own.values())
    return table


def fit(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model of at most ``sample_chars`` characters per language.

    They come from the ``sample_docs`` texts of each language that are first
    by a hash of the text, so the sample is the same in every run.
    """
    order = Window.partitionBy("lang").orderBy("rank", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = (labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("rank"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_docs)
            .withColumn("before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
            .where(F.col("before") < sample_chars)
            .select("lang", "place", F.substring("text", 1, sample_chars).alias("text")).collect())
    languages = sorted({r.lang for r in rows})
    texts = ["\n".join(r.text for r in sorted(rows, key=lambda r: r.place) if r.lang == name)[:sample_chars].lower()
             for name in languages]
    alphabet = "".join(sorted({c for text in texts for c in text if c.isalpha()}))
    table, width = _symbol_table(alphabet, _letters()), len(alphabet) + 2
    moves = []
    for text in texts:
        found = suffix_automaton([int(table[ord(c)]) for c in text], width)
        begins = found < 0
        found = np.where(begins, np.maximum(found[0], 0), found)
        moves.append((found * width * 2 + begins).astype(np.int32).reshape(-1))
    return LanguageModel(languages, alphabet, moves)


def phrases(model: LanguageModel, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(languages, texts) number of phrases that each text is cut into."""
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), blocks)
    part = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = offsets[text] + part * BLOCK
    length = np.minimum(offsets[text + 1] - begin, BLOCK)
    order = np.argsort(-length, kind="stable")
    begin, length, text = begin[order], length[order], text[order]
    active = np.searchsorted(-length, -np.arange(BLOCK), "left")
    state = np.zeros((len(model.moves), len(text)), np.int64)
    count = np.ones((len(model.moves), len(text)), np.int64)
    for step in range(int(length[0]) if len(length) else 0):
        n = active[step]
        symbol = symbols[begin[:n] + step]
        for k, moves in enumerate(model.moves):
            move = moves[state[k, :n] + symbol]
            count[k, :n] += move & 1
            state[k, :n] = move >> 1
    return np.array([np.bincount(text, c, len(sizes)) for c in count]).reshape(len(model.moves), len(sizes))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for each row; the score is the winner's lead over the next language."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        letters = _letters()
        table = _symbol_table(model.alphabet, letters)
        names = np.array([*model.languages, "und"], object)
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            offsets = np.concatenate([[0], np.cumsum(sums((data & 0xC0) != 0x80, offsets))])
            known = sums(letters[points], offsets) > 0
            best, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
            if model.languages:
                found = phrases(model, table[points], offsets)
                best = np.where(known, found.argmin(axis=0), -1)
                ranked = np.sort(found, axis=0)
                if len(ranked) > 1:
                    score = np.where(known, 1 - ranked[0] / np.maximum(ranked[1], 1), 0)
                else:
                    score = known.astype(float)
            yield batch(PREDICTIONS_ARROW, part.column("doc_id"), names[best], score)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, PREDICTIONS)


def held_out(column: str = "doc_id"):
    """One document in five, chosen by the checksum of its id, is kept out of the training sample."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = fit(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
