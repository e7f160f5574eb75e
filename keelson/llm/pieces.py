"""SentencePiece encoding and decoding with an existing table of byte-pair pieces.

A text is cut into words that each begin with their spaces. Every distinct
word becomes a lattice: its substrings up to the length of the longest piece
are matched with the piece table, the matches are grouped by their end, and a
fold over the word's characters keeps one way to reach each of them. In a
byte-pair model the right way is the one that merging would leave: a piece
may follow another if no merge would ever have joined them across their
border. Each prefix of a word has exactly one such way, so the fold keeps
the longest piece that may follow the way to its start.

Each word is solved once per task and its pieces are copied to all places
where it stands. Characters without a piece are written as byte pieces, so
decoding gives back every text exactly. A null or empty text has no pieces
and decodes to an empty text. Rows are encoded one by one, so repeated rows
get equal pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.words import Hasher, batch, range_hashes, slices, text_bytes
from keelson.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = 0x2581
NO_PIECE = 0x110000
NEVER = np.inf
WORDS_AT_ONCE = 60_000
CACHE = 1 << 20
SLICE = 4 << 20

ENCODED = "doc_id long, n_pieces long, pieces array<int>, exact boolean"
ENCODED_ARROW = pa.schema([("doc_id", pa.int64()), ("n_pieces", pa.int64()), ("pieces", pa.list_(pa.int32())),
                           ("exact", pa.bool_())])


class PieceTable(NamedTuple):
    """The pieces, numbered as in the model.

    ``hashes`` are those of all beginnings of pieces, in order, and ``ids``
    the piece that ends there or -1. ``joins`` are the pairs of pieces that
    merge (first * number of pieces + second), in order, and ``ranks`` when
    they do. ``heads`` and ``tails`` hold the first and the last part of each
    piece as it grows from one character to the whole piece. ``data`` and
    ``offsets`` are the bytes that each piece stands for.
    """

    hashes: np.ndarray
    ids: np.ndarray
    rank: np.ndarray
    joins: np.ndarray
    ranks: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    longest: int
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def merge_word(word: str, number: dict[str, int], rank: np.ndarray) -> tuple[list[str], dict[str, tuple[str, str]]]:
    """The parts that are left when the best-ranked neighbours merge first, and the two halves of each merged part."""
    parts, halves = list(word), {}
    while True:
        best = min(((rank[number[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in number), default=None)
        if best is None:
            return parts, halves
        i = best[1]
        halves[parts[i] + parts[i + 1]] = parts[i], parts[i + 1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]


def load_pieces(path: str | None = None) -> PieceTable:
    """The table of a byte-pair SentencePiece model file; by default the one in ``TOKENIZER_DIR``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    rank = np.array([-model.get_score(i) for i in range(size)] + [NEVER])
    byte_ids, meaning, number = np.zeros(256, np.int32), [], {}
    for i, name in enumerate(names):
        if model.is_byte(i):
            value = int(name[3:5], 16)
            byte_ids[value] = i
            meaning.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            meaning.append(b"")
        elif chr(SPACE_MARK) in name.lstrip(chr(SPACE_MARK)):
            raise ValueError(f"piece {name!r} spans words")
        else:
            meaning.append(name.replace(chr(SPACE_MARK), " ").encode())
            number[name] = i

    longest = max(map(len, number))
    heads, tails = np.full((size + 1, longest), size), np.full((size + 1, longest), size)
    usable = {}
    for name, i in number.items():
        parts, halves = merge_word(name, number, rank)
        if len(parts) == 1:
            usable[name] = i
            for table, side in ((heads, 0), (tails, -1)):
                grown = [name]
                while grown[-1] in halves:
                    grown.append(halves[grown[-1]][side])
                table[i, :len(grown)] = [number.get(part, size) for part in reversed(grown)]
    joins = {number[name[:k]] * (size + 1) + number[name[k:]]: rank[i]
             for name, i in number.items() for k in range(1, len(name)) if name[:k] in number and name[k:] in number}
    begin = sorted({name[:k] for name in usable for k in range(1, len(name) + 1)})
    ends = np.cumsum([len(b) for b in begin])
    hashes = range_hashes(np.frombuffer("".join(begin).encode("utf-32-le"), np.uint32), np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    pairs = np.array(sorted(joins))
    return PieceTable(hashes[order], np.array([usable.get(b, -1) for b in begin], np.int32)[order], rank, pairs,
                      np.array([joins[p] for p in pairs.tolist()]), heads, tails, longest, byte_ids,
                      np.frombuffer(b"".join(meaning), np.uint8), np.concatenate([[0], np.cumsum([len(m) for m in meaning])]))


def may_follow(first: np.ndarray, second: np.ndarray, table: PieceTable) -> np.ndarray:
    """For each pair of pieces: do they stay apart while each of them grows by its own merges?"""
    none = len(table.rank) - 1
    apart = np.ones(len(first), bool)
    i, j = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
    left = np.arange(len(first))
    while len(left):
        a, b = first[left], second[left]
        x, y = table.tails[a, i[left]], table.heads[b, j[left]]
        key = x * (none + 1) + y
        at = np.minimum(np.searchsorted(table.joins, key), len(table.joins) - 1)
        joined = np.where(table.joins[at] == key, table.ranks[at], NEVER)
        # When the parts at the border merge with their own neighbours; the leftmost of equal merges goes first.
        grow_x = np.where(x == a, NEVER, table.rank[table.tails[a, np.minimum(i[left] + 1, table.longest - 1)]])
        grow_y = np.where(y == b, NEVER, table.rank[table.heads[b, np.minimum(j[left] + 1, table.longest - 1)]])
        meet = (joined < grow_x) & (joined <= grow_y) & (joined < NEVER)
        apart[left[meet]] = False
        x_first = grow_x <= grow_y
        i[left] += x_first
        j[left] += ~x_first
        left = left[~meet & (np.minimum(grow_x, grow_y) < NEVER)]
    return apart


def spread_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class Borders:
    """Remembers which pieces may follow each other."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.keys, self.apart = np.full(CACHE, -1), np.zeros(CACHE, bool)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        key = first * len(self.table.rank) + second
        slot = (key * 0x9E3779B1 >> 8) % CACHE
        new = self.keys[slot] != key
        out = self.apart[slot]
        if new.any():
            distinct, at, which = np.unique(key[new], return_index=True, return_inverse=True)
            found = may_follow(first[new][at], second[new][at], self.table)
            out[new] = found[which]
            self.keys[slot[new]], self.apart[slot[new]] = key[new], out[new]
        return out


def solve(points: np.ndarray, offsets: np.ndarray, table: PieceTable, borders: Borders) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of each word, one after the other, and how many each word has.

    ``points`` holds the words' code points with spaces as the space mark.
    """
    n, sizes = len(points), np.diff(offsets)
    none = len(table.rank) - 1
    word_end = np.repeat(offsets[1:], sizes)
    place = np.arange(n) - np.repeat(offsets[:-1], sizes)
    # Every substring that begins a piece, matched with the table: [length - 1, last character].
    piece = np.full((table.longest, n), -1, np.int32)
    starts, hasher = np.arange(n), Hasher(points)
    for length in range(1, table.longest + 1):
        starts = starts[starts + length <= word_end[starts]]
        if not len(starts):
            break
        found = hasher(starts, starts + length)
        at = np.minimum(np.searchsorted(table.hashes, found), len(table.hashes) - 1)
        hit = table.hashes[at] == found
        starts = starts[hit]
        piece[length - 1, starts + length - 1] = table.ids[at[hit]]
    piece[0, piece[0] < 0] = none

    # Fold over the characters of all words side by side: the last piece of the way to each character.
    last, step = np.full(n, none), np.ones(n, np.int64)
    order = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[order], np.arange(int(sizes.max(initial=0)) + 1))
    for k in range(len(bounds) - 1):
        open_ = order[bounds[k]:bounds[k + 1]]
        for length in range(min(k + 1, table.longest), 0, -1):
            own = piece[length - 1, open_].astype(np.int64)
            rest = np.ones(len(open_), bool)
            able = np.flatnonzero(own >= 0)
            if length <= k and len(able):
                able = able[borders(last[open_[able] - length], own[able])]
            last[open_[able]], step[open_[able]] = own[able], length
            rest[able] = False
            open_ = open_[rest]
            if not len(open_):
                break

    # Walk back from the last character of each word.
    out_word, out_id, out_at = [], [], []
    word, at = np.arange(len(sizes)), offsets[1:] - 1
    alive = sizes > 0
    word, at = word[alive], at[alive]
    while len(word):
        out_word.append(word)
        out_at.append(at)
        out_id.append(last[at])
        at = at - step[at]
        alive = at >= offsets[word]
        word, at = word[alive], at[alive]
    if not out_word:
        return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
    word, at, ids = (np.concatenate(x) for x in (out_word, out_at, out_id))
    order = np.argsort(at)
    word, at, ids = word[order], at[order], ids[order].astype(np.int32)

    unknown = ids == none
    if unknown.any():
        lost = [chr(p if p < NO_PIECE else SPACE_MARK).encode() for p in points[at[unknown]].tolist()]
        count = np.ones(len(ids), np.int64)
        count[unknown] = [len(b) for b in lost]
        word, ids, as_bytes = np.repeat(word, count), np.repeat(ids, count), np.repeat(unknown, count)
        ids[as_bytes] = table.byte_ids[np.frombuffer(b"".join(lost), np.uint8)]
    return ids, np.bincount(word, minlength=len(sizes))


class Encoder:
    """Encodes columns of texts, remembering the words that it has solved."""

    def __init__(self, table: PieceTable, remember: int = 1_000_000):
        self.table, self.remember, self.borders = table, remember, Borders(table)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        for a in range(0, len(hashes), WORDS_AT_ONCE):
            part = slice(a, a + WORDS_AT_ONCE)
            sizes = ends[part] - starts[part]
            own = data[spread_ranges(starts[part], sizes)]
            points = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), np.uint32).copy()
            chars = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])[np.concatenate([[0], np.cumsum(sizes)])]
            points[points == SPACE_MARK] = NO_PIECE
            points[points == 32] = SPACE_MARK
            ids, count = solve(points, chars, self.table, self.borders)
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
            self.ids = np.concatenate([self.ids, ids])
            self.count = np.concatenate([self.count, count])
            self.hashes = np.concatenate([self.hashes, hashes[part]])
        order = np.argsort(self.hashes)
        self.hashes, self.first, self.count = self.hashes[order], self.first[order], self.count[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after the other, and the number of each text."""
        data, offsets = text_bytes(texts)
        some = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][some], 32)  # each text begins with a space
        offsets = offsets + np.concatenate([[0], np.cumsum(some)])
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        space = data == 32
        begin = space.copy()
        begin[1:] &= ~space[:-1]
        begin[offsets[:-1][some]] = True
        starts = np.flatnonzero(begin)
        ends = np.append(starts[1:], len(data))
        hashes = range_hashes(data, starts, ends)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.remember:
            self._forget()
        new = np.ones(len(distinct), bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)] != distinct
        if new.any():
            self._learn(data, starts[example[new]], ends[example[new]], distinct[new])
        at = np.searchsorted(self.hashes, distinct)[which]
        count = self.count[at]
        per_text = np.diff(np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, offsets)])
        return self.ids[spread_ranges(self.first[at], count)], per_text


def decode(ids: np.ndarray, counts: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and their offsets, from piece ids and the number of each text."""
    sizes = np.diff(table.offsets)[ids]
    data = table.data[spread_ranges(table.offsets[ids], sizes)]
    offsets = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    some = np.diff(offsets) > 0
    return np.delete(data, offsets[:-1][some]), offsets - np.concatenate([[0], np.cumsum(some)])


def encode_documents(docs: DataFrame, table: PieceTable) -> DataFrame:
    """(doc_id, n_pieces, pieces, exact) per row; ``exact`` says that decoding gives the text back."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(table))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(*shared.value)
        encoder = Encoder(table)
        for part in slices(batches, limit=SLICE):
            ids, counts = encoder.encode(part.column("text"))
            data, offsets = decode(ids, counts, table)
            back = pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
            yield batch(ENCODED_ARROW, part.column("doc_id"), counts,
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids)),
                        pc.equal(back, pc.fill_null(part.column("text"), "").cast(pa.large_string())))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, ENCODED)


def decode_documents(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """(doc_id, text) from rows with ``doc_id`` and ``pieces``; null pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tuple(table))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(*shared.value)
        for part in batches:
            pieces = part.column("pieces")
            counts = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
            data, offsets = decode(pieces.flatten().to_numpy(), counts, table)
            yield batch(schema, part.column("doc_id"), pa.StringArray.from_buffers(
                len(counts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)))

    return encoded.select(F.col("doc_id").cast("long"), "pieces").mapInArrow(apply, "doc_id long, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, with a check of the way back."""
    return encode_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), load_pieces())
