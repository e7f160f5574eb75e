"""Words, shingles and their 64-bit hashes, computed for a whole Arrow batch at once.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z are lower-cased before
hashing. Texts are processed as UTF-8 bytes in slices of a few megabytes, so
memory stays bounded whatever the batch size; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xBF58476D1CE4E5B9
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Word positions in ``data`` and hashes, with the number of words of each text."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first word, with the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows with about ``limit`` text bytes each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, nulls as empty texts, and the offsets of each text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Positions and hashes of all words of a string column, A-Z lower-cased unless told otherwise."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(0, np.uint64), np.zeros(len(texts), np.int64))
    inside = ~SPACES[data]
    edge = np.ones(n + 1, bool)
    edge[1:n] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[:n] = ~inside
    edge[offsets] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(data, offsets, starts, ends, range_hashes(LOWER[data] if lower else data, starts, ends), counts)


class Hasher:
    """64-bit polynomial hashes of any ranges of ``data``, their length included; ``base`` is any odd number."""

    def __init__(self, data: np.ndarray, base: int = _BASE):
        with np.errstate(over="ignore"):
            powers = np.full(len(data) + 1, base, np.uint64)
            powers[0] = 1
            np.cumprod(powers, out=powers)
            self.sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
            powers[1:] = np.uint64(pow(base, -1, 1 << 64))
            self.scale = np.cumprod(powers, out=powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self.sums[ends] - self.sums[starts]) * self.scale[starts] + (ends - starts).astype(np.uint64))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """The ``Hasher`` hashes of the given ranges."""
    return Hasher(data, base)(starts, ends)


def windows(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words that stays within its text, and the index of its first word."""
    total = len(hashes)
    if total < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        out = np.zeros(total - width + 1, np.uint64)
        for k in range(width):
            out = out * np.uint64(_BASE) + hashes[k:total - width + 1 + k]
        out = mix(out)
    ends = np.repeat(np.cumsum(counts), counts)[:len(out)]
    at = np.flatnonzero(np.arange(len(out)) + width <= ends)
    return out[at], at


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingle hashes per text, and how many each text has.

    A text with fewer words gives its whole sequence as one shingle, a text
    without words gives none.
    """
    found, at = windows(words.hashes, words.counts, width)
    text = np.repeat(np.arange(len(words.counts)), words.counts)[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        first = words.firsts
        with np.errstate(over="ignore"):
            whole = np.array([int(mix(np.array([_fold(words.hashes[first[i]:first[i + 1]])], np.uint64))[0])
                              for i in short], np.uint64)
        found, text = np.concatenate([found, whole]), np.concatenate([text, short])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.bincount(text[new], minlength=len(words.counts))


def _fold(hashes: np.ndarray) -> int:
    value = len(hashes)
    for h in hashes.tolist():
        value = (value * _BASE + h) & 0xFFFFFFFFFFFFFFFF
    return value


class Lines(NamedTuple):
    """Byte range of every line of a column, without surrounding white space, and the number of its text."""

    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    text: np.ndarray


def split_lines(words: Words) -> Lines:
    """Lines of each text, cut at line feeds; an empty text is one empty line.

    ``begin`` and ``end`` bound the whole line, ``first`` and ``last`` the
    part from its first to its last word (equal in a blank line).
    """
    offsets = words.offsets
    breaks = np.flatnonzero(words.data == 10)
    begin = np.concatenate([offsets[:-1], breaks + 1])
    end = np.concatenate([breaks, offsets[1:]])
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    end_text = np.concatenate([text[len(offsets) - 1:], text[:len(offsets) - 1]])
    order, end_order = np.lexsort((begin, text)), np.lexsort((end, end_text))
    begin, end, text = begin[order], end[end_order], text[order]
    low, high = np.searchsorted(words.starts, begin), np.searchsorted(words.starts, end)
    first, last, filled = begin.copy(), begin.copy(), high > low
    first[filled] = words.starts[low[filled]]
    last[filled] = words.ends[high[filled] - 1]
    return Lines(begin, end, first, last, text)


def repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: is it found more than once in its text, and does an equal one come earlier there."""
    order = np.lexsort((np.arange(len(hashes)), hashes, text))
    h, t = hashes[order], text[order]
    same = (h[1:] == h[:-1]) & (t[1:] == t[:-1])
    later, twice = np.zeros(len(h), bool), np.zeros(len(h), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def sums(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many places of ``mask`` are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of ``schema`` from arrays or Arrow arrays, in order."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c, type=f.type)
         for c, f in zip(columns, schema)], schema=schema)
