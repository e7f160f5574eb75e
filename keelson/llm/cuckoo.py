"""A cuckoo filter over 64-bit hashes: compact set membership that supports deletion.

Each hash leaves a 16-bit fingerprint in one of two buckets of four slots. A
hash that was inserted is always found; another one is found by chance about
once in 8,000 lookups.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500
LOAD = 0.8


class Full(Exception):
    """No slot could be freed; build a larger filter from the exact table."""


class CuckooFilter:
    def __init__(self, expected: int):
        buckets = 1 << max(2, int(np.ceil(np.log2(max(expected, 1) / (SLOTS * LOAD)))))
        self.table = np.zeros((buckets, SLOTS), np.uint16)

    @classmethod
    def load(cls, data: bytes) -> "CuckooFilter":
        made = cls(0)
        made.table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()
        return made

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        first = (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints):
        """Distance between the two buckets of a fingerprint, the same from either side."""
        return (prints.astype(np.int64) * 0x5BD1E995 >> 7) & (len(self.table) - 1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, one, two = self._places(hashes)
        return ((self.table[one] == prints[:, None]) | (self.table[two] == prints[:, None])).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        for print_, one, two in zip(*self._places(hashes)):
            self._insert(print_, int(one), int(two))

    def _insert(self, print_, one: int, two: int) -> None:
        for at in (one, two):
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = print_
                return
        at = two
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            print_, self.table[at, slot] = self.table[at, slot], print_
            at ^= int(self._jump(print_))
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = print_
                return
        raise Full

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were inserted before; any other hash must not be given."""
        for print_, one, two in zip(*self._places(hashes)):
            for at in (int(one), int(two)):
                found = np.flatnonzero(self.table[at] == print_)
                if len(found):
                    self.table[at, found[0]] = 0
                    break
