"""Words and their hashes for a whole Arrow batch of texts at once.

Texts are lower-cased in A-Z only and cut at ASCII white space, so a word is a maximal run
of other characters. Every word becomes one 64-bit hash, computed with numpy over the
batch's bytes; equal words have equal hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about so many bytes, which keeps the arrays in the CPU cache.
SLICE_BYTES = 16_000
#: Powers kept for later slices; a longer text gets its own.
KEPT_POWERS = 1 << 20
#: Longer words are hashed in blocks of so many bytes: different patterns of two letters can have
#: equal polynomial hashes from about a thousand letters on.
BLOCK_BYTES = 64

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass(frozen=True)
class WordBatch:
    """Words of consecutive texts: ``hashes[starts[i]:starts[i + 1]]`` are those of text i.
    ``places`` and ``ends`` say where each word begins and ends in the bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.starts[i] : self.starts[i + 1]]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd multiplier and of its inverse, extended when a longer slice comes."""

    def __init__(self, multiplier: int = _MULTIPLIER) -> None:
        self.multiplier, self.inverse = multiplier, pow(multiplier, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > KEPT_POWERS:
            return self._run(self.multiplier, n), self._run(self.inverse, n)
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up = self._run(self.multiplier, size)
            self.down = self._run(self.inverse, size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _run(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


powers = Powers()


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(first row, UTF-8 bytes, offsets) of runs of texts of about ``slice_bytes``; a longer
    text is a run of its own. Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + slice_bytes, side="right")) - 1)
        last = min(last, len(column))
        raw = data[at[first] : at[last]].to_pybytes() if data is not None and at[last] > at[first] else b""
        yield first, raw, at[first : last + 1] - at[first]
        first = last


def hash_words(raw: bytes, offsets: np.ndarray) -> WordBatch:
    """Word hashes of the texts that lie one after another in ``raw``."""
    data = np.frombuffer(raw.lower(), dtype=np.uint8)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return WordBatch(none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    edges = edges[edges < len(data)]
    begins[edges] = inside[edges]  # a text's first character begins a word, whatever stood before
    up, down = powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(np.where(inside, data.astype(np.uint64) + np.uint64(1), np.uint64(0)) * up[:-1], out=sums[1:])
    start = np.flatnonzero(begins)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(closes) + 1
    hashes = mix((sums[end] - sums[start]) * down[start])
    long = np.flatnonzero(end - start > BLOCK_BYTES)
    if len(long):
        blocks = -(-(end[long] - start[long]) // BLOCK_BYTES)
        first = np.cumsum(blocks) - blocks
        place = np.arange(blocks.sum()) - np.repeat(first, blocks)
        begin = np.repeat(start[long], blocks) + BLOCK_BYTES * place
        stop = np.minimum(begin + BLOCK_BYTES, np.repeat(end[long], blocks))
        parts = mix((sums[stop] - sums[begin]) * down[begin]) + place.astype(np.uint64) * np.uint64(_MULTIPLIER)
        hashes[long] = mix(np.add.reduceat(mix(parts), first))
    return WordBatch(hashes, np.searchsorted(start, offsets), start, end)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, in text order; fewer words make one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(_MULTIPLIER) + words[i : i + n]
    return mix(out)


class Lookup:
    """Places of 64-bit keys in an array of distinct ones, by open hashing in numpy."""

    def __init__(self, keys: np.ndarray) -> None:
        self.tables: list[tuple[np.uint64, np.ndarray, np.ndarray]] = []
        left = np.arange(len(keys))
        while len(left):  # keys that collide in one table go to the next
            bits = int(len(left)).bit_length() + 1
            shift = np.uint64(64 - bits)
            slots, first = np.unique(self._spread(keys[left], len(self.tables)) >> shift, return_index=True)
            table, places = np.zeros(1 << bits, dtype=np.uint64), np.full(1 << bits, -1, dtype=np.int32)
            table[slots], places[slots] = keys[left[first]], left[first]
            self.tables.append((shift, table, places))
            left = np.delete(left, first)

    @staticmethod
    def _spread(keys: np.ndarray, turn: int) -> np.ndarray:
        return keys * np.uint64(0xFF51AFD7ED558CCD + 2 * turn)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for unknown ones."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_ = None
        for turn, (shift, table, places) in enumerate(self.tables):
            asked = keys if open_ is None else keys[open_]
            slot = self._spread(asked, turn) >> shift
            place = places[slot]
            hit = (table[slot] == asked) & (place >= 0)
            if open_ is None:
                out[hit] = place[hit]
                open_ = np.flatnonzero(~hit)
            else:
                out[open_[hit]] = place[hit]
                open_ = open_[~hit]
        return out
