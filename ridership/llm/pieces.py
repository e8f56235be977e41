"""Cutting texts into the pieces that a byte-level BPE vocabulary encodes one by one.

The pieces are those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Their borders are found with numpy for many texts at once, from the class of each character.
The ids of a piece are kept for later texts, so a repeated one is seldom encoded again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from secrets import randbits

import numpy as np
import regex

from ridership.llm.words import Powers, mix

LETTER, NUMBER, OTHER, SPACE, BETWEEN = range(5)
#: Characters of text cut at a time.
SLICE_CHARACTERS = 60_000
#: Slots for the ids of pieces, as a power of two, and most ids that a slot holds.
SLOT_BITS, SLOT_IDS = 20, 8
#: Longest piece whose ids are kept. Hashes of far longer ones could be equal for different pieces.
KEPT_LENGTH = 64
#: The hashes serve one process only, so nobody can prepare pieces whose hashes are equal.
_powers = Powers(randbits(64) | 1)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    points = np.arange(0x110000, dtype="<u4")
    text = points.tobytes().decode("utf-32-le", "surrogatepass")
    out = np.full(len(points), OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, text):
            out[found.start() : found.end()] = kind
    return out


def piece_starts(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where pieces begin. ``kinds`` has BETWEEN before the first text and after each."""
    begins = np.zeros(len(points), dtype=bool)
    new = np.ones(len(points), dtype=bool)
    new[1:] = kinds[1:] != kinds[:-1]
    solid = kinds < SPACE
    runs = np.flatnonzero(new & solid)
    led = points[runs - 1] == 0x20
    led &= kinds[runs - 1] == SPACE
    begins[runs - led] = True  # one blank belongs to the piece after it
    spaces = np.flatnonzero(new & (kinds == SPACE))
    if len(spaces):
        after = np.flatnonzero(np.append(new[1:], True) & (kinds == SPACE)) + 1
        begins[spaces] = True
        split = (after - spaces > 1) & solid[np.minimum(after, len(points) - 1)]
        begins[after[split] - 1] = True  # a run before more text leaves its last character
    quotes = runs[(points[runs] == 0x27) & ~led]
    quotes = quotes[kinds[quotes + 1] == LETTER]
    if len(quotes):  # contractions
        one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
        length = np.where(np.isin(one, [0x73, 0x74, 0x6D, 0x64]), 1, 0)
        pair = ((one == 0x72) & (two == 0x65)) | ((one == 0x76) & (two == 0x65)) | ((one == 0x6C) & (two == 0x6C))
        length = np.where(pair, 2, length)
        quotes, length = quotes[length > 0], length[length > 0]
        begins[quotes + 1] = False
        rest = quotes + 1 + length
        begins[rest[kinds[rest] == LETTER]] = True
    return begins


def numbers_of_ids(packed: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4


class PieceEncoder:
    """Ids of texts; ``encode`` gives the packed ids of pieces not seen lately.

    A piece's hash names the slot that keeps its ids until another piece takes the slot. So memory
    is bounded, and numpy looks up all pieces of a slice at once."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self.encode = encode
        self.keys = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.sizes = np.zeros(1 << SLOT_BITS, dtype=np.uint8)  # 0: free
        self.ids = np.zeros((1 << SLOT_BITS, SLOT_IDS), dtype="<u4")

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= SLICE_CHARACTERS:
                out += self._slice(held)
                held, size = [], 0
        return out + self._slice(held) if held else out

    def _slice(self, texts: list[str]) -> list[bytes]:
        joined = "\n" + "\n".join(texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        kinds = character_classes()[points]
        between = np.cumsum([0, *(len(t) + 1 for t in texts)])
        kinds[between] = BETWEEN
        begins = piece_starts(points, kinds)
        begins[between] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(points))
        up, down = _powers.to(len(points) + 1)
        sums = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum((points.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        keys = mix((sums[end] - sums[start]) * down[start])
        slots = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        sizes = self.sizes[slots].astype(np.int64)
        short = end - start <= KEPT_LENGTH
        known = short & (sizes > 0) & (self.keys[slots] == keys)
        separators = np.searchsorted(start, between)
        known[separators], sizes[separators] = True, 0
        kept = self.ids[slots[known]][np.arange(SLOT_IDS) < sizes[known, None]]
        missing = np.flatnonzero(~known)
        new = self._encode(joined, start, end, keys, slots, short, missing)
        sizes[missing] = numbers_of_ids(new)
        ids = np.empty(sizes.sum(), dtype="<u4")
        from_slots = np.repeat(known, sizes)
        ids[from_slots] = kept
        ids[~from_slots] = np.frombuffer(b"".join(new), dtype="<u4")
        packed = ids.tobytes()
        cuts = (4 * np.append(0, np.cumsum(sizes))[separators]).tolist()
        return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _encode(
        self, joined: str, start: np.ndarray, end: np.ndarray, keys: np.ndarray, slots: np.ndarray, short: np.ndarray, missing: np.ndarray
    ) -> list[bytes]:
        """Packed ids of the ``missing`` pieces; those of short ones are kept."""
        names = keys[missing].tolist()
        for i in np.flatnonzero(~short[missing]).tolist():
            names[i] = -1 - i  # long pieces are told apart by place, not by hash
        distinct = dict(zip(names, missing.tolist(), strict=True))
        places = np.fromiter(distinct.values(), dtype=np.int64, count=len(distinct))
        found = self.encode([joined[a:b] for a, b in zip(start[places].tolist(), end[places].tolist(), strict=True)]) if distinct else []
        sizes = numbers_of_ids(found)
        fits = np.flatnonzero(short[places] & (sizes <= SLOT_IDS))
        slot, first = np.unique(slots[places[fits]], return_index=True)
        fits = fits[first]
        self.keys[slot] = keys[places[fits]]
        self.sizes[slot] = sizes[fits]
        self.ids[slot] = np.frombuffer(b"".join(found[i].ljust(4 * SLOT_IDS, b"\0") for i in fits.tolist()), dtype="<u4").reshape(-1, SLOT_IDS)
        by_name = dict(zip(distinct, found, strict=True))
        return [by_name[name] for name in names]
