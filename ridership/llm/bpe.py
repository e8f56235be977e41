"""Byte-level BPE encoding and decoding of whole texts.

The encoder never runs the merge loop. An Aho-Corasick automaton finds every vocabulary
token in a piece of text; the encoder takes the longest one at each position and accepts it
when it is compatible with the token before it, meaning that merging the two tokens' bytes
from scratch would give the same two tokens. When no token fits it steps back. A sequence
whose neighbours are all compatible is exactly what the merge rules produce. Decoding copies
each id's bytes from one blob through an offset table.

Texts are cut into pieces first, as the vocabulary file's pre-tokenizer does, and the ids of
recent pieces are kept, so a repeated word is encoded once.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridership.llm.batches import add_columns, kept_by_worker, texts_of
from ridership.llm.pieces import PieceEncoder

#: Entries of the pair-compatibility table that a worker keeps; it is filled on demand.
KEPT_PAIRS = 200_000
_NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file: printable
    Latin-1 characters stand for themselves, the other bytes follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_around_specials(texts: list[str], special: dict[str, int], encode: Callable[[list[str]], list[bytes]]) -> list[bytes]:
    """Encodes texts with ``encode``, except that special tokens' texts become their ids."""
    if not any(token in text for token in special for text in texts):
        return encode(texts)
    pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
    parts = [pattern.split(text) for text in texts]
    ids = iter(encode([part for split in parts for part in split if part not in special]))
    return [b"".join(packed([special[part]]) if part in special else next(ids) for part in split) for split in parts]


class BytePairVocabulary:
    """Tokens, merge rules and special tokens of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        as_byte = byte_characters()
        ids = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(as_byte[c] for c in token) for token, i in ids.items()}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.made = dict.fromkeys(self.bytes_of, -1)
        self.rank: dict[tuple[int, int], int] = {}
        for rank, rule in enumerate(spec["model"]["merges"]):
            a, b = rule.split(" ") if isinstance(rule, str) else rule
            whole, pair = ids[a + b], (ids[a], ids[b])
            self.rank[pair] = rank
            if self.made[whole] < 0:
                self.left[whole], self.right[whole], self.made[whole] = *pair, rank
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.automaton = ahocorasick.Automaton()
        for i in self.made:
            if self.made[i] < 0 or self.compatible(self.left[i], self.right[i], self.made[i]):
                token = self.bytes_of[i]
                self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        size = max(self.bytes_of) + 1
        lengths = np.zeros(size + 1, dtype=np.int64)
        for i, token in self.bytes_of.items():
            lengths[i + 1] = len(token)
        self.offsets = np.cumsum(lengths)
        self.blob = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), dtype=np.uint8)
        self.encoder = PieceEncoder(lambda pieces: [packed(self.encode_piece(p)) for p in pieces])
        self.pairs: dict[tuple[int, int], bool] = {}

    def compatible(self, a: int, b: int, before: int = _NEVER) -> bool:
        """Whether no rule of a rank under ``before`` joins the end of token a to the start of
        token b while both are being merged.

        The walk goes back in time: it undoes the later of the two units' own merges and asks
        whether the units at the border could have merged before each was taken up by its
        parent. Of two equal rules the one further left applies first.
        """
        a_until = b_until = before
        while True:
            rank = self.rank.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until and rank < before:
                return False
            if self.made[a] > self.made[b]:
                a_until, a = self.made[a], self.right[a]
            elif self.made[b] >= 0:
                b_until, b = self.made[b], self.left[b]
            else:
                return True

    def fits(self, a: int, b: int) -> bool:
        """``compatible(a, b)`` from the pair table."""
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            found = self.pairs[a, b] = self.compatible(a, b)
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece."""
        data = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        size = len(data)
        starting: list[list[tuple[int, int]]] = [[] for _ in data]  # tokens by where they start, short to long
        for end, token in self.automaton.iter(data):
            starting[end + 1 - token[0]].append(token)
        out: list[int] = []
        came_from: list[int] = []
        untried = [len(tokens) for tokens in starting]  # per position: how many of its tokens are left to try
        at, dead = 0, set()
        while at < size:
            left = untried[at]
            while left:
                left -= 1
                length, token = starting[at][left]
                if at + length not in dead and (not out or self.fits(out[-1], token)):
                    untried[at] = left
                    out.append(token)
                    came_from.append(at)
                    at += length
                    break
            else:
                dead.add(at)
                out.pop()
                at = came_from.pop()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a special token's text in
        it becomes that token."""
        return encode_around_specials(texts, self.special, self.encoder)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        tokens = np.frombuffer(ids, dtype="<u4")
        start = self.offsets[tokens]
        length = self.offsets[tokens + 1] - start
        end = np.cumsum(length)
        if not len(end):
            return ""
        source = np.repeat(start - (end - length), length) + np.arange(end[-1])
        return self.blob[source].tobytes().decode("utf-8", "replace")


@kept_by_worker
def vocabulary(path: str) -> BytePairVocabulary:
    """The vocabulary of a file, loaded once per process."""
    return BytePairVocabulary(path)


def encode_texts(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a binary column of token ids (little-endian unsigned 32-bit integers).

    A null or empty text has no ids. Every row stays, repeated ones too; a column already
    named as ``ids`` is replaced. ``vocabulary_file`` must be readable on every executor.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {ids: pa.array(vocabulary(vocabulary_file).encode(texts_of(batch, text)), pa.binary())}

    return add_columns(docs, {ids: T.BinaryType()}, compute)


def decode_ids(docs: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's packed token ids; null ids give an empty text."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        decode = vocabulary(vocabulary_file).decode
        packed = batch.column(batch.schema.get_field_index(ids)).to_pylist()
        return {text: pa.array([decode(p or b"") for p in packed], pa.string())}

    return add_columns(docs, {text: T.StringType()}, compute)


def encoding_digests(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its packed ids and of the decoded text."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        known = vocabulary(vocabulary_file)
        ids = known.encode(texts_of(batch))
        return {"token_ids": pa.array(ids, pa.binary()), "text": pa.array(map(known.decode, ids), pa.string())}

    both = add_columns(docs.select("doc_id", "text"), {"token_ids": T.BinaryType(), "text": T.StringType()}, compute)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )
