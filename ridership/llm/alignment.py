"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes, at different places. Every token points to the token of
the other side that overlaps it and reaches farthest right. Following pointers, with their
reach doubled in each round, leads every token to the last one of its group: the place where
both sides end together. All texts of a batch are handled at once.

A link is a pair of overlapping tokens. How many documents hold an id pair tells which tokens
of the two vocabularies stand for each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ridership.llm.batches import add_columns, kept_by_worker, stored, texts_of
from ridership.llm.bpe import vocabulary

#: Most id pairs that are broadcast; the rarer ones are joined by a shuffle.
BROADCAST_PAIRS = 200_000
#: Characters of text aligned at once, which bounds a worker's memory; a longer text goes alone.
SLICE_CHARACTERS = 250_000
#: Bits of a token id within a pair.
ID_BITS = 22
_LINKS = "array<struct<pair:bigint,times:int>>"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Blob:
    """Byte strings one after another, so that many are joined without a Python step for each."""

    def __init__(self, parts: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.starts = np.array([0, *accumulate(map(len, parts))])
        self.lengths = np.diff(self.starts)

    def joined(self, which: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The chosen strings joined, and where each ends."""
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[which] - (ends - lengths), lengths)
        return self.data[places + np.arange(len(places))].tobytes(), ends


def piece_bytes(piece: str) -> bytes:
    """The bytes that a sentence piece stands for: ``<0x41>`` is one byte, U+2581 is a blank."""
    return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()


@kept_by_worker
def piece_vocabulary(path: str) -> tuple[SentencePieceProcessor, Blob]:
    """A sentence-piece tokenizer and its tokens' bytes, loaded once per process."""
    model = SentencePieceProcessor(model_file=path)
    return model, Blob([piece_bytes(model.id_to_piece(i)) for i in range(model.get_piece_size())])


@kept_by_worker
def byte_tokens(path: str) -> Blob:
    """The bytes of a byte-level vocabulary's tokens."""
    of = vocabulary(path).bytes_of
    return Blob([of.get(i, b"") for i in range(max(of) + 1)])


@lru_cache(maxsize=1)
def numerals(size: int) -> Blob:
    """Every id in decimal digits, followed by a comma, a bar and a semicolon."""
    return Blob([b"%d%c" % (i, mark) for i in range(size) for mark in b",|;"])


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of either side, the b token that ends its group. Both sides are given by
    where their tokens end and cover the same bytes."""
    a_count = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    last = a_ends[over_b] == b_ends
    own = np.arange(a_count, a_count + len(b_ends))
    points_to = np.concatenate([over_a + a_count, np.where(last, own, over_b)])
    while True:
        farther = points_to[points_to]
        if np.array_equal(farther, points_to):
            return points_to[:a_count] - a_count, points_to[a_count:] - a_count
        points_to = farther


def _covering(texts: list[bytes], ids: list[np.ndarray], tokens: Blob) -> list[bool]:
    """Whether each text's tokens joined give the text."""
    joined, ends = tokens.joined(np.concatenate(ids))
    ends = np.append(0, ends)[np.cumsum([0, *map(len, ids)])].tolist()
    return [joined[start:end] == text for text, start, end in zip(texts, ends[:-1], ends[1:], strict=True)]


def in_slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in runs of about ``SLICE_CHARACTERS``; one empty text if there are none."""
    held, size = [], 0
    for text in texts or [""]:
        if held and size + len(text) > SLICE_CHARACTERS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    yield held


def align_batch(texts: list[str], byte_file: str, piece_file: str) -> dict[str, pa.Array]:
    """The columns of :func:`align_tokens` for some texts."""
    model, b_tokens = piece_vocabulary(piece_file)
    a_tokens = byte_tokens(byte_file)
    raw = [b" " + text.encode() if text else b"" for text in texts]
    a_ids = [np.frombuffer(ids, dtype="<u4") for ids in vocabulary(byte_file).encoder([" " + text if text else "" for text in texts])]
    b_ids = [np.array(ids, dtype="<u4") for ids in model.encode(texts, num_threads=1)]
    none = a_ids[0][:0]
    for i, (a_same, b_same) in enumerate(zip(_covering(raw, a_ids, a_tokens), _covering(raw, b_ids, b_tokens), strict=True)):
        if not (a_same and b_same):
            a_ids[i] = b_ids[i] = none
    a_from, b_from = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
    a, b = (np.concatenate(ids).astype(np.int64) for ids in (a_ids, b_ids))
    a_ends, b_ends = np.cumsum(a_tokens.lengths[a]), np.cumsum(b_tokens.lengths[b])

    a_last, b_last = group_ends(a_ends, b_ends)
    lasts = np.flatnonzero(b_last == np.arange(len(b)))
    a_group, b_group = np.searchsorted(lasts, a_last), np.searchsorted(lasts, b_last)
    groups_to = np.searchsorted(lasts, b_from)
    # A group is written as its a ids, a bar, its b ids and a semicolon.
    order = np.zeros(len(a) + len(b), dtype=np.int64)
    a_closes = np.append(a_group[1:] != a_group[:-1], True)[: len(a)]
    b_closes = b_last == np.arange(len(b))
    order[np.arange(len(a)) + np.append(0, lasts + 1)[a_group]] = 3 * a + a_closes
    order[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = 3 * b + 2 * b_closes
    written, ends = numerals(max(len(a_tokens.lengths), len(b_tokens.lengths))).joined(order)
    cuts = np.append(0, ends)[a_from + b_from].tolist()
    groups = [written[start : max(start, end - 1)].decode() for start, end in zip(cuts[:-1], cuts[1:], strict=True)]

    # Between two neighbouring token ends lies one token of either side: a link.
    borders = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    borders = borders[np.append(True, borders[1:] != borders[:-1])[: len(borders)]]
    b_place = np.searchsorted(b_ends, borders)
    row = np.searchsorted(b_from, b_place, side="right") - 1
    held = (row << 2 * ID_BITS) | (a[np.searchsorted(a_ends, borders)] << ID_BITS) | b[b_place]
    held.sort()
    first = np.flatnonzero(np.append(True, held[1:] != held[:-1])[: len(held)])
    row, pair = held[first] >> 2 * ID_BITS, held[first] & ((1 << 2 * ID_BITS) - 1)
    times = np.diff(np.append(first, len(held)))
    per_row = np.searchsorted(row, np.arange(len(texts) + 1))
    links = pa.StructArray.from_arrays([pa.array(pair), pa.array(times.astype(np.int32))], names=["pair", "times"])
    n_links = np.diff(np.append(0, np.cumsum(times))[per_row])
    counts = dict(zip(_COUNTS, (np.diff(a_from), np.diff(b_from), np.diff(groups_to), n_links), strict=True))
    return {name: pa.array(n.astype(np.int64)) for name, n in counts.items()} | {
        "groups": pa.array(groups, pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(per_row.astype(np.int32)), links),
    }


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``docs`` with the aligned tokens of a byte-level vocabulary (a) and a sentence-piece
    model (b) over a blank and the text.

    ``groups`` has the ids, ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links`` are counts; ``links`` has each distinct linked id pair (a's id shifted left by
    ``ID_BITS``, and b's id) and how often it occurs. Strings of special tokens are plain text.
    Texts that are null, empty or changed by a tokenizer have no tokens. Every row stays; a
    column already named like a new one is replaced.
    """
    kinds = {**dict.fromkeys(_COUNTS, T.LongType()), "groups": T.StringType(), "links": T.DataType.fromDDL(_LINKS)}

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = texts_of(batch)
        parts = [align_batch(part, byte_file, piece_file) for part in in_slices(texts)]
        return {name: pa.concat_arrays([part[name] for part in parts]).slice(0, len(texts)) for name in kinds}

    return add_columns(docs, kinds, compute)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, docs, best): how many rows hold each linked id pair, and whether no other pair of
    the same a id is held by more."""
    held = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    same_a = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return held.withColumn("best", F.col("docs") == F.max("docs").over(same_a))


def frequent_from(counts: DataFrame) -> int:
    """A number of documents that at most ``BROADCAST_PAIRS`` pairs reach."""
    sizes = counts.groupBy(F.floor(F.log2("docs")).alias("power")).count().collect()
    least, seen = 64, 0
    for power, pairs in sorted(map(tuple, sizes), reverse=True):
        seen += pairs
        if seen > BROADCAST_PAIRS:
            break
        least = power
    return 2 ** min(least, 62)


def alignment_report(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Per document: its aligned tokens in numbers, how many of its links are the usual ones of
    their a id over all documents, and the sum of its links' document counts.

    Pairs that many documents hold are few and are broadcast, so no pair is a hot key; the
    others are joined by a shuffle.
    """
    aligned = align_tokens(docs.select("doc_id", "text"), byte_file, piece_file)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    numbered = aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", *_COUNTS, digest.alias("groups_sha256"), "links")
    aligned = stored(numbered, "aligned-tokens")
    counts = stored(pair_counts(aligned), "linked-pairs")
    least = frequent_from(counts)
    frequent, rare = F.broadcast(counts.filter(F.col("docs") >= least)), counts.filter(F.col("docs") < least)
    links = aligned.select("row", F.inline("links"))
    found = links.join(frequent, "pair").select("row", "times", "docs", "best")
    others = links.join(frequent, "pair", "left_anti").join(rare, "pair").select("row", "times", "docs", "best")
    sums = [F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")]
    per_row = found.groupBy("row").agg(*sums).unionByName(others.groupBy("row").agg(*sums))
    per_row = per_row.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(per_row, "row", "left").select("doc_id", *_COUNTS, *zero, "groups_sha256")
