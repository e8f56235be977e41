"""Removing text that repeats, line by line.

Each line is a unit, and a line of several sentences is one unit per sentence, so a passage is
also found when a line holds more than it. A unit is normalised to its words (A-Z lower-cased,
white space ignored) and hashed. The digests are grouped over the whole corpus, and the
occurrence with the smallest (doc_id, text hash, place in the text) counts as the original. A
run of neighbouring units that all occur earlier is removed when it has at least ``LEAST_WORDS``
words, so short phrases that many texts share by chance stay. What is removed is reported by its
offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridership.llm.batches import add_columns, stored
from ridership.llm.words import hash_words, mix, text_slices

LEAST_WORDS = 20
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?")] = True
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _factors(n: int) -> np.ndarray:
    out = np.full(n, _FACTOR, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def units_of(raw: bytes, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(digests, first words, first bytes) of the units of each text; the last two have one more
    entry, for the text's end."""
    words = hash_words(raw, offsets)
    data = np.frombuffer(raw, dtype=np.uint8)
    newlines = np.cumsum(data == 10)
    for i in range(len(words)):
        a, b = words.starts[i], words.starts[i + 1]
        if a == b:
            yield np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
            continue
        at = words.places[a:b]
        begins = np.ones(b - a, dtype=bool)
        last = words.ends[a:b] - 1
        begins[1:] = _ENDS[data[last[:-1]]] | (newlines[at[1:]] > newlines[at[:-1]])
        first = np.flatnonzero(begins)
        size = np.diff(np.append(first, b - a))
        power = _factors(int(size.max()))[np.arange(b - a) - np.repeat(first, size)]
        digests = mix(np.add.reduceat(words.hashes[a:b] * power, first) + size.astype(np.uint64))
        yield digests.view(np.int64), np.append(first, b - a), np.append(at[first], offsets[i + 1]) - offsets[i]


def _units(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for _, raw, offsets in text_slices(column):
        yield from units_of(raw, offsets)


def repeated_units(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, units): places of the units of each text that occur earlier in the
    corpus or in the text itself."""

    def digests(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(batch.schema.get_field_index("text"))
        return {"digests": pa.array([d for d, _, _ in _units(column)], pa.list_(pa.int64()))}

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    units = add_columns(rows, {"digests": T.ArrayType(T.LongType())}, digests).drop("text")
    units = stored(units, "units").select("doc_id", "text_hash", F.posexplode("digests").alias("place", "digest"))
    at = F.struct("doc_id", "text_hash", "place")
    known = units.groupBy("digest").agg(F.min(at).alias("first"), F.max(at).alias("last")).filter("first != last")
    later = units.join(known.select("digest", "first"), "digest").filter(at != F.col("first"))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("units"))


def cut(text: bytes, digests: np.ndarray, words: np.ndarray, places: np.ndarray, repeated: list[int], least: int) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without its long enough runs of repeated units, and their byte spans."""
    flags = np.zeros(len(digests) + 2, dtype=np.int8)
    flags[np.array(repeated, dtype=np.int64) + 1] = 1
    edges = np.diff(flags)
    spans = [
        (int(places[a]), int(places[b]))
        for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True)
        if words[b] - words[a] >= least
    ]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at:first])
        at = end
    return b"".join([*kept, text[at:]]), spans


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed``: their spans in
    the original text, in code points.

    Every row stays, also one whose text becomes empty; null and empty texts are unchanged.
    Rows that share both id and text count as one document and are cut alike. A column already
    named ``removed`` is replaced.
    """
    found = repeated_units(docs).toDF("_at_id", "_at_hash", "_units")
    same = docs["doc_id"].eqNullSafe(F.col("_at_id")) & (F.xxhash64(docs["text"]) == F.col("_at_hash"))
    marked = docs.join(found, same, "left").drop("_at_id", "_at_hash")

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(batch.schema.get_field_index("text"))
        repeated = batch.column(batch.schema.get_field_index("_units")).to_pylist()
        texts, removed = [], []
        rows = zip(column.cast(pa.large_binary()).to_pylist(), repeated, _units(column), strict=True)
        for text, places, (digests, words, starts) in rows:
            spans: list[tuple[int, int]] = []
            if places:
                whole = text
                text, spans = cut(whole, digests, words, starts, places, least_words)
                if spans:
                    points = np.append(0, np.cumsum((np.frombuffer(whole, dtype=np.uint8) & 0xC0) != 0x80))
                    spans = [(int(points[a]), int(points[b])) for a, b in spans]
            texts.append(text)
            removed.append([{"first": a, "end": b} for a, b in spans])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
        return {"text": pa.array(texts, pa.binary()).cast(pa.string()), "removed": pa.array(removed, kind)}

    span = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())])
    cut_out = add_columns(marked, {"text": T.StringType(), "removed": T.ArrayType(span)}, compute)
    return cut_out.select(*[name for name in docs.columns if name.lower() != "removed"], "removed")
