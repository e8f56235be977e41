"""Quartile bucket digests: short fingerprints of texts whose difference can be measured.

All byte triplets within windows of five bytes are hashed and counted in buckets. The digest
holds, for each bucket, the quartile of the text's bucket counts that its count lies in (two
bits), and the text's length on a logarithmic scale. Two digests are compared by how far the
quartiles and the lengths lie apart; the likeness is 1 for equal digests and falls to 0 at the
difference that unrelated texts have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridership.llm.batches import stored

BUCKETS = 256
#: Places of the three bytes within a window of five.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 1, 4), (0, 2, 3), (0, 2, 4), (0, 3, 4))
#: Difference of quartile codes by their distance; opposite ends count more than three steps.
STEPS = np.array([0, 1, 2, 6])
#: Mean difference per bucket of texts that share nothing, where the likeness reaches 0.
UNRELATED = 1.9
LENGTH_WEIGHT = 4
EMPTY = "0" * (BUCKETS // 2) + "00"


def bucket_counts(data: bytes) -> np.ndarray:
    """Hashed byte triplets per bucket; texts of under five bytes count as if padded with zeros."""
    b = np.frombuffer(data.ljust(5, b"\0"), dtype=np.uint8).astype(np.uint32)
    size = len(b) - 4
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for salt, (i, j, k) in enumerate(TRIPLETS):
        key = b[i : i + size] | b[j : j + size] << np.uint32(8) | b[k : k + size] << np.uint32(16)
        counts += np.bincount((key * np.uint32(2654435761 + 2 * salt)) >> np.uint32(24), minlength=BUCKETS)
    return counts


def digest(text: str) -> str:
    """The fingerprint: two bits per bucket and one byte for the length, in hexadecimal."""
    data = text.encode()
    if not data:
        return EMPTY
    counts = bucket_counts(data)
    ordered = np.sort(counts)
    quartiles = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = np.searchsorted(quartiles, counts).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] << 6 | codes[:, 1] << 4 | codes[:, 2] << 2 | codes[:, 3]
    length = min(255, 1 + int(8 * np.log2(len(data))))
    return packed.tobytes().hex() + f"{length:02x}"


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 for those as different as unrelated texts' or more."""
    if a == b:
        return 1.0
    if EMPTY in (a, b):
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(d), dtype=np.uint8) for d in (a, b))
    apart = np.abs(_codes(x[:-1]) - _codes(y[:-1]))
    difference = STEPS[apart].sum() + LENGTH_WEIGHT * abs(int(x[-1]) - int(y[-1]))
    return max(0.0, 1.0 - difference / (UNRELATED * BUCKETS))


def _codes(packed: np.ndarray) -> np.ndarray:
    return np.stack([packed >> shift & 3 for shift in (6, 4, 2, 0)], axis=1).astype(np.int8)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of
    ``following``, or all it has."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


COLUMNS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(text: str, mark: str, following: str, next_mark: str) -> tuple[int, str, str, str, float, float]:
    changed = edited(text, following)
    changed_mark = digest(changed)
    sha = hashlib.sha256(changed.encode()).hexdigest()
    return len(text), sha, mark, changed_mark, likeness(mark, changed_mark), likeness(mark, next_mark)


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)] if rows else [pa.array([], f.type) for f in schema], schema=schema)


_RESULT = [("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, that of its text after an edit, and how alike it is to the
    edited text and to the next document.

    The next document is the one with the next smaller doc_id (null ids come last, rows of one
    id go by the hash of their text); after the last comes the first. Null texts are empty. The
    documents are sorted across the cluster once. Only a partition's first and last row need
    another partition's text, so these rows are matched up afterwards.
    """
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text")]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = pa.schema([("doc_id", pa.int64()), *_RESULT, ("part", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        first, held = None, None
        for batch in batches:
            out = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                mark = digest(text)
                if held is None:
                    first = text
                else:
                    out.append((held[0], *_compare(held[1], held[2], text, mark), part, None, None))
                held = doc_id, text, mark
            yield _rows(schema, out)
        if held is not None:
            yield _rows(schema, [(held[0], None, None, None, None, None, None, part, first, held[1])])

    done = stored(rows.mapInArrow(within, f"doc_id long, {COLUMNS}, part int, first_text string, last_text string"), "fingerprints")
    edges = done.filter("last_text is not null")  # one row for each partition
    follower = edges.select("part", F.lead("part").over(Window.orderBy("part")).alias("next"))
    follower = follower.withColumn("next", F.coalesce("next", F.lit(edges.agg(F.min("part")).first()[0])))
    heads = edges.select(F.col("part").alias("next"), F.col("first_text").alias("following"))
    pairs = edges.select("part", "doc_id", "last_text").join(follower, "part").join(heads, "next")

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            yield _rows(pa.schema([schema.field(0), *_RESULT]), [(i, *_compare(a, digest(a), b, digest(b))) for i, a, b in texts])

    last = pairs.select("doc_id", "last_text", "following").mapInArrow(across, f"doc_id long, {COLUMNS}")
    return done.filter("last_text is null").select(last.columns).union(last)
