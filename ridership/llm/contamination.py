"""Finding benchmark items inside documents, by Wu-Manber multi-pattern search over words.

The patterns are the windows of 13 consecutive words of every item (an item with fewer words
is one window). The search looks at the last two words of a window-sized view of the document.
A table of such blocks tells how far the view can move on without missing a window, which for
most blocks is nearly the whole window, so few words of a clean document are looked at. Where
no move is possible, a hash of the view's last words selects the windows that end so, and
comparing their words confirms an occurrence.

Words are runs of digits, letters and non-ASCII characters after lower-casing A-Z.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridership.llm.batches import add_columns, keeping_columns, stored

#: Words are matched in UTF-8 bytes, where every byte of a non-ASCII character is 0x80 or more.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 13
BLOCK, SUFFIX = 2, 4
#: Bytes of item texts searched for in one pass; a larger benchmark takes several passes.
PASS_BYTES = 4_000_000
SPAN = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())]))


class WindowSearch:
    """Shift table and suffix buckets for windows of one length."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(BLOCK, length)
        self.suffix = min(SUFFIX, length)
        self.farthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            key = window[end - self.block : end]
            self.shift[key] = min(self.shift.get(key, self.farthest), self.length - end)
        self.buckets[window[-self.suffix :]].setdefault(window, set()).add(item)

    def find(self, words: list[bytes], spans: list[tuple[int, int]], items: set[str]) -> None:
        """Adds the spans of words hit and the items that occur."""
        shift, farthest, block, length = self.shift.get, self.farthest, self.block, self.length
        end, size = length, len(words)
        while end <= size:
            move = shift(tuple(words[end - block : end]), farthest)
            if move:
                end += move
                continue
            bucket = self.buckets.get(tuple(words[end - self.suffix : end]))
            if bucket:
                found = bucket.get(tuple(words[end - length : end]))
                if found:
                    spans.append((end - length, end))
                    items |= found
            end += 1


@lru_cache(maxsize=1)
def searches(items: tuple[tuple[str, bytes], ...], window: int) -> list[WindowSearch]:
    """One search per window length for (id, text) items."""
    by_length: dict[int, WindowSearch] = {}
    for item, text in items:
        words = tuple(WORD.findall(text.lower()))
        length = min(window, len(words))
        if length:
            search = by_length.setdefault(length, WindowSearch(length))
            for i in range(len(words) - length + 1):
                search.add(words[i : i + length], item)
    return list(by_length.values())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans without overlaps, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _one_pass(docs: DataFrame, items: tuple[tuple[str, bytes], ...], window: int) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        tables = searches(items, window)
        columns = {name: batch.column(batch.schema.get_field_index(name)) for name in ("text", "hits", "items")}
        counts, hits, found = [], [], []
        texts = columns["text"].cast(pa.large_binary()).to_pylist()
        for text, spans, known in zip(texts, columns["hits"].to_pylist(), columns["items"].to_pylist(), strict=True):
            words = WORD.findall((text or b"").lower())
            spans, known = [(s["first"], s["end"]) for s in spans], set(known)
            for table in tables:
                table.find(words, spans, known)
            counts.append(len(words))
            hits.append([{"first": a, "end": b} for a, b in merged(spans)])
            found.append(sorted(known))
        return {
            "n_words": pa.array(counts, pa.int64()),
            "hits": pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
            "items": pa.array(found, pa.list_(pa.string())),
        }

    return add_columns(docs, {"n_words": T.LongType(), "hits": SPAN, "items": T.ArrayType(T.StringType())}, compute)


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (spans of words inside an occurrence, without
    overlaps), ``items`` (ids found, sorted as strings) and ``contaminated``.

    A document is contaminated when hit words are at least a twentieth of its words. Null and
    empty texts have no words and no hits; an item without words never occurs; an item with a
    null id counts as one with an empty id; repeated items count once. The item texts are
    taken in passes of ``PASS_BYTES``, so a benchmark of any size is searched for in full.
    """
    marked = docs.withColumn("hits", F.array().cast(SPAN)).withColumn("items", F.array().cast("array<string>"))
    marked = marked.withColumn("n_words", F.lit(0).cast("long"))
    held: list[tuple[str, bytes]] = []
    size, passes = 0, 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).toLocalIterator()
    for item, text in rows:
        if size and size + len(text) > PASS_BYTES:
            marked = stored(_one_pass(marked, tuple(held), window), "contamination")
            held, size, passes = [], 0, passes + 1
        held.append((item, text.encode()))
        size += len(text)
    marked = _one_pass(marked, tuple(held), window)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return marked.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, items found (number and digest of their ids), verdict."""
    return find_items(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with their own columns."""
    return keeping_columns(docs, lambda own: find_items(own, benchmark).filter(~F.col("contaminated")))
