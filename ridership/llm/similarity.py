"""Near-duplicate documents: sets of five-word shingles joined at a Jaccard similarity of 0.8.

Two sets that similar must share a token among the first fifth or so of each, in whatever
order all tokens are put. The join puts them in several global orders and intersects what the
orders allow:

1. The first order puts frequent shingles last, so text that many documents share seldom
   makes candidates. Frequencies come from a fixed-size table of counters over all documents.
   Documents that share a prefix token form the group of that token's smallest set; a link
   always lies inside one group, and a group of n sets takes n rows, not n * n.
2. Each further order splits the groups: only sets connected by shared prefix tokens of that
   order stay together.
3. What is left is verified exactly on the whole sets, and each group hands on only the edges
   of a spanning forest of its links.

A group of more than ``GROUP_SETS`` sets is dealt out in blocks, so that every two of its sets
meet in one task and no task holds the whole group. Documents with equal sets are one set
throughout. Connected components give each document the smallest id reachable by links.

A shingle is a 64-bit hash, and so is the identity of a set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ridership.llm.batches import add_columns, broadcast_if_small, make_room, passing, stored
from ridership.llm.components import connected
from ridership.llm.words import hash_words, mix, shingle_hashes, text_slices

WIDTH = 5
#: Least similarity in hundredths.
SIMILAR = 80
COUNTERS = 1 << 20
#: Bits that mark the prefix tokens of more than one set.
MARKS = 1 << 27
#: Orders used after the first.
FURTHER_ORDERS = 2
GROUP_SETS = 1000
_COUNTER_SHIFT = np.uint64(64 - 20)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for _, raw, offsets in text_slices(column):
        words = hash_words(raw, offsets)
        for i in range(len(words)):
            yield np.unique(shingle_hashes(words.of(i), WIDTH))


def _text(batch: pa.RecordBatch) -> pa.Array:
    return batch.column(batch.schema.get_field_index("text"))


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """How far each counter stands above the others, 0 for most: the first order's main key.

    Every task counts the shingles of its documents in ``COUNTERS`` counters. The counts are
    added up by a few tasks and then by the driver, none of which holds more than two arrays.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            held: list[np.ndarray] = []
            size = 0
            for one in shingle_sets(_text(batch)):
                held.append(one)
                size += len(one)
                if size > 200_000:
                    np.add.at(counts, (np.concatenate(held) >> _COUNTER_SHIFT).astype(np.int64), 1)
                    held, size = [], 0
            if held:
                np.add.at(counts, (np.concatenate(held) >> _COUNTER_SHIFT).astype(np.int64), 1)
        yield pa.record_batch({"counts": pa.array([counts.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_buffer(), dtype=np.int64)
        yield pa.record_batch({"counts": pa.array([total.tobytes()], pa.binary())})

    counted = stored(docs.select("text").mapInArrow(count, "counts binary"), "counters")
    parts = max(1, int(counted.count() ** 0.5))
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for row in counted.repartition(parts).mapInArrow(add, "counts binary").toLocalIterator():
        counts += np.frombuffer(row[0], dtype=np.int64)
    usual = max(float(np.median(counts)), 1.0)
    above = (counts - usual - 4 * np.sqrt(usual)) / np.sqrt(usual)
    return np.clip(np.log2(np.maximum(above, 1)), 0, 15).astype(np.uint8)


def prefixes(one: np.ndarray, levels: np.ndarray, orders: int = 1 + FURTHER_ORDERS) -> list[np.ndarray]:
    """The prefix tokens of a set under the first ``orders`` orders. Tokens are 64-bit for the first
    order, which deals out the groups, and 32-bit for the others, which only compare within them."""
    if not len(one):
        return [one] * orders
    size = len(one) - -(-SIMILAR * len(one) // 100) + 1
    level = levels[(one >> _COUNTER_SHIFT).astype(np.int64)].astype(np.uint64) << np.uint64(60)
    out = []
    for order in range(orders):
        key = level | (mix(one + np.uint64(order)) >> np.uint64(4))
        first = np.partition(key, size - 1)[:size] if size < len(key) else key
        out.append(first if order == 0 else mix(first).astype(np.uint32))
    return out


def _identity(one: np.ndarray) -> int | None:
    if not len(one):
        return None
    return int(np.add.reduce(mix(one ^ np.uint64(len(one)))).astype(np.int64))


def signatures(docs: DataFrame, levels: Broadcast) -> DataFrame:
    """Per document: ``text_hash``, ``n_shingles``, ``set_id`` (null when empty) and ``tokens``,
    the prefix of the first order. ``levels`` are the :func:`frequency_levels`."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sizes, ids, tokens = [], [], []
        for one in shingle_sets(_text(batch)):
            sizes.append(len(one))
            ids.append(_identity(one))
            tokens.append(prefixes(one, levels.value, 1)[0].view(np.int64))
        return {
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_id": pa.array(ids, pa.int64()),
            "tokens": pa.array(tokens, pa.list_(pa.int64())),
        }

    new = {"n_shingles": T.LongType(), "set_id": T.LongType(), "tokens": T.ArrayType(T.LongType())}
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return add_columns(rows, new, compute).drop("text")


def in_blocks(members: DataFrame) -> DataFrame:
    """(key, set_id, n_shingles) of (group, set_id, n_shingles): a group of up to ``GROUP_SETS``
    sets is one block, a larger one is dealt out so that every two of its sets meet in a block.
    A block is cut where two neighbouring sizes are too far apart for a link across them."""
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / GROUP_SETS).cast("int").alias("parts"))
    large = sizes.filter("parts > 1")
    own = F.pmod(F.xxhash64("set_id"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = members.join(large, "group", "left").withColumn("own", own).withColumn("other", other)
    key = F.when(F.col("parts").isNull(), F.col("group")).otherwise(
        F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    )
    by_size = Window.partitionBy("key").orderBy("n_shingles", "set_id")
    cut = F.coalesce(100 * F.lag("n_shingles").over(by_size) < SIMILAR * F.col("n_shingles"), F.lit(True))
    last = F.coalesce(100 * F.col("n_shingles") < SIMILAR * F.lead("n_shingles").over(by_size), F.lit(True))
    blocks = dealt.select(key.alias("key"), "set_id", "n_shingles").withColumns({"cut": cut, "last": last})
    blocks = blocks.withColumn("run", F.sum(F.col("cut").cast("int")).over(by_size)).filter("not (cut and last)")
    return blocks.select(F.xxhash64("key", "run").alias("key"), "set_id")


def at_their_documents(blocks: DataFrame, one_each: DataFrame) -> DataFrame:
    """(at_id, at_hash, set_id, keys): the blocks of each set, at the document that stands for
    it. The table is narrow, so that the sets themselves are shuffled to their blocks only."""
    keys = blocks.groupBy("set_id").agg(F.collect_set("key").alias("keys"))
    return stored(keys.join(one_each, "set_id").select(F.col("at.doc_id").alias("at_id"), F.col("at.text_hash").alias("at_hash"), "set_id", "keys"), "blocks")


def _per_block(members: DataFrame, payload: str, handle: Callable[[np.ndarray, list[bytes]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Calls ``handle`` with the sets and payloads of each block; returns its (low, set_id) pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room(__name__)
        key, ids, held = None, [], []
        out: list[tuple[int, int]] = []
        for batch in batches:
            for row_key, set_id, data in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if row_key == key and set_id == ids[-1]:
                    continue  # a repeated row
                if row_key != key:
                    if len(ids) > 1:
                        out += handle(np.array(ids), held)
                    key, ids, held = row_key, [], []
                ids.append(set_id)
                held.append(data)
            if len(out) > 10_000:
                yield pa.record_batch({"low": pa.array([a for a, _ in out], pa.int64()), "set_id": pa.array([b for _, b in out], pa.int64())})
                out = []
        if len(ids) > 1:
            out += handle(np.array(ids), held)
        yield pa.record_batch({"low": pa.array([a for a, _ in out], pa.int64()), "set_id": pa.array([b for _, b in out], pa.int64())})

    rows = members.select("key", "set_id", payload).repartition("key").sortWithinPartitions("key", "set_id")
    return rows.mapInArrow(run, "low long, set_id long")


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """(first, member) of every member of each component of a symmetric boolean matrix that
    has two members or more."""
    left = np.ones(len(linked), dtype=bool)
    out = []
    for start in range(len(linked)):
        if not left[start]:
            continue
        left[start] = False
        reached, front = [start], [start]
        while front:
            new = np.flatnonzero(linked[front].any(axis=0) & left)
            left[new] = False
            front = new.tolist()
            reached += front
        if len(reached) > 1:
            out += [(start, member) for member in reached]
    return out


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    token, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = count > 1
    place = np.cumsum(shared) - 1
    use = shared[column]
    row, column = row[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 1024
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (first, first + width))
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[row[a:b], column[a:b] - first] = 1
        total += part @ part.T
    return total.astype(np.int64)


def share_further_tokens(ids: np.ndarray, packed: list[bytes]) -> Iterator[tuple[int, int]]:
    """Sets that stay together because they share prefix tokens under every further order."""
    tokens = [np.frombuffer(p, dtype="<u4").reshape(FURTHER_ORDERS, -1) for p in packed]
    allowed = np.ones((len(ids), len(ids)), dtype=bool)
    for order in range(FURTHER_ORDERS):
        allowed &= overlaps([np.unique(t[order]) for t in tokens]) > 0
    size = np.array([t.shape[1] for t in tokens])  # a fifth of the set's, rounded down, and one
    allowed &= 100 * np.minimum.outer(size, size) > SIMILAR * (np.maximum.outer(size, size) - 1)
    for first, member in forest(allowed):
        yield int(ids[first]), int(ids[member])


def verified_links(ids: np.ndarray, texts: list[str]) -> Iterator[tuple[int, int]]:
    """Edges that connect the same sets as all links of the block do. The sets are made from their
    texts here, as texts are smaller on their way than hashes."""
    sets = list(shingle_sets(pa.array(texts, pa.large_string())))
    both = overlaps(sets)
    size = np.array([len(s) for s in sets])
    union = size[:, None] + size[None, :] - both
    for first, member in forest(100 * both >= SIMILAR * union):
        if first != member:
            yield int(ids[first]), int(ids[member])


def marked(shared: DataFrame) -> np.ndarray:
    """A bit for each of ``MARKS`` slots, set where a token of ``shared`` falls into the slot."""
    slots = shared.select(F.expr(f"token & {MARKS - 1}L").alias("slot"))
    found = slots.groupBy(F.expr("slot >> 6").alias("word")).agg(F.expr("bit_or(1L << cast(slot & 63 as int))").alias("bits")).toArrow()
    out = np.zeros(MARKS // 64, dtype=np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def with_marked_tokens(sets: DataFrame, marks: np.ndarray) -> DataFrame:
    """``sets`` with only the tokens whose slot is marked. The others are in one set only, so
    most tokens needn't be shuffled to find the groups."""
    known = sets.sparkSession.sparkContext.broadcast(marks)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(batch.schema.get_field_index("tokens"))
        tokens = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        slot = tokens & (MARKS - 1)
        keep = known.value[slot >> 6] >> (slot & 63) & 1 == 1
        lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        before = np.append(0, np.cumsum(keep))
        offsets = before[np.append(0, np.cumsum(lengths))]
        return {"tokens": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens[keep]))}

    return add_columns(sets, {"tokens": T.ArrayType(T.LongType())}, compute)


def links(docs: DataFrame, marks: DataFrame, levels: Broadcast, remove_marks: Callable[[], None] = lambda: None) -> DataFrame:
    """(low, set_id): edges that connect exactly the sets that chains of links connect.
    ``remove_marks`` is called when the signatures aren't needed any more."""
    sets = marks.filter("set_id is not null")
    tokens = sets.select(F.explode("tokens").alias("token"), "set_id")
    shared = tokens.groupBy("token").agg(F.min("set_id").alias("group"), F.max("set_id").alias("last"))
    shared = stored(shared.filter("group < last").select("token", "group"), "shared-tokens")
    tokens = with_marked_tokens(sets.select("set_id", "tokens"), marked(shared)).select(F.explode("tokens").alias("token"), "set_id")
    members = stored(tokens.join(shared, "token").select("group", "set_id").distinct(), "candidates")
    one_each = sets.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("at"), F.min("n_shingles").alias("n_shingles"))
    one_each = stored(one_each.join(members.select("set_id").distinct(), "set_id", "left_semi"), "candidate-sets")
    remove_marks()
    sized = one_each.select("set_id", "n_shingles")
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def to_blocks(groups: DataFrame) -> DataFrame:
        wanted = at_their_documents(in_blocks(groups.join(sized, "set_id")), one_each)
        same = rows["doc_id"].eqNullSafe(F.col("at_id")) & (rows["text_hash"] == F.col("at_hash"))
        return rows.join(broadcast_if_small(wanted), same).select("set_id", "keys", "text")

    def further(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        packed = [np.concatenate(prefixes(one, levels.value)[1:]).astype("<u4").tobytes() for one in shingle_sets(_text(batch))]
        return {"further": pa.array(packed, pa.binary())}

    packed = add_columns(to_blocks(members), {"further": T.BinaryType()}, further).select("set_id", "further", F.explode("keys").alias("key"))
    narrowed = stored(_per_block(packed, "further", share_further_tokens).withColumnRenamed("low", "group").distinct(), "narrowed")
    whole = to_blocks(narrowed).select("set_id", "text", F.explode("keys").alias("key"))
    return _per_block(whole, "text", verified_links).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``text_hash``, ``n_shingles`` and ``component_id``, the smallest doc_id
    that links reach, itself included.

    A text without words has no shingles and is linked with nothing. Repeated rows all stay and
    share a component; a null doc_id counts only where the whole component has no other id.
    """
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs))
    marks, remove = passing(signatures(docs, levels), "signatures")
    known = stored(marks.select("doc_id", "text_hash", "n_shingles", "set_id"), "sets")
    labels = connected(links(docs, marks, levels, remove).toDF("a", "b"))
    known = known.join(labels, known["set_id"] == labels["node"], "left")
    known = known.withColumn("label", F.coalesce("label", "set_id")).drop("node", "set_id")
    least = known.filter("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return known.join(least, "label", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest
    doc_id. Texts without words stay; so do rows that repeat a kept row's id and text."""
    extra = near_duplicates(docs).filter("component_id != doc_id").select("doc_id", "text_hash").distinct()
    extra = stored(extra.toDF("_extra_id", "_extra_hash"), "near-duplicates")
    same = (docs["doc_id"] == F.col("_extra_id")) & (F.xxhash64(docs["text"]) == F.col("_extra_hash"))
    return docs.join(broadcast_if_small(extra), same, "left_anti")
