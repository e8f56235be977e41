"""A language model over words: a probabilistic suffix tree.

The tree's states are contexts of one or more words. A context is followed up only when it occurs
``LEAST_USES`` times, and a next word gets a probability of its own in a context only where it
differs clearly from what the shorter context says (a likelihood-ratio test). All other words keep
the shorter context's distribution, scaled so that everything adds up to one. A text is scored by
the longest context known at each word, and the root is the smoothed word frequency.

Frequencies are taken over all training texts, level by level: a run of k + 1 words can be frequent
only if both runs of k words in it are. The tree grows with the corpus, so it is a Spark table.
Each run of words has one entry: by how much it changes a text's log probability against the
shorter runs alone. A text's score is then the sum of its runs' entries. The most frequent entries
are looked up in the tasks, the rest are joined.

An unknown word is one event, as if all unknown words were the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridership.llm.batches import add_columns, fold, passing, stored
from ridership.llm.words import Lookup, hash_words, text_slices

#: Share of all training words from which an entry is looked up in the tasks instead of joined.
#: It bounds the memory of a task and has no influence on the scores.
LOOKED_UP = 5e-7
#: Fewest uses of a context and of a continuation, whatever the size of the corpus.
LEAST_USES = 4
DEPTH = 3
#: Taken off every count for words not seen, and the evidence (in log-likelihood) that a
#: continuation needs.
DISCOUNT, EVIDENCE = 0.5, 6.0
#: Hash of the token that ends every text.
END = np.uint64(0x5851F42D4C957F2D)
#: Most bits of a sieve, as a power of two. In a far larger corpus a sieve lets more keys through,
#: which costs time but changes no count.
SIEVE_BITS = 29


def token_slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word hashes with an end after each text, place of each end) for runs of texts."""
    for _, raw, offsets in text_slices(column, 1 << 18):
        words = hash_words(raw, offsets)
        tokens = np.insert(words.hashes, words.starts[1:], END)
        yield tokens, words.starts[1:] + np.arange(len(words))


def _text(batch: pa.RecordBatch) -> pa.Array:
    return batch.column(batch.schema.get_field_index("text"))


def runs(tokens: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``DEPTH`` + 1 words: (places where such a run ends, key of the run at every
    place). A run lies within one text."""
    begins = np.append(0, ends[:-1] + 1)
    before = np.arange(len(tokens)) - np.repeat(begins, ends - begins + 1)
    keys = tokens
    for length in range(DEPTH + 1):
        if length:
            turned = keys[:-1] << np.uint64(21) | keys[:-1] >> np.uint64(43)
            keys = np.append(tokens[:1], turned ^ tokens[1:])
        yield np.flatnonzero(before >= length), keys


def longer(context: Column, word: Column) -> Column:
    """Key of a run with one more word, as in ``runs``."""
    return F.shiftleft(context, 21).bitwiseOR(F.shiftrightunsigned(context, 43)).bitwiseXOR(word)


class Sieve:
    """Tells which 64-bit keys may be among those seen ``least`` times: all that are, and a few
    others. ``keys`` yields the keys of a batch of ``rows``; at most ``size`` different ones are known.

    Keys are shuffled as 32 bits each, beside the part of the key space that they lie in."""

    def __init__(self, rows: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], size: int, least: int = 1) -> None:
        parts = min(20, max(6, (size >> 20).bit_length()))
        self.bits = bits = min(SIEVE_BITS, max(16, (8 * size).bit_length())) - parts
        self.parts = parts

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.sort(keys(batch) >> np.uint64(32 - parts))
                more = np.zeros(len(found), dtype=bool)
                more[least:] = found[least:] == found[:-least]
                found = found[~more]  # a key counts up to ``least`` times only
                part, first = np.unique(found >> np.uint64(32), return_index=True)
                packed = [codes.tobytes() for codes in np.split(found.astype(np.uint32), first[1:])][: len(part)]
                yield pa.record_batch([pa.array(part.astype(np.int64)), pa.array(packed, pa.binary())], names=["part", "codes"])

        def mark(group: pa.Table) -> pa.Table:
            codes = np.sort(np.frombuffer(b"".join(group["codes"].to_pylist()), dtype=np.uint32))
            codes = codes[least - 1 :][codes[least - 1 :] == codes[: len(codes) - least + 1]]
            marks = np.zeros(1 << bits, dtype=bool)
            for at in places_of(codes, bits):
                marks[at] = True
            return pa.table({"part": group["part"][:1], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

        packed = rows.mapInArrow(pack, "part long, codes binary")
        self.marks = np.zeros((1 << parts, (1 << bits) // 8), dtype=np.uint8)
        for row in packed.groupBy("part").applyInArrow(mark, "part long, marks binary").collect():
            self.marks[row.part] = np.frombuffer(row.marks, dtype=np.uint8)
        self.marks = self.marks.ravel()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        part = keys >> np.uint64(64 - self.parts) << np.uint64(self.bits)
        first, second = places_of((keys >> np.uint64(32 - self.parts)).astype(np.uint32), self.bits)
        return self._marked(part | first) & self._marked(part | second)

    def _marked(self, at: np.ndarray) -> np.ndarray:
        return (self.marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def places_of(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of ``bits`` bits that a code of 32 bits marks."""
    return codes >> np.uint32(32 - bits), codes * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)


def sieve_of(table: DataFrame) -> Sieve:
    """Knows the column ``key`` of a table."""
    return Sieve(table.select("key"), lambda batch: batch.column(0).to_numpy().view(np.uint64), table.count())


def count_words(docs: DataFrame) -> DataFrame:
    """(key, uses) of all words and of the texts' ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [tokens for tokens, _ in token_slices(_text(batch))]
            key, uses = np.unique(np.concatenate([np.zeros(0, np.uint64), *tokens]), return_counts=True)
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(uses.astype(np.int64))], names=["key", "uses"])

    return docs.select("text").mapInArrow(count, "key long, uses long").groupBy("key").agg(F.sum("uses").alias("uses"))


def repeated_runs(docs: DataFrame, length: int, shorter: Broadcast[Sieve], total: int) -> Sieve:
    """Knows the runs of ``length`` + 1 words that are used ``LEAST_USES`` times. ``shorter`` knows
    those of ``length`` words, ``total`` is the number of all words."""

    def keys(batch: pa.RecordBatch) -> np.ndarray:
        out = [np.zeros(0, np.uint64)]
        for tokens, ends in token_slices(_text(batch)):
            found = list(islice(runs(tokens, ends), length + 1))
            may, (places, key) = shorter.value(found[length - 1][1]), found[length]
            out.append(key[places[may[places] & may[places - 1]]])
        return np.concatenate(out)

    return Sieve(docs.select("text"), keys, total // LEAST_USES, LEAST_USES)


def count_continuations(docs: DataFrame, length: int, repeated: Broadcast[Sieve]) -> DataFrame:
    """(context, word, uses) of the words after contexts of ``length`` words, where they are used
    ``LEAST_USES`` times. ``repeated`` knows these runs, so hardly any other is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contexts, words, keys = ([np.zeros(0, np.uint64)] for _ in range(3))
            for tokens, ends in token_slices(_text(batch)):
                found = list(islice(runs(tokens, ends), length + 1))
                places, key = found[length]
                places = places[repeated.value(key[places])]
                contexts.append(found[length - 1][1][places - 1])
                words.append(tokens[places])
                keys.append(key[places])
            _, first, uses = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
            columns = [np.concatenate(contexts)[first].view(np.int64), np.concatenate(words)[first].view(np.int64), uses.astype(np.int64)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["context", "word", "uses"])

    counted = docs.select("text").mapInArrow(count, "context long, word long, uses long")
    return counted.groupBy("context", "word").agg(F.sum("uses").alias("uses")).filter(F.col("uses") >= LEAST_USES)


def grow(level: DataFrame, continuations: DataFrame, length: int) -> tuple[DataFrame, Callable[[], None]]:
    """The next level, stored, and a function that removes it again: one row for each continuation
    of the contexts in ``level``.

    ``shorter`` is the run without its first word, ``chance`` the log probability of its last word
    after the others, ``scale`` what the context scales the shorter one's probabilities by (as a
    logarithm), and ``gain`` what the continuation's own probability adds to the scaled one.
    """
    contexts = level.select(F.col("key").alias("context"), F.col("uses").alias("seen"), F.col("shorter").alias("rest"))
    parents = level.select(F.col("key").alias("shorter"), F.col("chance").alias("parent"))
    rows = continuations.join(contexts, "context").withColumn("key", longer(F.col("context"), F.col("word")))
    rows = rows.withColumn("shorter", F.col("word") if length == 1 else longer(F.col("rest"), F.col("word"))).join(parents, "shorter")
    rows = rows.withColumn("own", F.log((F.col("uses") - DISCOUNT) / F.col("seen")))
    rows = rows.withColumn("told", F.col("uses") * F.abs(F.col("own") - F.col("parent")) >= EVIDENCE)
    rows, remove = passing(rows.drop("rest", "word"), "continuations")

    def left(name: str) -> Column:
        return F.greatest(1 - F.sum(F.when(F.col("told"), F.exp(name)).otherwise(0.0)), F.lit(1e-9))

    scales = rows.groupBy("context").agg(F.log(left("own") / left("parent")).alias("scale"))
    scaled = F.col("parent") + F.col("scale")
    grown = rows.join(scales, "context").select(
        "key", "shorter", "uses", "context", "seen", "scale",
        F.when(F.col("told"), F.col("own")).otherwise(scaled).alias("chance"),
        F.when(F.col("told"), F.col("own") - scaled).otherwise(0.0).alias("gain"),
    )
    grown = passing(grown, "level")
    remove()
    return grown


def learn(docs: DataFrame) -> tuple[list[DataFrame], DataFrame, int, int, list[Callable[[], None]]]:
    """(levels, counts of all words, number of words, number of distinct words, functions that
    remove the stored tables behind them) of the texts. The first level has the frequent words, the
    others are as ``grow`` returns them."""
    counts, remove = passing(count_words(docs), "word-counts")
    done = [remove]
    total, distinct = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count("*")).first()
    chance = F.log((F.col("uses") - DISCOUNT) / max(total, 1))
    words = counts.filter(F.col("uses") >= LEAST_USES)
    levels = [words.select("key", F.lit(None).cast("long").alias("shorter"), "uses", chance.alias("chance"))]
    share = docs.sparkSession.sparkContext.broadcast
    repeated = share(sieve_of(levels[0]))
    for length in range(1, DEPTH + 1):
        if levels[-1].isEmpty():
            break
        shorter, repeated = repeated, share(repeated_runs(docs, length, repeated, total))
        shorter.destroy()  # executors keep a copy on disk
        level, remove = grow(levels[-1], count_continuations(docs, length, repeated), length)
        levels.append(level)
        done.append(remove)
        # Spark deletes a finished shuffle's files once the JVM has collected its plan.
        docs.sparkSession.sparkContext._jvm.System.gc()
    repeated.destroy()
    return levels, counts, total, distinct, done


def entries(levels: list[DataFrame], counts: DataFrame, total: int, distinct: int) -> DataFrame:
    """(key, uses, known, base, score): what each use of a word or run adds to a text's number of
    known words and to its two scores, beyond what its shorter runs add."""
    parts = counts.select("key", "uses", F.lit(1).alias("known"), F.lit(0.0).alias("gain"))
    for level in levels[1:]:
        parts = parts.union(level.filter("gain != 0").select("key", "uses", F.lit(0), "gain"))
        # A context is always followed by a word or the text's end, so its scale counts at each use.
        parts = parts.union(level.filter("scale != 0").select("context", "seen", F.lit(0), "scale").distinct())
    whole = parts.groupBy("key").agg(F.max("uses").alias("uses"), F.max("known").alias("known"), F.sum("gain").alias("gain"))
    is_word, uses = F.col("known") == 1, F.col("uses")
    base = F.when(is_word, F.log10((uses + 0.5) / (total + 0.5 * (distinct + 1)))).otherwise(0.0)
    root = F.when(is_word, F.log10((uses - DISCOUNT) / max(total, 1))).otherwise(0.0)
    return whole.select("key", "uses", "known", base.alias("base"), (root + F.col("gain") / float(np.log(10))).alias("score"))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (smoothed word
    frequencies alone) and ``score``, both log10 probabilities of the whole text.

    A null or empty text has one token, its end. Without training texts every word is unknown
    and both scores are 0. Repeated rows are scored alike.
    """
    levels, counts, total, distinct, done = learn(training)
    table = stored(entries(levels, counts, total, distinct), "entries")
    for remove in done:
        remove()
    often = F.col("uses") >= max(LEAST_USES, LOOKED_UP * total)
    top = table.filter(often).toArrow()
    worth = np.stack([top[name].to_numpy().astype(float) for name in ("known", "base", "score")])
    others = table.filter(~often)
    shared = docs.sparkSession.sparkContext.broadcast((Lookup(top["key"].to_numpy().view(np.uint64)), worth, sieve_of(others)))

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        find, worth, others = shared.value
        sizes, sums, rare = [], [], []
        for tokens, ends in token_slices(_text(batch)):
            begins = np.append(0, ends[:-1] + 1)
            sizes.append(ends - begins + 1)
            added, open_places, open_keys = np.zeros((3, len(tokens))), [], []
            for places, keys in runs(tokens, ends):
                keys = keys[places]
                found = find(keys)
                hit = found >= 0
                added[:, places[hit]] += worth[:, found[hit]]
                left = np.flatnonzero(~hit)
                left = left[others(keys[left])]
                open_places.append(places[left])
                open_keys.append(keys[left])
            sums.append(np.add.reduceat(added, begins, axis=1))
            place = np.concatenate(open_places)
            order = np.argsort(place, kind="stable")
            rare += np.split(np.concatenate(open_keys)[order].view(np.int64), np.searchsorted(place[order], begins[1:]))
        known, base, score = np.concatenate([np.zeros((3, 0)), *sums], axis=1)
        return {
            "n_tokens": pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]), pa.int64()),
            "n_known": pa.array(known.astype(np.int64)),
            "base_score": pa.array(base),
            "score": pa.array(score),
            "rare": pa.array(rare, pa.list_(pa.int64())),
        }

    new = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType(), "rare": T.ArrayType(T.LongType())}
    scored = add_columns(docs, new, compute).drop("text").withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "scores")
    shared.destroy()
    docs.sparkSession.sparkContext._jvm.System.gc()
    more = scored.select("row", F.explode("rare").alias("key")).join(others.select("key", "known", "base", "score"), "key")
    more = more.groupBy("row").agg(*[F.sum(name).alias(f"more_{name}") for name in ("known", "base", "score")])
    whole = scored.join(more, "row", "left")
    for name, to in (("known", "n_known"), ("base", "base_score"), ("score", "score")):
        whole = whole.withColumn(to, F.col(to) + F.coalesce(f"more_{name}", F.lit(0)))
    unknown = F.col("n_tokens") - F.col("n_known")
    whole = whole.withColumn("base_score", F.col("base_score") + unknown * float(np.log10(0.5 / (total + 0.5 * (distinct + 1)))))
    whole = whole.withColumn("score", F.col("score") + unknown * float(np.log10(DISCOUNT * distinct / total if total else 1.0)))
    return whole.withColumn("train_tokens", F.lit(total).cast("long")).drop("row", "rare", "more_known", "more_base", "more_score")


def text_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents; one fold of five (by id) is held out from learning."""
    folded = docs.select("doc_id", "text", (fold("doc_id", 5) == 1).alias("held_out"))
    return score_texts(folded, folded.filter("not held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
