"""Toxicity of texts from subword embeddings.

Every word is represented by its character n-grams, blanks at its ends included, so a misspelt
word shares most of its vectors with the known one. The vectors of a passage's n-grams are
averaged and a linear softmax turns the average into a probability; vectors and softmax are
trained together in numpy. A passage is 30 words long, since a few words in a long text would
vanish in its average. It may begin at any word, so that words close to each other always share
one, and a text is as toxic as its most toxic passage.

Labels belong to whole texts. Training therefore starts from the passage of each toxic text
whose n-grams are most typical of toxic texts, and chooses again by the model's own scores.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridership.llm.batches import add_columns, fold
from ridership.llm.words import hash_words, text_slices

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
DIMENSIONS = 8
PASSAGE_WORDS = 30
#: Labelled texts of each class taken to learn from.
TEXTS_PER_CLASS = 1000
#: Zero vectors in every average, so that a few unusual n-grams alone don't decide.
PADDING = 100
EPOCHS, CHOICES, STEP = 10, 2, 0.5
#: Passages of clean texts to learn from, for each text in the sample.
CLEAN_PASSAGES = 4
THRESHOLD = 0.3
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def word_grams(raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(buckets, word of each bucket, text of each word) of the texts in ``raw``. Each text has at
    least one word, which may be without n-grams."""
    parts = [b" " + raw[a:b].lower() + b" " for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    data = np.frombuffer(b"".join(parts) + b"    ", dtype=np.uint8)
    space = _SPACES[data]
    data = np.where(space, np.uint8(32), data)
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    size = len(data) - 4
    word = np.cumsum(space[:-1] & ~space[1:])[:size]  # a word's first n-gram begins at its blank
    text = np.zeros(size, dtype=np.int64)
    text[starts[1:]] = 1
    text = np.cumsum(text)
    words = hash_words(data.tobytes(), np.append(starts, len(data)))
    fresh = np.ones(len(words.hashes) + 1, dtype=bool)
    fresh[2:] = words.hashes[1:] != words.hashes[:-1]
    fresh[np.minimum(words.starts[:-1] + 1, len(fresh) - 1)] = True
    number = np.cumsum(fresh)[word]  # a word said again and again counts once
    new = np.ones(size, dtype=bool)
    new[1:] = (number[1:] != number[:-1]) | (text[1:] != text[:-1])
    owner = np.cumsum(new) - 1
    wide = data.astype(np.uint64)
    key = wide[:size] | wide[1 : size + 1] << np.uint64(8)
    inner = space[1 : size + 1].copy()
    buckets, owners = [], []
    for n in SIZES:
        key = key | wide[n - 1 : size + n - 1] << np.uint64(8 * (n - 1))
        use = ~inner & fresh[word]
        hashed = (key * np.uint64(0x9E3779B97F4A7C15 + 2 * n)) >> np.uint64(64 - 17)
        buckets.append(hashed[use].astype(np.int32))
        owners.append(owner[use])
        inner |= space[n - 1 : size + n - 1]
    return np.concatenate(buckets), np.concatenate(owners), text[new]


def passages_of(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first words, ends) of all passages, given the text of each word. A shorter text is one
    passage."""
    first = np.arange(len(text))
    end = np.searchsorted(text, text, side="right")
    whole = (first + PASSAGE_WORDS <= end) | np.append(True, text[1:] != text[:-1])
    return first[whole], np.minimum(first + PASSAGE_WORDS, end)[whole]


class ToxicityModel:
    """N-gram vectors and softmax. For scoring, the two are multiplied out to one weight per
    n-gram, as both the average and the softmax's input are linear."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        # Multiples of a power of two add up exactly, so a passage's sum is the same in any text.
        self.weights, self.bias = np.round(weights.astype(float) * (1 << 24)) / (1 << 24), float(bias)

    def passages(self, buckets: np.ndarray, word: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log odds of the passages that begin and end at the given words."""
        number = int(end[-1])
        total = np.append(0, np.cumsum(np.bincount(word, self.weights[buckets], number)))
        size = np.append(0, np.cumsum(np.bincount(word, minlength=number)))
        return (total[end] - total[first]) / (size[end] - size[first] + PADDING) + self.bias

    def texts(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        buckets, word, text = word_grams(raw, offsets)
        first, end = passages_of(text)
        margin = self.passages(buckets, word, first, end)
        worst = np.maximum.reduceat(margin, np.searchsorted(text[first], np.arange(len(offsets) - 1)))
        return 1 / (1 + np.exp(-np.clip(worst, -50, 50)))


def _fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Trains vectors and softmax on bags of n-grams by adaptive gradient steps."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.bincount(labels, minlength=2) / len(labels)).astype(np.float32)
    seen, seen_softmax, seen_bias = np.full(BUCKETS, 1e-8, dtype=np.float32), np.full((DIMENSIONS, 2), 1e-4), np.full(2, 1e-4)
    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 64)):
            size = np.array([len(bags[i]) for i in part])
            grams, owner = np.concatenate([bags[i] for i in part]), np.repeat(np.arange(len(part)), size)
            begins = np.cumsum(size) - size
            size = size + PADDING
            mean = np.add.reduceat(vectors[grams], begins, axis=0) / size[:, None]
            out = mean @ softmax + bias
            chance = np.exp(out - out.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            wrong = (chance - np.eye(2)[labels[part]]) / len(part)
            back = wrong @ softmax.T / size[:, None]
            used, place = np.unique(grams, return_inverse=True)
            slope = np.stack([np.bincount(place, back[owner, k], len(used)) for k in range(DIMENSIONS)], axis=1)
            seen[used] += (slope**2).mean(axis=1)
            vectors[used] -= STEP * slope / np.sqrt(seen[used])[:, None]
            slope = mean.T @ wrong
            seen_softmax += slope**2
            softmax -= (0.1 * slope / np.sqrt(seen_softmax)).astype(np.float32)
            seen_bias += wrong.sum(axis=0) ** 2
            bias -= (0.1 * wrong.sum(axis=0) / np.sqrt(seen_bias)).astype(np.float32)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0])


def learn(texts: list[str], labels: list[int]) -> ToxicityModel:
    """A model of labelled texts (1: toxic). With no text of one class, every text gets that
    class's opposite with near certainty."""
    toxic = np.array(labels, dtype=np.int64)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(BUCKETS), 9.0 if len(toxic) and toxic[0] else -9.0)
    grams, words, owners = [], [], []
    in_class = [np.zeros(BUCKETS), np.zeros(BUCKETS)]
    done = before = 0
    for _, raw, offsets in text_slices(pa.array(texts, pa.string())):
        buckets, word, text = word_grams(raw, offsets)
        order = np.argsort(word, kind="stable")
        grams.append(buckets[order])
        words.append(word[order] + before)
        owners.append(text + done)
        done += len(offsets) - 1
        before += len(text)
    grams, words, owner = np.concatenate(grams), np.concatenate(words), np.concatenate(owners)
    cuts = np.searchsorted(words, np.arange(len(owner) + 1))  # where each word's n-grams begin
    for i in range(len(texts)):
        a, b = cuts[np.searchsorted(owner, (i, i + 1))]
        in_class[toxic[i]][np.unique(grams[a:b])] += 1
    odds = np.log((in_class[1] + 1) / (toxic.sum() + 2)) - np.log((in_class[0] + 1) / ((1 - toxic).sum() + 2))
    model = ToxicityModel(np.where(odds > 1, odds, 0), 0.0)
    rng = np.random.default_rng(3)
    first, end = passages_of(owner)
    filled = cuts[first] < cuts[end]
    if not filled.any():
        return ToxicityModel(np.zeros(BUCKETS), -9.0)
    for _ in range(CHOICES):
        score = np.where(filled, model.passages(grams, words, first, end), -np.inf)
        best = np.lexsort((-score, owner[first]))
        best = best[np.append(True, np.diff(owner[first[best]]) != 0)]  # the worst passage of each text
        clean = np.flatnonzero(toxic[owner[first]] == 0)
        chosen = np.unique(np.append(best, rng.choice(clean, min(len(clean), CLEAN_PASSAGES * len(texts)), replace=False)))
        chosen = chosen[filled[chosen]]
        model = _fit([grams[cuts[first[i]] : cuts[end[i]]] for i in chosen], toxic[owner[first[chosen]]])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> tuple[list[str], list[int]]:
    """Up to ``per_class`` whole texts labelled toxic and as many labelled clean, by a hash of
    the id."""
    picks = None
    for value in (0, 1):
        one = labels.filter(F.col("toxic") == value).select("doc_id", "toxic").distinct()
        one = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picks = one if picks is None else picks.union(one)
    rows = docs.select("doc_id", "text").join(F.broadcast(picks), "doc_id").select("doc_id", "text", "toxic").collect()
    rows = sorted(rows, key=lambda r: (r[0], r[1] or "", r[2]))[: 4 * per_class]
    return [r[1] or "" for r in rows], [r[2] for r in rows]


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic. A null text is scored as
    an empty one; equal texts get equal scores."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(batch.schema.get_field_index("text"))
        scores = [known.value.texts(raw, offsets) for _, raw, offsets in text_slices(column)]
        return {"score": pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())}

    return add_columns(docs, {"score": T.DoubleType()}, compute)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document; one fold of four (by id) is held out from learning."""
    model = learn(*labelled_sample(docs, labels.filter(fold("doc_id", 4) != 2)))
    folded = docs.select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    return score_texts(folded, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
