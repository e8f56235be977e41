"""Language identification with unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. The probability
of a word in a language is the sum over all ways to cut it into pieces, computed by a forward
pass over its bytes; a text's is the product over its words. Single bytes are pieces too, so
every word has at least one segmentation. The piece probabilities are learned by expectation
maximisation on a bounded sample of labelled texts.

New words go through the forward pass together, grouped by length; scores of recent words are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ridership.llm.batches import add_columns, fold, kept_by_worker
from ridership.llm.words import Lookup, mix

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Labelled texts taken per language to learn from.
TEXTS_PER_LANGUAGE = 300
ROUNDS = 3
#: A word of more bytes is scored in parts of this many, each on its own.
LONGEST_WORD = 40
#: Every byte's share of a probability is raised by this, so that those of long words stay above 0.
RAISE = 1e4
#: Words whose scores a task keeps.
KEPT_WORDS = 200_000
SMOOTHING = 0.02
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _word_matrix(words: list[bytes]) -> np.ndarray:
    """Words of equal length as rows of bytes."""
    return np.frombuffer(b"".join(words), dtype=np.uint8).reshape(len(words), -1)


class Pieces:
    """The pieces of a vocabulary file with a hash lookup for byte strings."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = {bytes([b]) for b in range(256)}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)):
                texts.add(model.id_to_piece(i).replace("▁", " ").lower().encode())
        self.texts = sorted(t for t in texts if len(t) <= 16)
        self.longest = max(map(len, self.texts))
        keys = np.array([self._hash(np.frombuffer(t, dtype=np.uint8)[None, :])[0] for t in self.texts], dtype=np.uint64)
        self.lookup = Lookup(keys)
        self.raised = RAISE ** np.array([len(t) for t in self.texts], dtype=float)

    @staticmethod
    def _hash(rows: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rows), dtype=np.uint64)
        for column in rows.T:
            out = (out + column.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        return mix(out)

    def lattice(self, rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, rows with a piece there, the pieces), by start and then end."""
        length = rows.shape[1]
        columns = rows.T.astype(np.uint64) + np.uint64(1)
        for start in range(length):
            key = np.zeros(len(rows), dtype=np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                key = (key + columns[end - 1]) * np.uint64(0x9E3779B97F4A7C15)
                found = self.lookup(mix(key))
                at = np.flatnonzero(found >= 0)
                if len(at):
                    yield start, end, at, found[at]

    def forward(self, rows: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Probability of each word in each language, over all segmentations."""
        sums = np.zeros((rows.shape[1] + 1, len(rows), chances.shape[1]))
        sums[0] = 1.0
        for start, end, at, found in self.lattice(rows):
            sums[end][at] += sums[start][at] * chances[found]
        return sums[-1]

    def expected(self, rows: np.ndarray, counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece in words seen ``counts`` times, for one language."""
        length, chances = rows.shape[1], chances * self.raised
        ahead, behind = np.zeros((length + 1, len(rows))), np.zeros((length + 1, len(rows)))
        ahead[0] = behind[length] = 1.0
        edges = list(self.lattice(rows))
        for start, end, at, found in edges:
            ahead[end][at] += ahead[start][at] * chances[found]
        for start, end, at, found in reversed(edges):
            behind[start][at] += behind[end][at] * chances[found]
        uses = np.zeros(len(self.texts))
        weight = counts / ahead[length]
        for start, end, at, found in edges:
            uses += np.bincount(found, ahead[start][at] * chances[found] * behind[end][at] * weight[at], len(uses))
        return uses


@kept_by_worker
def pieces(path: str) -> Pieces:
    """The pieces of a vocabulary file, loaded once per process."""
    return Pieces(path)


def words_of(text: bytes) -> list[bytes]:
    """Words with the blank that marks their start, long ones in parts."""
    words = [b" " + w for w in WORD.findall(text)]
    if max(map(len, words), default=0) > LONGEST_WORD:
        words = [w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def by_length(words: list[bytes], most: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in ``words``, their byte matrix) for each length, about ``most`` words at a time."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for part in np.array_split(places, max(1, len(places) // most)):
            yield part, _word_matrix([words[i] for i in part])


class LanguageModel:
    """Piece probabilities of several languages."""

    def __init__(self, languages: list[str], chances: np.ndarray) -> None:
        self.languages, self.chances = languages, chances

    @classmethod
    def learn(cls, vocabulary_file: str, texts: dict[str, list[str]], rounds: int = ROUNDS) -> LanguageModel:
        known = pieces(vocabulary_file)
        columns = []
        for language in sorted(texts):
            counts: dict[bytes, int] = {}
            for text in texts[language]:
                for word in words_of(text.lower().encode()):
                    counts[word] = counts.get(word, 0) + 1
            words, seen = list(counts), np.array(list(counts.values()), dtype=float)
            groups = list(by_length(words))
            chances = np.full(len(known.texts), 1 / len(known.texts))
            for _ in range(rounds):
                uses = np.full(len(chances), SMOOTHING)
                for places, rows in groups:
                    uses += known.expected(rows, seen[places], chances)
                chances = uses / uses.sum()
            columns.append(chances)
        return cls(sorted(texts), np.stack(columns, axis=1) if columns else np.zeros((len(known.texts), 0)))

    def word_scores(self, vocabulary_file: str, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        known = pieces(vocabulary_file)
        chances = self.chances * known.raised[:, None]
        for places, rows in by_length(words, max(64, 16384 // max(1, len(self.languages)))):
            out[places] = np.log(known.forward(rows, chances)) - rows.shape[1] * np.log(RAISE)
        return out


class WordScores:
    """Scores of the words met so far, so that a repeated word is scored once."""

    def __init__(self, model: LanguageModel, vocabulary_file: str) -> None:
        self.model, self.vocabulary_file = model, vocabulary_file
        self.places: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def __call__(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """For each text, its words' log probabilities in each language."""
        if len(self.places) > KEPT_WORDS:
            self.places, self.scores = {}, self.scores[:0]
        before, places = len(self.places), self.places
        number = places.setdefault
        seen = [np.fromiter((number(w, len(places)) for w in words_of(t)), dtype=np.int64) for t in texts]
        new = self.model.word_scores(self.vocabulary_file, list(islice(places, before, None)))
        self.scores = np.concatenate([self.scores, new])
        return (self.scores[words] for words in seen)


def labelled_sample(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, list[str]]:
    """Up to ``per_language`` different whole texts of each label, chosen by a hash of the text."""
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    ranked = usable.select("lang", F.xxhash64("text").alias("pick")).distinct()
    order = Window.partitionBy("lang").orderBy("pick")
    picks = ranked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
    picks = picks.select("lang", "pick")
    texts: dict[str, list[str]] = {}
    chosen = usable.withColumn("pick", F.xxhash64("text")).join(F.broadcast(picks), ["lang", "pick"], "left_semi")
    for language, text in chosen.select("lang", "text").dropDuplicates().collect():
        texts.setdefault(language, []).append(text)
    return texts


def identify(docs: DataFrame, model: LanguageModel, vocabulary_file: str) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language against the
    others.

    A text that is null or has no letter gets ``und`` with score 0, and so does every text when
    the model knows no language. Only the text decides; equal texts get equal answers.
    """

    scores_of = WordScores(model, vocabulary_file)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(batch.schema.get_field_index("text"))
        lowered = pc.utf8_lower(column).fill_null("").cast(pa.large_binary()).to_pylist()
        names, sure = [], []
        for text, words in zip(column, scores_of(lowered), strict=True):
            value = text.as_py()
            if value is None or not len(words) or not model.languages or not LETTER.search(value):
                names.append(UNKNOWN)
                sure.append(0.0)
                continue
            total = words.sum(axis=0)
            best = int(total.argmax())
            names.append(model.languages[best])
            sure.append(float(1 / np.exp(np.maximum(total - total[best], -700)).sum()))
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(sure, pa.float64())}

    return add_columns(docs, {"lang_pred": T.StringType(), "score": T.DoubleType()}, compute)


def predicted_languages(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Language of every document; one fold of four (by id) is held out from learning."""
    folded = docs.select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    learn = docs.filter(fold("doc_id", 4) != 2)
    model = LanguageModel.learn(vocabulary_file, labelled_sample(learn))
    return identify(folded, model, vocabulary_file).select("doc_id", "held_out", "lang_pred", "score")
