"""The corpus pipeline: from raw documents to encoded training text.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and returns the rows that
the next one gets as its ``docs``; ``folder`` holds the other tables. Every stage's result is
written as Parquet and read again, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.llm import batches, bpe, contamination, language, repeats, similarity
from ridership.llm.jobs import BYTE_VOCABULARY, PIECE_VOCABULARY, table, vocabulary_file


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents in a recognisable language and fills in ``lang`` where it is missing.

    A document goes if its text is null or has no letter, or if no language is likelier for it than
    all others together. Without any labelled text there is a single language, without a name,
    that every text with a letter is in.
    """
    pieces = vocabulary_file(PIECE_VOCABULARY)
    sample = language.labelled_sample(docs)
    model = language.LanguageModel.learn(pieces, sample or {"": []})

    def choose(own: DataFrame) -> DataFrame:
        known = language.identify(own, model, pieces).filter("score > 0.5")
        label = known.columns[docs.columns.index("lang")]
        return known.withColumn(label, F.coalesce(label, F.nullif("lang_pred", F.lit(""))))

    return batches.keeping_columns(docs, choose)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return similarity.without_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes repeated passages out of the texts and drops documents that nothing is left of."""
    kept = repeats.remove_repeats(docs).filter(F.trim("text") != "")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain benchmark passages."""
    return contamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the packed token ids of every text."""
    return bpe.encode_texts(docs, vocabulary_file(BYTE_VOCABULARY))


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = batches.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
