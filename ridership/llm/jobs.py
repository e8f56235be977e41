"""The corpus jobs: each takes a session and the folder of the tables and returns a table.

The vocabulary files of public tokenizers lie in the folder that the environment variable
TOKENIZER_DIR names, on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridership.llm import (
    alignment,
    bpe,
    contamination,
    fingerprints,
    language,
    repeats,
    similarity,
    suffix_tree,
    token_files,
    toxicity,
    vector_search,
    warc,
)

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of the benchmark, and how much of each is one."""
    return contamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return similarity.near_duplicates(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the byte-level BPE tokens of every document, and of its decoded text."""
    return bpe.encoding_digests(table(spark, folder, "documents"), vocabulary_file(BYTE_VOCABULARY))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that occur earlier, with the spans removed."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return language.predicted_languages(table(spark, folder, "documents"), vocabulary_file(PIECE_VOCABULARY))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_with_next(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the suffix tree and under word frequencies."""
    return suffix_tree.text_scores(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to be toxic."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as token files, and where each document lies in them."""
    return token_files.token_file_report(table(spark, folder, "documents"), vocabulary_file(BYTE_VOCABULARY))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner product."""
    return vector_search.neighbours_of_sample(table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document."""
    docs = table(spark, folder, "documents")
    return alignment.alignment_report(docs, vocabulary_file(BYTE_VOCABULARY), vocabulary_file(PIECE_VOCABULARY))
