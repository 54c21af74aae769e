"""The corpus operators over a folder of stored tables, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stocktrail.llm import (
    alignment, bpe, clustering, language, main_text, mixing, packing, passages, personal_data, quality, simhash,
    toxicity, vector_search,
)
from stocktrail.sources.tables import read_table


def word_tokenizer(folder: str | None = None) -> str:
    """The word-level tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 1, 2, 3, ... takes of each document."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the passages of earlier documents."""
    return passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language.language_report(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    return vector_search.top_matches(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_texts(read_table(spark, tables_dir, "pages"), ["page_id", "url"])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    return bpe.token_report(read_table(spark, tables_dir, "documents"), word_tokenizer())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones."""
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "labels"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, cards and phone numbers."""
    return personal_data.personal_data_report(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training windows of 2048."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer())


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector after three rounds of k-means with 16 centroids."""
    return clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def token_alignment(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How byte-level and SentencePiece tokens line up in every document, and how common their pairs are."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return alignment.alignment_report(read_table(spark, tables_dir, "documents"),
                                      os.path.join(folder, "byte_bpe_50k.json"),
                                      os.path.join(folder, "piece_bpe_32k.model"))
