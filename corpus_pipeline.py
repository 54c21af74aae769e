"""From raw documents to token ids: the corpus operators as stages over one table.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the columns
of ``docs``; the last one adds their token ids. :func:`run` stores what every stage returns and
reads it back, so a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktrail.llm import bpe, jobs, mixing, personal_data, quality, simhash
from stocktrail.llm.common import stored
from stocktrail.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Of rows that share an id one stays. Rows without an id cannot stand for a group and all stay.
    """
    groups = simhash.near_duplicates(docs)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    chosen = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where(F.col("doc_id").isNull()))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    clean = personal_data.redact_texts(docs)
    if "n_chars" in clean.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, in whole copies; some not at all."""
    return (
        mixing.mix(docs, with_rows=True).where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("document.*")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with ``token_ids`` of the whole text."""
    return bpe.encode_texts(docs, jobs.word_tokenizer())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
