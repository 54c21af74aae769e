"""Read the stored input tables of a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktrail.schemas import CLEANED_COLUMNS, LANDED_SCHEMA, LISTING_SCHEMA, conform_raw


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trades_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier published cleaned trade table, 15 columns in table order."""
    return read_table(spark, tables_dir, "trades_cleaned").select(*CLEANED_COLUMNS)


def trades_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trade table, 13 strings in crawler order."""
    return conform_raw(read_table(spark, tables_dir, "trades_raw"))


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of a landed JSON-lines batch file."""
    return read_table(spark, tables_dir, "landed_lines").select(*LANDED_SCHEMA.fieldNames())


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fetched listing page."""
    return read_table(spark, tables_dir, "listing_pages").select(*LISTING_SCHEMA.fieldNames())
