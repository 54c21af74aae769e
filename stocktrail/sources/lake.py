"""The published lake: raw JSON-lines batches and the cleaned table partitioned by state.

A published name is a view on one of two tables, each with a folder of its own. Publishing
overwrites the table that the view does not read, declares it if it is missing, syncs its partitions
with the folders on disk and then points the view at it. Readers thus see the old contents until the
new ones are complete, a stopped run changes nothing for them, and two copies at most are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktrail.schemas import CLEANED_COMMENTS, CLEANED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from stocktrail.session import checkpoint_root

# Catalog database of the published tables (the session catalog rejects hyphens in names).
DATABASE = "disclosures"


def write_partitioned(df: DataFrame, path: str, by: str = "state", rebalance: bool = True) -> None:
    """Replace everything under ``path`` with ``df`` as Parquet, one folder per ``by`` value.

    The rebalance hint lets adaptive execution split a large state over several tasks and
    merge small ones, so file sizes stay even when one state holds a large share of rows.
    Rows that are already dealt out that way can skip it.
    """
    (
        (df.hint("rebalance", by) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .parquet(path)
    )


def _ddl_type(t: T.DataType) -> str:
    return t.simpleString()


def _table_location(spark: SparkSession, name: str) -> str | None:
    rows = (
        spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
        .where(F.col("col_name") == "Location")
        .select("data_type")
        .collect()
    )
    return rows[0][0] if rows else None


def _same_place(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        if p.startswith("file:"):
            p = "/" + p[len("file:"):].lstrip("/")
        return p

    return norm(a) == norm(b)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType = CLEANED_SCHEMA,
    partition_by: str = "state",
    comments: dict[str, str] = CLEANED_COMMENTS,
) -> None:
    """Declare a partitioned Parquet table over ``path`` if ``name`` does not exist yet.

    A declaration that points at another folder is dropped first (the table is external, so
    only catalog entries go) and made again here: moving the table's location alone would
    leave its partitions pointing at the old folder.
    """
    db = name.split(".")[0] if "." in name else None
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    if spark.catalog.tableExists(name):
        current = _table_location(spark, name)
        if current is None or not _same_place(current, path):
            spark.sql(f"DROP TABLE {name}")
    cols = ",\n  ".join(
        f"`{f.name}` {_ddl_type(f.dataType)} COMMENT '{comments.get(f.name, '').replace(chr(39), '')}'"
        for f in schema.fields
    )
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (\n  {cols}\n) USING parquet "
        f"PARTITIONED BY (`{partition_by}`) LOCATION '{location}'"
    )


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Add partition folders found on disk and drop catalog partitions whose folder is gone."""
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def current_table(spark: SparkSession, name: str) -> str | None:
    """The partitioned table that the published ``name`` reads now; None if it is not published."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").collect()
    return rows[0]["data_type"].split(" FROM ")[-1] if rows else None


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str | None = None,
    by: str = "state",
    schema: T.StructType = CLEANED_SCHEMA,
    comments: dict[str, str] = CLEANED_COMMENTS,
    rebalance: bool = True,
) -> DataFrame:
    """Replace what the catalog name ``name`` reads by ``df``, partitioned by ``by``.

    Data lies below ``path``, by default a lasting folder of that name under the shared checkpoint
    folder. ``df`` may read ``name`` itself. ``schema`` declares the columns (the cleaned table's by
    default). Returns the table as read back by its name; that result keeps its rows through the next
    run, which writes the other copy.
    """
    path = path or f"{checkpoint_root(spark)}/stocktrail/published/{name}"
    before = current_table(spark, name)
    copy = "b" if before == f"{name}_a" else "a"
    write_partitioned(df, f"{path}/{copy}", by, rebalance)
    register_table(spark, f"{name}_{copy}", f"{path}/{copy}", schema, by, comments)
    recover_partitions(spark, f"{name}_{copy}")
    if before is None and spark.catalog.tableExists(name):
        raise ValueError(f"{name} is a table that was not published here; drop it or publish under another name")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_{copy}")
    return spark.table(name)


def write_batches(rows: DataFrame, root: str, labels: DataFrame | None = None, label_col: str = "batch") -> None:
    """Write rows as JSON lines, one folder ``<label_col>=<label>`` per batch label.

    A label that is written again replaces that batch only (dynamic overwrite); other batches under
    ``root`` stay as they are. Each of ``labels`` (a table with that column) is replaced even if it has
    no row: its file then holds one empty line, which JSON readers skip. Rows are rebalanced by
    label, so a large batch is written by several tasks.
    """
    fields = [c for c in rows.columns if c != label_col]
    lines = rows.select(F.to_json(F.struct(*fields)).alias("value"), label_col)
    if labels is not None:
        empty = labels.join(rows.select(label_col).distinct(), label_col, "left_anti")
        lines = lines.unionByName(empty.select(F.lit("").alias("value"), label_col))
    (
        lines.hint("rebalance", label_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(label_col)
        .text(root)
    )


def write_raw_batches(raw: DataFrame, root: str, label_col: str = "batch") -> None:
    """Write raw trades as JSON-lines batches; see :func:`write_batches`."""
    write_batches(raw.select(*RAW_COLUMNS, label_col), root, label_col=label_col)


def scan_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """All raw batches under ``root`` with the fixed 13-string schema (never inferred)."""
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("batch", T.StringType())])
    return spark.read.schema(schema).json(root).select(*RAW_COLUMNS, "batch")


def json_records(raw: DataFrame) -> DataFrame:
    """Each raw row as one JSON object in a ``value`` column, the form of a batch file line."""
    return raw.select(F.to_json(F.struct(*RAW_COLUMNS)).alias("value"))
