"""What the corpus operators share: words, per-text functions over Arrow batches, stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stocktrail.session import fresh_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Makes Spark delete the shuffle files of a query when the query ends.
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words_of(text: Column | str) -> Column:
    """The words of a text in order; a null text has none."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def named(column: str) -> Column:
    """The column of that name, whatever dots or marks the name holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def map_texts(df: DataFrame, column: str, keep: Sequence[str], fields: str,
              start: Callable[[], Callable[[list], Iterable[tuple]]]) -> DataFrame:
    """``keep`` columns of ``df`` with new ``fields`` (a DDL string) worked out from ``column``.

    ``start`` is called once per task and returns the function that turns a list of values
    into as many tuples. Kept columns pass through as they are, whatever their type and name.
    """
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([df.schema[c] for c in keep] + added.fields)
    types = list(to_arrow_schema(added))
    kept = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            rows = list(work(batch.column(len(kept)).to_pylist()))
            made = list(zip(*rows)) if rows else [[] for _ in types]
            arrays = [pa.array(values, type=f.type) for values, f in zip(made, types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(kept))] + arrays,
                names=kept + [f.name for f in types],
            )

    # Columns travel under plain names, so theirs may hold anything and the value may also be kept.
    plain = [named(c).alias(f"c{i}") for i, c in enumerate([*kept, column])]
    return df.select(*plain).mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the stored rows, so a lost executor costs a reread and not a recomputation. What
    was shuffled on the way is not needed again and leaves the disks as soon as the rows are stored.
    """
    spark = df.sparkSession
    path = f"{fresh_dir(spark, name)}/{name}"
    before = spark.conf.get(DROP_SHUFFLED, "false")
    spark.conf.set(DROP_SHUFFLED, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(path)
