"""The cleaning job and raw-quality checks against their DuckDB statements."""

from __future__ import annotations

import pytest

from stocktrail.plans import cleaning as C
from tests.oracle import assert_same_bag

PAIRS = [
    (C.clean_trades, C.CLEAN_TRADES_SQL),
    (C.clean_trades_repaired, C.CLEAN_TRADES_REPAIRED_SQL),
    (C.publish_cleaned_table, C.PUBLISH_CLEANED_TABLE_SQL),
    (C.query_published_table, C.QUERY_PUBLISHED_TABLE_SQL),
    (C.merge_into_published, C.MERGE_INTO_PUBLISHED_SQL),
    (C.reconciled_trades, C.RECONCILED_TRADES_SQL),
    (C.cleaning_null_report, C.CLEANING_NULL_REPORT_SQL),
    (C.raw_value_profile, C.RAW_VALUE_PROFILE_SQL),
    (C.duplicate_trade_rows, C.DUPLICATE_TRADE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_cleaning_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_bag(job(spark, tables), tables, sql)


def test_publish_replaces_vanished_states(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from stocktrail.sources.lake import current_table, publish_table
    from stocktrail.sources.tables import trades_cleaned

    df = trades_cleaned(spark, sf001)
    path = str(tmp_path / "published")
    name = "disclosures.publish_check"
    first = publish_table(spark, df, name, path)
    assert first.count() == df.count()
    states_before = {r[0] for r in first.select("state").distinct().collect()}
    # Publishing only Texas must leave no other state in files or catalog.
    second = publish_table(spark, df.where(F.col("state") == "TX"), name, path)
    assert {r[0] for r in second.select("state").distinct().collect()} == {"TX"}
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {current_table(spark, name)}").collect()]
    assert parts == ["state=TX"] and len(states_before) > 1
    assert second.columns[-1] == "state"


def test_publish_keeps_repeated_rows_and_nulls_empty_state(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from stocktrail.sources.lake import current_table, publish_table
    from stocktrail.sources.tables import trades_cleaned

    df = trades_cleaned(spark, sf001).limit(5)
    # Made-up rows: two copies of one row, and an empty state.
    doubled = df.unionByName(df).withColumn(
        "state", F.when(F.col("politician").isNotNull(), F.lit("")).otherwise(F.col("state"))
    )
    back = publish_table(spark, doubled, "disclosures.publish_empty", str(tmp_path / "p"))
    assert back.count() == 10
    assert back.where(F.col("state").isNotNull()).count() == 0


def test_publish_to_a_new_folder_reads_only_the_new_data(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from stocktrail.sources.lake import current_table, publish_table
    from stocktrail.sources.tables import trades_cleaned

    df = trades_cleaned(spark, sf001)
    name = "disclosures.publish_moved"
    publish_table(spark, df, name, str(tmp_path / "first"))
    texas = df.where(F.col("state") == "TX")
    back = publish_table(spark, texas, name, str(tmp_path / "second"))
    assert back.count() == texas.count()
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {current_table(spark, name)}").collect()] == ["state=TX"]
    # Publishing again to the same folder keeps the declaration and replaces the contents.
    again = publish_table(spark, df.where(F.col("state") == "CA"), name, str(tmp_path / "second"))
    assert {r[0] for r in again.select("state").distinct().collect()} == {"CA"}
