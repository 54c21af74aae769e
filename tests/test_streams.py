"""Incremental cleaning of landed files: empty outputs, re-landings and restarts."""

from __future__ import annotations

import datetime as dt
import json

from stocktrail.schemas import LANDED_SCHEMA, RAW_COLUMNS
from stocktrail.sources.lake import current_table
from stocktrail.streaming import landing as SL

# Made-up trade fields for landed lines.
TRADE = dict(zip(RAW_COLUMNS, ["Ada Stone", "Democrat", "House", "CA", "Acme", "ACM:US",
                               "2024 12 Jun", "2024 3 Jun", "9 days", "Self", "buy", "1K–15K", "10.25"]))
FILE = "trades/feed/trades_12-06-2024_05-06-2024.json"


def _land(spark, source, landed_at, lines, first_id):
    rows = [(first_id + i, FILE, landed_at, i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LANDED_SCHEMA).write.mode("append").parquet(source)


def _run(spark, source, out):
    SL.await_done(SL.start_incremental_clean(spark, source, out))
    return SL.current_cleaned(spark, out)


def test_relandings_replace_earlier_rows(spark, tmp_path):
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    t0 = dt.datetime(2024, 6, 12, 6, 0)
    # A first landing cut off in transfer: nothing is current yet, and reading does not fail.
    _land(spark, source, t0, ['{"politician": "Ada', "[1, 2]"], 0)
    assert _run(spark, source, out).count() == 0
    assert SL.quarantined_lines(spark, out).count() == 2
    # The rerun lands the same file with two good lines and replaces the cut-off landing.
    good = [json.dumps(TRADE), json.dumps({**TRADE, "type": "sell"})]
    _land(spark, source, t0 + dt.timedelta(hours=3), good, 10)
    rows = _run(spark, source, out).collect()
    assert sorted(r.type for r in rows) == ["buy", "sell"]
    assert {r.file for r in rows} == {FILE} and rows[0].published_date == dt.date(2024, 6, 12)
    assert SL.quarantined_lines(spark, out).count() == 0
    # A third landing with only a malformed line replaces the good rows as well.
    _land(spark, source, t0 + dt.timedelta(hours=6), ['{"politician": '], 20)
    assert _run(spark, source, out).count() == 0
    # A restart with nothing new changes nothing.
    assert _run(spark, source, out).count() == 0
    assert SL.quarantined_lines(spark, out).count() == 1


def test_published_current_rows_hold_only_the_latest_landing(spark, tmp_path):
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    t0 = dt.datetime(2024, 6, 12, 6, 0)
    _land(spark, source, t0, [json.dumps(TRADE), json.dumps({**TRADE, "state": "TX"})], 0)
    _run(spark, source, out)
    _land(spark, source, t0 + dt.timedelta(hours=3), [json.dumps({**TRADE, "type": "sell"})], 10)
    _run(spark, source, out)
    table = SL.publish_current(spark, out, "disclosures.incremental_check", str(tmp_path / "pub"))
    rows = table.collect()
    assert [(r.type, r.state) for r in rows] == [("sell", "CA")]
    assert table.columns[:2] == ["file", "line_no"] and table.columns[-1] == "state"
    published = current_table(spark, "disclosures.incremental_check")
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {published}").collect()]
    assert parts == ["state=CA"]
