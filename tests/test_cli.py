"""The command-line job list."""

from __future__ import annotations

from stocktrail.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    found = jobs()
    assert {"clean_trades", "activity_by_state", "ingest_listing_pages", "materialize_reports_job"} <= set(found)
    assert all((fn.__doc__ or "").strip() for fn in found.values())
    assert main(["--list"]) == 0
    assert "clean_trades:" in capsys.readouterr().out


def test_job_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["activity_by_state", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0
