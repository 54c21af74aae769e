"""Landed lines are read strictly; days between crawls are found."""

from __future__ import annotations

import datetime as dt

import pytest

from stocktrail.operators.landing import uncollected_days
from stocktrail.sources.landed import with_parsed

# Made-up lines: whether each is exactly one JSON object.
LINES = [
    ('{"politician": "Ada"}', True),
    ('  {"politician": "Ada"}  ', True),
    ('{}', True),
    ('{"politician": "[x] ] }"}', True),
    ('{"politician": "Ada", "extra": [1, {"a": 2}]}', True),
    ('{"politician": "Ada"}{"politician": "Bo"}', False),
    ('{"politician": "Ada"},{"politician": "Bo"}', False),
    ('{"politician": "Ada"} trailing', False),
    ('{"politician": "Ada"},', False),
    ('{"politician": "Ada"}] {"politician": "Bo"}', False),
    ("{'politician': 'Ada'}", False),
    ('{"price": NaN}', False),
    ('{"politician": "Ad', False),
    ('["politician"]', False),
    ('null', False),
    ('5', False),
    ('', False),
]


def test_only_whole_objects_are_well_formed(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "n int, line string")
    got = {r.n: not r.malformed for r in with_parsed(df).collect()}
    assert got == {i: good for i, (_, good) in enumerate(LINES)}


def brute_force(files: list[str]) -> set:
    series: dict = {}
    for f in files:
        folder, _, base = f.rpartition("/")
        try:
            run, cutoff = (dt.datetime.strptime(x, "%d-%m-%Y").date() for x in base[7:-5].split("_"))
        except ValueError:
            continue
        series.setdefault(folder, []).append((run, cutoff))
    out = set()
    for folder, runs in series.items():
        day, last, open_from = min(r for r, _ in runs), max(r for r, _ in runs), None
        while day <= last:
            missing = day < last and not any(c < day < r for r, c in runs)
            if missing and open_from is None:
                open_from = day
            if not missing and open_from is not None:
                end = day - dt.timedelta(1)
                out.add((folder, open_from, end, (end - open_from).days + 1))
                open_from = None
            day += dt.timedelta(1)
    return out


@pytest.mark.parametrize("gap", [1, 6, 7, 8, 20])
def test_uncollected_days_match_a_walk_over_all_days(spark, gap):
    start = dt.date(2024, 1, 5)
    runs = [start + dt.timedelta(gap * i) for i in range(5)] + [start + dt.timedelta(90)]
    files = [f"trades/a/trades_{r:%d-%m-%Y}_{r - dt.timedelta(7):%d-%m-%Y}.json" for r in runs]
    files += ["trades/b/trades_01-02-2024_25-01-2024.json", "trades/a/trades_31-02-2024_01-01-2024.json", "x.json"]
    lines = spark.createDataFrame([(f,) for f in files * 2], "file string")
    assert {tuple(r) for r in uncollected_days(lines).collect()} == brute_force(files)


def test_uncollected_days_of_the_stored_files(spark, sf01):
    from stocktrail.sources.tables import landed_lines

    lines = landed_lines(spark, sf01)
    files = [r.file for r in lines.select("file").distinct().collect()]
    assert {tuple(r) for r in uncollected_days(lines).collect()} == brute_force(files)
