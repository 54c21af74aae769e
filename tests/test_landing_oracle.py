"""Jobs over landed batch files against their DuckDB statements."""

from __future__ import annotations

import pytest

from stocktrail.plans import landing as L
from tests.oracle import assert_same_bag

PAIRS = [
    (L.read_landed_batches, L.READ_LANDED_BATCHES_SQL),
    (L.landed_line_quarantine, L.LANDED_LINE_QUARANTINE_SQL),
    (L.dedupe_overlapping_batches, L.DEDUPE_OVERLAPPING_BATCHES_SQL),
    (L.cross_file_duplicates, L.CROSS_FILE_DUPLICATES_SQL),
    (L.replaced_landings, L.REPLACED_LANDINGS_SQL),
    (L.landing_delay_by_file, L.LANDING_DELAY_BY_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_landing_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_bag(job(spark, tables), tables, sql)


def test_every_current_line_is_read_or_quarantined(spark, sf01):
    from stocktrail.sources import landed
    from stocktrail.sources.tables import landed_lines

    lines = landed_lines(spark, sf01)
    current = landed.current_lines(lines).count()
    good = landed.read_landed_batches(lines).count()
    bad = landed.landed_line_quarantine(lines).count()
    assert good + bad == current and bad > 0


def test_malformed_detection(spark):
    from stocktrail.sources.landed import with_parsed

    # Made-up lines: cut off, not an object, blank, and well-formed with odd keys.
    cases = [
        ('{"politician": "A', True),
        ("[1, 2]", True),
        ("null", True),
        ("", True),
        ('{"politician": "A", "price": null}', False),
        ('{"politician": "A", "comment": "extra"}', False),
        ('{"Politician": "A"}', False),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "line string")
    got = [r.malformed for r in with_parsed(df).collect()]
    assert got == [m for _, m in cases]
