"""Jobs over the landed batch files: the raw table they form and audits of the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktrail.operators import landing as L
from stocktrail.sources import landed
from stocktrail.sources.tables import landed_lines


def read_landed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trade table formed by the latest landing of every batch file."""
    return landed.read_landed_batches(landed_lines(spark, tables_dir))


def landed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of current landings that are not valid JSON objects."""
    return landed.landed_line_quarantine(landed_lines(spark, tables_dir))


def dedupe_overlapping_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records with their largest number of copies within one file."""
    return L.dedupe_overlapping_batches(read_landed_batches(spark, tables_dir))


def cross_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that appear in more than one current batch file."""
    return L.cross_file_duplicates(read_landed_batches(spark, tables_dir))


def replaced_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch files that landed more than once."""
    return L.replaced_landings(landed_lines(spark, tables_dir))


def landing_delay_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each batch file's run day and its latest landing."""
    return L.landing_delay_by_file(landed_lines(spark, tables_dir))


_RAW_KEYS = (
    "politician", "party", "chamber", "state", "issuer_name", "issuer_ticker", "published_date",
    "traded_date", "filed_after", "owner", "type", "size", "price",
)
_WELL_FORMED = "coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)"
_FIELDS = ", ".join(f"CASE WHEN {_WELL_FORMED} THEN line ->> '$.{k}' END AS {k}" for k in _RAW_KEYS)
_KEYS = ", ".join(_RAW_KEYS)
_CURRENT = """(SELECT * FROM landed_lines
  WHERE (file, landed_at) IN (SELECT (file, max(landed_at)) FROM landed_lines GROUP BY file))"""

READ_LANDED_BATCHES_SQL = f"""
SELECT file, line_no, {_FIELDS} FROM {_CURRENT} WHERE {_WELL_FORMED}
"""

LANDED_LINE_QUARANTINE_SQL = f"""
SELECT file, line_no, landed_at, line FROM {_CURRENT} WHERE NOT {_WELL_FORMED}
"""

DEDUPE_OVERLAPPING_BATCHES_SQL = f"""
SELECT {_KEYS}, max(n) AS copies FROM (
  SELECT {_KEYS}, file, count(*) AS n FROM ({READ_LANDED_BATCHES_SQL}) GROUP BY ALL)
GROUP BY ALL
"""

CROSS_FILE_DUPLICATES_SQL = f"""
SELECT {_KEYS}, count(*) AS files, CAST(sum(n) AS BIGINT) AS copies FROM (
  SELECT {_KEYS}, file, count(*) AS n FROM ({READ_LANDED_BATCHES_SQL}) GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 2
"""

REPLACED_LANDINGS_SQL = """
SELECT file, count(*) AS landings, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, arg_max(n, landed_at) AS last_lines,
       CAST(sum(n) - arg_max(n, landed_at) AS BIGINT) AS earlier_lines
FROM (SELECT file, landed_at, count(*) AS n FROM landed_lines GROUP BY ALL)
GROUP BY file HAVING count(*) >= 2
"""

LANDING_DELAY_BY_FILE_SQL = r"""
WITH l AS (SELECT file, max(landed_at) AS landed_at, arg_max(n, landed_at) AS lines
           FROM (SELECT file, landed_at, count(*) AS n FROM landed_lines GROUP BY ALL)
           GROUP BY file),
     p AS (SELECT *, regexp_extract(file, '[^/]*$', 0) AS base FROM l),
     d AS (SELECT *,
             CASE WHEN regexp_full_match(base,
                  'trades_([0-9]{2}-[0-9]{2}-[0-9]{4})_([0-9]{2}-[0-9]{2}-[0-9]{4})\.json')
             THEN CAST(try_strptime(regexp_extract(base, 'trades_([0-9-]{10})_', 1), '%d-%m-%Y') AS DATE)
             END AS run_date,
             CASE WHEN regexp_full_match(base,
                  'trades_([0-9]{2}-[0-9]{2}-[0-9]{4})_([0-9]{2}-[0-9]{2}-[0-9]{4})\.json')
             THEN CAST(try_strptime(regexp_extract(base, '_([0-9-]{10})\.json$', 1), '%d-%m-%Y') AS DATE)
             END AS cutoff_date
           FROM p)
SELECT file, run_date, cutoff_date, landed_at,
       CAST(CAST(timezone('UTC', landed_at) AS DATE) - run_date AS INTEGER) AS delay_days, lines
FROM d
"""


def uncollected_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication days that no crawl of a folder has fully collected, as unbroken stretches."""
    return L.uncollected_days(landed_lines(spark, tables_dir))
