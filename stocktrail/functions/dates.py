"""Date helpers shared by ingest and reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monday 1970-01-05: day bins of the ticker histogram count from here.
BIN_ORIGIN = _dt.date(1970, 1, 5)

# Layout in which the crawler writes published dates: year, zero-padded day, month abbreviation.
PUBLISHED_LAYOUT = "yyyy dd MMM"
# Layout of the two dates in a landed batch file name.
FILE_DATE_LAYOUT = "dd-MM-yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: str | Column) -> Column:
    """The Monday on or before the date; NULL stays NULL."""
    return F.trunc(_col(c), "week")


def day_bin_start(c: str | Column, bin_days: int) -> Column:
    """Start of the ``bin_days``-wide bin holding the date, bins counted from Monday 1970-01-05."""
    d = _col(c)
    offset = F.pmod(F.datediff(d, F.lit(BIN_ORIGIN)), F.lit(bin_days))
    return F.date_sub(d, offset)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def listing_date(text: str | Column) -> Column:
    """Date of a listing date cell in 'yyyy d MMM' or 'd MMMyyyy' layout, else NULL.

    A text is read in the one layout it can have: a failed try costs far more than a date that is read.
    """
    t = _col(text)
    day_is_second = t.rlike(r"^\S+ \d")
    return F.when(day_is_second, F.try_to_date(t, "yyyy d MMM")).otherwise(F.try_to_date(t, "d MMMyyyy"))


def resolve_published(text: str | Column, as_of: str | Column) -> Column:
    """Published day of a listing cell: 'Today' is ``as_of``, 'Yesterday' the day before."""
    t, d = _col(text), _col(as_of)
    return (
        F.when(t.contains("Today"), d)
        .when(t.contains("Yesterday"), F.date_sub(d, 1))
        .otherwise(listing_date(t))
    )
