"""Column rules that turn raw trade strings into typed values.

The default rules are the published table's long-standing rules, lossy spots included; the
``repaired_*`` variants recover values the default rules lose. All rules are null-safe and never
throw, so a bad value becomes NULL instead of failing the job (ANSI mode is left as the session
has it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token that stands for a missing value in every raw column.
PLACEHOLDER = "N/A"

# A plain decimal number, with white space around it: digits with an optional fraction, or a
# bare fraction.
_PLAIN_DECIMAL = r"^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[\x00-\x20]*\z"
# 'yyyy d MMM' after optional leading spaces; anything may follow the month.
_YEAR_DAY_MONTH = r"^ *([0-9]{4}) +([0-9]{1,2}) ([A-Za-z]{3})"
# 'd MMMyyyy' after optional leading spaces; anything may follow the year.
_DAY_MONTH_YEAR = r"^ *([0-9]{1,2}) ([A-Za-z]{3})([0-9]{4})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_placeholder(c: str | Column, token: str = PLACEHOLDER) -> Column:
    """NULL where the value is exactly ``token`` (case-sensitive, untrimmed)."""
    c = _col(c)
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def filing_delay(c: str | Column) -> Column:
    """Days from trade to filing: every 'days' removed, trimmed, then a signed integer.

    '12 days', '12days' and 'days 12' give 12; '1 day' gives NULL (only the plural is removed).
    """
    return F.replace(_col(c), F.lit("days"), F.lit("")).try_cast("int")


def repaired_filing_delay(c: str | Column) -> Column:
    """The first run of ASCII digits as an int ('1 day' gives 1, '12.7 days' 12)."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def price(c: str | Column) -> Column:
    """A plain decimal number as a 32-bit float; '$12.50' and '1,234.50' give NULL."""
    text = _col(c)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("float"))


def repaired_price(c: str | Column) -> Column:
    """Like :func:`price`, after removing every '$' and ','."""
    return price(F.regexp_replace(_col(c), r"[$,]", ""))


def _rearranged_date(c: Column, pattern: str, layout: str) -> Column:
    # One pass rewrites the matched prefix as 'year day month' and drops the rest; the month
    # abbreviation is matched without regard to case.
    text = F.regexp_replace(c, pattern + "(?s:.*)", layout)
    return F.when(c.rlike(pattern), F.try_to_date(text, "yyyy d MMM"))


def trade_date(c: str | Column) -> Column:
    """Date from 'yyyy d MMM' text (optional leading spaces, anything after the month).

    '2024 5 Jun', '2024 05 June' and ' 2024  5 Jun' parse; '5 Jun2024' and '2024 31 Feb' give NULL.
    """
    return _rearranged_date(_col(c), _YEAR_DAY_MONTH, "$1 $2 $3")


def repaired_trade_date(c: str | Column) -> Column:
    """Like :func:`trade_date`, also accepting 'd MMMyyyy' ('5 Jun2024')."""
    c = _col(c)
    return F.coalesce(trade_date(c), _rearranged_date(c, _DAY_MONTH_YEAR, "$3 $1 $2"))


def name_token(c: str | Column, i: int) -> Column:
    """Token ``i`` of the name split at each single space; NULL when absent."""
    return F.get(F.split(_col(c), " "), i)


def repaired_last_name(c: str | Column) -> Column:
    """The last non-empty token when there are at least two, else NULL."""
    tokens = F.filter(F.split(_col(c), " "), lambda t: t != "")
    return F.when(F.size(tokens) >= 2, F.element_at(tokens, -1))
