"""Raw trade strings to the typed cleaned table.

One narrow projection: no row is added or dropped and nothing is shuffled, so the job scales
with the scan. Column rules live in :mod:`stocktrail.functions.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktrail.functions import cleaning as C
from stocktrail.schemas import CLEANED_COLUMNS, RAW_COLUMNS


def placeholder_to_null(df: DataFrame, token: str = C.PLACEHOLDER) -> DataFrame:
    """In every string column, a value exactly ``token`` becomes NULL."""
    return df.select(
        *[
            C.null_placeholder(c, token).alias(c) if t == "string" else F.col(c)
            for c, t in df.dtypes
        ]
    )


def clean_trades(raw: DataFrame, repair: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 15 cleaned columns, in table order, for every raw row.

    Columns named in ``keep`` (such as a source file and line number) pass through unchanged,
    ahead of the cleaned columns.

    Default rules: 'N/A' is NULL everywhere; ``filed_after`` drops every 'days' and must then be
    a signed integer; ``price`` must be a plain decimal; both dates must read 'yyyy d MMM'; first
    and last name are tokens 0 and 1 of the name split at single spaces; an empty state is NULL, as
    it is in a table partitioned by state.

    ``repair=True`` also reads 'd MMMyyyy' dates, takes the first digits of ``filed_after``,
    drops '$' and ',' from prices and takes the last of two or more non-empty name tokens.
    """
    base = placeholder_to_null(raw.select(*RAW_COLUMNS)) if not keep else raw.select(
        *keep, *[C.null_placeholder(c).alias(c) for c in RAW_COLUMNS]
    )
    if repair:
        date, delay, amount = C.repaired_trade_date, C.repaired_filing_delay, C.repaired_price
        last_name = C.repaired_last_name("politician")
    else:
        date, delay, amount = C.trade_date, C.filing_delay, C.price
        last_name = C.name_token("politician", 1)
    derived = {
        "published_date": date("published_date"),
        "traded_date": date("traded_date"),
        "filed_after": delay("filed_after"),
        "price": amount("price"),
        "politician_first_name": C.name_token("politician", 0),
        "politician_last_name": last_name,
        "state": F.nullif("state", F.lit("")),
    }
    return base.select(*keep, *[derived.get(c, F.col(c)).alias(c) for c in CLEANED_COLUMNS])
