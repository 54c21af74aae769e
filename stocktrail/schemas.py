"""Fixed schemas of the raw, cleaned and landed trade tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 13 raw fields of one extracted trade, in the order the crawler writes them.
RAW_COLUMNS = (
    "politician",
    "party",
    "chamber",
    "state",
    "issuer_name",
    "issuer_ticker",
    "published_date",
    "traded_date",
    "filed_after",
    "owner",
    "type",
    "size",
    "price",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# The cleaned table, in table order; state is the partition column and comes last.
CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("politician", T.StringType(), True),
        T.StructField("party", T.StringType(), True),
        T.StructField("chamber", T.StringType(), True),
        T.StructField("issuer_name", T.StringType(), True),
        T.StructField("issuer_ticker", T.StringType(), True),
        T.StructField("published_date", T.DateType(), True),
        T.StructField("traded_date", T.DateType(), True),
        T.StructField("filed_after", T.IntegerType(), True),
        T.StructField("owner", T.StringType(), True),
        T.StructField("type", T.StringType(), True),
        T.StructField("size", T.StringType(), True),
        T.StructField("price", T.FloatType(), True),
        T.StructField("politician_first_name", T.StringType(), True),
        T.StructField("politician_last_name", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)
CLEANED_COLUMNS = tuple(f.name for f in CLEANED_SCHEMA.fields)

# Comments carried into the catalog when the cleaned table is declared.
CLEANED_COMMENTS = {
    "politician": "full name as shown on the listing",
    "party": "political party",
    "chamber": "House or Senate",
    "issuer_name": "name of the traded issuer",
    "issuer_ticker": "ticker with exchange suffix, e.g. ABC:US",
    "published_date": "day the disclosure was published",
    "traded_date": "day the trade was made",
    "filed_after": "days from trade to filing",
    "owner": "owner of the traded account",
    "type": "transaction type, e.g. buy or sell",
    "size": "declared size band; a label, never a number",
    "price": "price per share",
    "politician_first_name": "token 0 of the name split on one space",
    "politician_last_name": "token 1 of the name split on one space",
    "state": "two-letter state code; partition column",
}

# One line of a landed JSON-lines batch file.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# One fetched listing page.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("crawl_id", T.LongType(), True),
        T.StructField("as_of", T.DateType(), True),
        T.StructField("page", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("html", T.StringType(), True),
    ]
)


def _cast(c: str, dtype: T.DataType) -> Column:
    return F.col(c).cast(dtype).alias(c)


def conform_schema(df: DataFrame, schema: T.StructType = CLEANED_SCHEMA) -> DataFrame:
    """Select the columns of ``schema`` in its order, cast to its types."""
    return df.select(*[_cast(f.name, f.dataType) for f in schema.fields])


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the 13 raw columns in crawler order as strings."""
    return conform_schema(df, RAW_SCHEMA)
