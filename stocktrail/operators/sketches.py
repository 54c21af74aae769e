"""Reports whose cost does not grow with the number of distinct values they summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps every group well within
# a 10% error (ten standard deviations) for about 16K registers per group.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Items the frequency sketch tracks, and its largest error as a share of all rows at that size.
TRACKED_ITEMS = 10_000
TRACKED_ERROR = 0.0005


def approx_politicians_by_state(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per state: exact trades and a HyperLogLog++ estimate of distinct politicians."""
    return df.groupBy("state").agg(
        F.count(F.lit(1)).alias("total_trade_count"),
        F.approx_count_distinct("politician", rsd).alias("approx_politician_count"),
    )


def filing_delay_quantiles(
    df: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per chamber: exact filings with a known delay and approximate delay percentiles."""
    agg = df.groupBy("chamber").agg(
        F.count("filed_after").alias("filings"),
        F.percentile_approx("filed_after", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return agg.select(
        "chamber", "filings", *[F.get("q", i).alias(n) for i, n in enumerate(names)]
    )


def heavy_hitter_tickers(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Tickers holding about ``share`` of all rows or more, with estimated counts.

    One aggregation with a sketch of fixed size, which counts an item within 0.0005 of all rows.
    Tickers are kept from that much below the share, so none that reaches it is missed.
    """
    most = min(TRACKED_ITEMS, int(1 / max(share - TRACKED_ERROR, 1 / TRACKED_ITEMS)) + 1)
    summary = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(issuer_ticker, {most}, {TRACKED_ITEMS}) "
               "FILTER (WHERE issuer_ticker IS NOT NULL)").alias("top"),
    )
    return summary.select("total", F.inline("top")).where(
        F.col("count") >= F.lit(share - TRACKED_ERROR) * F.col("total")
    ).select(F.col("item").alias("issuer_ticker"), "count")
