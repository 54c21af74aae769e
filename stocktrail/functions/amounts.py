"""Declared size bands as amount ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A band such as '1K–15K' or '1M–5M': two amounts with K or M suffixes around an en dash.
_BAND = r"^([0-9]+(?:\.[0-9]+)?)([KM])–([0-9]+(?:\.[0-9]+)?)([KM])$"
# Multipliers of the K and M suffixes.
_SCALE = {"K": 1_000, "M": 1_000_000}


def _amount(number: Column, suffix: Column) -> Column:
    scale = F.when(suffix == "K", F.lit(_SCALE["K"])).when(suffix == "M", F.lit(_SCALE["M"]))
    return (number.cast("decimal(20,3)") * scale).cast("long")


def band_bounds(c: str | Column) -> tuple[Column, Column]:
    """Lower and upper amount of a size band, both NULL when the label is not a band."""
    s = F.col(c) if isinstance(c, str) else c
    ok = s.rlike(_BAND)
    low = _amount(F.regexp_extract(s, _BAND, 1), F.regexp_extract(s, _BAND, 2))
    high = _amount(F.regexp_extract(s, _BAND, 3), F.regexp_extract(s, _BAND, 4))
    return F.when(ok, low), F.when(ok, high)
