"""Integer ratios used by the activity reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def per_member_ratio(total: str | Column, members: str | Column) -> Column:
    """``total`` divided by ``members``, truncated toward zero; NULL when ``members`` is 0."""
    t = F.col(total) if isinstance(total, str) else total
    m = F.col(members) if isinstance(members, str) else members
    return F.call_function("div", t, F.nullif(m, F.lit(0)))
