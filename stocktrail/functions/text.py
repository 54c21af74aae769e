"""Text helpers for extracted cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the broad sense of Python's str.strip(): Unicode white
# space plus the ASCII separators 0x1c-0x1f. Spark's trim() removes spaces only.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_text(c: str | Column) -> Column:
    """The text without leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _OUTER_SPACE, "")
