"""Text cleaning expressions.

The delivered files pad fields with spaces; tabs and other characters are
data and are kept, so trimming removes the space character only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c)


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces, then turn an empty result into NULL."""
    return F.nullif(strip_spaces(c), F.lit(""))


def decode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace exact code values with labels; any other value passes through untouched."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for code, label in mapping.items():
        out = (F.when(col == code, F.lit(label)) if out is None
               else out.when(col == code, F.lit(label)))
    return out.otherwise(col)
