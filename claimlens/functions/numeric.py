"""Numeric parsing and arithmetic that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and exponent, padded by spaces.
_DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str) -> Column:
    """The double that decimal text stands for, infinite beyond the range of double; type suffixes and other junk become NULL."""
    text = _col(c)
    return F.when(text.rlike(_DECIMAL_TEXT), F.btrim(text).try_cast("double"))


def finite(x: Column | str) -> Column:
    """The number itself, NULL when it is infinite."""
    return F.when(F.abs(_col(x)) < F.lit(float("inf")), _col(x))


def rounded_count(x: Column | str) -> Column:
    """A number as int, rounded half away from zero; NULL beyond the int range."""
    return (F.signum(_col(x)) * F.floor(F.abs(_col(x)) + F.lit(0.5))).try_cast("int")


def parse_count(c: Column | str) -> Column:
    """Parse a delivered count to int.

    Accepts decimal text (fractions and exponents allowed, surrounding spaces
    ignored) and rounds half away from zero.  Thousands separators, masks such
    as ``*``, other junk and values beyond the int range become NULL.
    """
    return rounded_count(parse_quantity(c))


def parse_quantity(c: Column | str) -> Column:
    """The same decimal text as ``parse_count``, unrounded, as double."""
    return finite(decimal_text(c))


def parse_double(c: Column | str) -> Column:
    """Parse decimal text to double; type suffixes, infinite values and other junk become NULL."""
    return finite(decimal_text(c))


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
