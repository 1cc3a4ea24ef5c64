"""Parsing and rounding of numeric text as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with '.' as the decimal point, an optional leading sign and
# an optional exponent. Comma decimals, 'NaN' and 'inf' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# White space removed around cells: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def decimal_value(c: Column) -> Column:
    """The double written in ``c``, infinite where the exponent overflows, or null when the text is not a number.

    The pattern is checked before casting because Spark's cast accepts text
    such as '1d' or 'NaN'.
    """
    text = strip_space(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Whether a parsed value is finite; null for null."""
    return F.abs(value) < F.lit(float("inf"))


def parse_decimal(c: Column) -> Column:
    """The finite double written in ``c``, or null when the text is not one."""
    value = decimal_value(c)
    return F.when(is_finite(value), value)


def round_half_away(c: Column, places: int) -> Column:
    """Round half away from zero at ``places`` decimals of the scaled double.

    The value is scaled by 10^places and rounded there, so 1293.98499999...
    (printed as 1293.985) gives 1293.98. Spark's ``round`` would round the
    shortest printed form instead and give 1293.99.
    """
    scale = float(10 ** places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
