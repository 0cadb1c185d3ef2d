"""Lenient number parsing and exact percentage arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.text import _col, strip_text

# A plain decimal literal with an optional exponent: '2024', ' 2024.0 ', '1e1', '-.5'.
# Spark's cast alone would also accept '12d', '12f', 'NaN' and 'Infinity'.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def parse_number(c: Column | str) -> Column:
    """Finite number written as a decimal literal, else null ('1,5', '12d', 'NaN', '1e400')."""
    s = strip_text(c)
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_whole_number(c: Column | str) -> Column:
    """Integer from a finite whole number ('2024.0', ' 1e1 '); fractions and overflow are null."""
    value = parse_number(c)
    whole = ((value % F.lit(1.0)) == 0) & value.between(_INT_MIN, _INT_MAX)
    return F.when(whole, value.cast("int"))


def parse_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Number as decimal(precision, scale), rounded half up; null when invalid or too wide."""
    s = strip_text(c)
    return F.when(parse_number(c).isNotNull(), s.try_cast(f"decimal({precision},{scale})"))


def share_pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half away from zero to 2 places, null when whole is 0.

    Computed in integer arithmetic, so there is no binary floating-point error:
    q = floor((20000*|part| + |whole|) / (2*|whole|)) is the percentage in hundredths.
    """
    part, whole = _col(part).cast("decimal(20,0)"), _col(whole).cast("decimal(20,0)")
    a, b = F.abs(part), F.abs(whole)
    x, y = a * F.lit(20000) + b, b * F.lit(2)
    # Decimal arithmetic; x - x % y is an exact multiple of y, so the division is exact.
    hundredths = ((x - x % y) / y).cast("long")
    sign = F.signum(part) * F.signum(whole)
    return F.when(b != 0, sign * hundredths.cast("double") / F.lit(100.0))


def format_count(c: Column | str) -> Column:
    """Count with comma thousands separators, e.g. 1029421 -> '1,029,421'."""
    return F.format_number(_col(c), 0)
