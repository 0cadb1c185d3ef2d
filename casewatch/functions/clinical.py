"""Derived clinical fields: age in years, age band and severity level."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions.text import _col
from casewatch.schema import AGE_BANDS, AGE_UNIT_DIVISORS, OPEN_AGE_BAND, SEVERITY_BY_DISEASE


def age_in_years(value: Column | str, unit: Column | str,
                 divisors: Mapping[str, int] = AGE_UNIT_DIVISORS) -> Column:
    """Age converted to years.

    Unit A keeps the value unrounded; other known units divide and round to two
    places. An unknown or missing unit, or a missing value, gives null.
    """
    value, unit = _col(value).cast("double"), _col(unit)
    out = None
    for code, divisor in divisors.items():
        years = value if divisor == 1 else F.round(value / F.lit(float(divisor)), 2)
        out = F.when(unit == code, years) if out is None else out.when(unit == code, years)
    return out


def age_band(age_years: Column | str,
             bands: Sequence[tuple[float, str]] = AGE_BANDS, open_band: str = OPEN_AGE_BAND) -> Column:
    """Age band label; the last band is open-ended and a null age stays null."""
    a = _col(age_years)
    out = None
    for upper, label in bands:
        out = F.when(a < upper, label) if out is None else out.when(a < upper, label)
    # An `otherwise` would also catch nulls; the open band needs an explicit bound.
    return out.when(a >= bands[-1][0], open_band)


def severity_level(disease: Column | str, mapping: Mapping[str, str] = SEVERITY_BY_DISEASE,
                   default: str = "other") -> Column:
    """Severity level of a cleaned clinical class; unknown or null classes are `default`."""
    d = _col(disease)
    out = None
    for name, level in mapping.items():
        out = F.when(d == name, level) if out is None else out.when(d == name, level)
    return out.otherwise(default)


def severity_label(measure: Column | str) -> Column:
    """Severity name of a measure column name: 'severe_cases' -> 'severe'."""
    return F.replace(_col(measure), F.lit("_cases"), F.lit(""))
