"""Turn raw feed rows (text bound to header names) into typed case rows.

Cleaning is a single projection plus one filter: it needs no shuffle, so it
runs in the same stage as the scan and scales with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions import (
    age_band,
    age_in_years,
    clean_text,
    normalize_header_name,
    severity_level,
    strip_text,
)
from casewatch.functions.numbers import NUMBER_PATTERN
from casewatch.schema import (
    CASE_COLUMNS,
    COMPLETE_KEYS,
    RAW_TO_CLEAN,
    REQUIRED_CLEAN_COLUMNS,
    TEXT_COLUMNS,
    UPPER_COLUMNS,
)


def clean_name(name: str) -> str:
    """Case-table name a header binds to: normalised, then Spanish names translated."""
    n = normalize_header_name(name)
    return RAW_TO_CLEAN.get(n, n)


def missing_columns(names: Iterable[str]) -> list[str]:
    """Required clean names absent from a header, sorted."""
    present = {clean_name(n) for n in names}
    return sorted(set(REQUIRED_CLEAN_COLUMNS) - present)


def bind_headers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename raw columns to case-table names by normalised header, in any order.

    Extra columns are dropped, except those listed in `keep`. A missing required
    column raises ValueError naming the missing clean names, sorted; the check
    runs on the schema, before any job starts.
    """
    missing = missing_columns(raw.columns)
    if missing:
        raise ValueError(f"Missing columns in source data: {missing}")
    kept = set(keep)
    chosen: dict[str, str] = {}
    for name in raw.columns:
        target = clean_name(name)
        if target in REQUIRED_CLEAN_COLUMNS and target not in chosen:
            chosen[target] = name
    cols = [F.col(f"`{chosen[c]}`").alias(c) for c in REQUIRED_CLEAN_COLUMNS]
    cols += [F.col(f"`{k}`") for k in raw.columns if k in kept]
    return raw.select(*cols)


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def clean_rows(bound: DataFrame, keep: Sequence[str] = (), with_age_number: bool = False) -> DataFrame:
    """Clean every header-bound row without dropping any; `keep` columns pass through.

    The work is split into successive projections (strip, parse, derive), so that
    each stripped and parsed value is computed once per row. There are no more than
    these three, because every projection copies the whole row. Age in years is
    derived from the parsed number before it is narrowed to decimal(10,2), so 4.999
    years stays 4.999 and is banded as 0-4. With `with_age_number` the unnarrowed
    parsed age is also returned as `age_number`, for range checks against the table
    contract.
    """
    passthrough = [F.col(f"`{k}`") for k in keep]
    numeric = ("year", "epidemiological_week", "age_value")
    stripped = bound.select(
        *[strip_text(c).alias(c) for c in TEXT_COLUMNS],
        *[strip_text(c).alias(f"_{c}_text") for c in numeric],
        *passthrough,
    )
    literal = {c: F.col(f"_{c}_text").rlike(NUMBER_PATTERN) for c in numeric}
    parsed = stripped.select(
        *[clean_text(c, upper=c in UPPER_COLUMNS, stripped=True).alias(c) for c in TEXT_COLUMNS],
        *[F.when(literal[c], F.col(f"_{c}_text").try_cast("double")).alias(f"_{c}_num") for c in numeric],
        F.when(literal["age_value"], F.col("_age_value_text").try_cast("decimal(10,2)")).alias("_age_decimal"),
        *passthrough,
    )

    def whole(c: str) -> Column:
        # An infinite number has no remainder, so it gives null too.
        value = F.col(c)
        return F.when(((value % F.lit(1.0)) == 0) & value.between(-(2**31), 2**31 - 1), value.cast("int"))

    age = _finite(F.col("_age_value_num"))
    years = age_in_years(age, F.col("age_unit"))
    derived = {
        "year": whole("_year_num"),
        "epidemiological_week": whole("_epidemiological_week_num"),
        "age_value": F.when(age.isNotNull(), F.col("_age_decimal")),
        "age_years": years,
        "age_group": age_band(years),
        "severity_level": severity_level(F.col("disease")),
        "case_count": F.lit(1),
    }
    extra = [age.alias("age_number")] if with_age_number else []
    return parsed.select(*[derived.get(c, F.col(c)).alias(c) for c in CASE_COLUMNS], *extra, *passthrough)


def filter_barrier(df: DataFrame) -> DataFrame:
    """The same rows and columns, produced by a one-row-per-row generator.

    Catalyst pushes a filter beneath a projection by inlining the projected
    expressions into the condition. For the cleaning projection that would parse
    every number several more times per row; a filter on generator output stays
    above the generator, so each value is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def complete(cases: DataFrame) -> DataFrame:
    """Rows with department, disease, year and week all present; the only row filter.

    The filter sits above a generator so that it is not pushed into the
    cleaning projection (see filter_barrier).
    """
    return filter_barrier(cases).dropna(subset=list(COMPLETE_KEYS))


def clean_cases(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Full cleaning: bind headers, clean text and numbers, derive fields, drop incomplete rows.

    Repeated lines stay separate cases: there is no case identifier to
    deduplicate on. The input DataFrame is not modified.
    """
    bound = bind_headers(raw, keep)
    return complete(clean_rows(bound, keep))


def first_missing_key() -> Column:
    """Name of the first of department, disease, year, week that is null, else null."""
    out = None
    for key in COMPLETE_KEYS:
        out = F.when(F.col(key).isNull(), F.lit(key)) if out is None else out.when(F.col(key).isNull(), F.lit(key))
    return out
