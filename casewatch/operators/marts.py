"""Aggregate marts over the case table.

Only the weekly mart reads every case; it is a hash aggregation with a map-side
partial step, so a department holding a large share of the rows is collapsed to
one row per task before the shuffle. Everything built on it is bounded by
departments x years x weeks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.functions import share_pct

WEEK_KEYS = ("department", "year", "epidemiological_week")
YEAR_KEYS = ("department", "year")
COUNT_MEASURES = ("total_cases", "mild_cases", "alert_cases", "severe_cases", "male_cases", "female_cases")


def cases_where(predicate: Column | None = None, measure: str = "case_count") -> Column:
    """Sum of case_count over rows matching `predicate` (all rows when None); 0 when none match."""
    value = F.col(measure) if predicate is None else F.when(predicate, F.col(measure)).otherwise(F.lit(0))
    return F.sum(value).cast("long")


def severity_cases(level: str) -> Column:
    return cases_where(F.col("severity_level") == level)


def sex_cases(code: str) -> Column:
    return cases_where(F.col("sex") == code)


def weekly_measures() -> list[Column]:
    """The seven measures of the weekly marts, in column order."""
    return [
        cases_where().alias("total_cases"),
        severity_cases("mild").alias("mild_cases"),
        severity_cases("alert").alias("alert_cases"),
        severity_cases("severe").alias("severe_cases"),
        F.avg("age_years").alias("avg_age_years"),
        sex_cases("M").alias("male_cases"),
        sex_cases("F").alias("female_cases"),
    ]


def department_weekly(cases: DataFrame) -> DataFrame:
    """Cases per department, year and week, split by severity and sex, with the mean age.

    The mean is over rows with an age, not weighted by case_count; identical rows all count.
    """
    return cases.groupBy(*WEEK_KEYS).agg(*weekly_measures())


def roll_up_weekly(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate a weekly mart to `keys`: counts add up, the age is a mean of weekly means."""
    return weekly.groupBy(*keys).agg(
        *[F.sum(m).cast("long").alias(m) for m in COUNT_MEASURES[:4]],
        F.avg("avg_age_years").alias("avg_age_years"),
        *[F.sum(m).cast("long").alias(m) for m in COUNT_MEASURES[4:]],
    )


def department_yearly(weekly: DataFrame) -> DataFrame:
    """Yearly mart per department built on the weekly mart.

    avg_age_years gives every week the same weight and skips weeks without a
    mean; it is deliberately not the mean over cases.
    """
    return roll_up_weekly(weekly, YEAR_KEYS)


def national_weekly(weekly: DataFrame) -> DataFrame:
    """Cases per year and week over all departments, split by severity."""
    return weekly.groupBy("year", "epidemiological_week").agg(
        *[F.sum(m).cast("long").alias(m) for m in COUNT_MEASURES[:4]]
    )


def province_weekly(cases: DataFrame) -> DataFrame:
    """The weekly mart one level down, per department, province, year and week."""
    return cases.groupBy("department", "province", "year", "epidemiological_week").agg(*weekly_measures())


def district_yearly(cases: DataFrame) -> DataFrame:
    """Yearly cases per district code (ubigeo compared as text), with severe cases and mean age."""
    return cases.groupBy("department", "ubigeo", "year").agg(
        cases_where().alias("total_cases"),
        severity_cases("severe").alias("severe_cases"),
        F.avg("age_years").alias("avg_age_years"),
    )


def department_age_band_yearly(cases: DataFrame) -> DataFrame:
    """Cases and severe cases per department, year and age band (null band is a group)."""
    return cases.groupBy("department", "year", "age_group").agg(
        cases_where().alias("cases"), severity_cases("severe").alias("severe_cases")
    )


def national_yearly_severity(cases: DataFrame) -> DataFrame:
    """National cases per year with the alert and severe shares."""
    return (
        cases.groupBy("year")
        .agg(
            cases_where().alias("total_cases"),
            severity_cases("alert").alias("alert_cases"),
            severity_cases("severe").alias("severe_cases"),
        )
        .withColumn("alert_share_pct", share_pct("alert_cases", "total_cases"))
        .withColumn("severe_share_pct", share_pct("severe_cases", "total_cases"))
    )


def sex_split_yearly(yearly: DataFrame) -> DataFrame:
    """Male, female and unknown-sex cases per department and year, with the female share of known sex."""
    return yearly.select(
        "department",
        "year",
        "male_cases",
        "female_cases",
        (F.col("total_cases") - F.col("male_cases") - F.col("female_cases")).alias("unknown_sex_cases"),
        share_pct("female_cases", F.col("male_cases") + F.col("female_cases")).alias("female_share_pct"),
    )


def department_totals(cases: DataFrame) -> DataFrame:
    """Total cases per department over all years."""
    return cases.groupBy("department").agg(cases_where().alias("total_cases"))


CUBE_FILTERS = ("department", "year", "age_group", "sex", "severity_level")


def _is_set(place: int) -> Column:
    return F.col("choice").bitwiseAND(1 << place) != 0


def _for_every_choice(rows: DataFrame) -> DataFrame:
    """Each row once for every choice of filters: `choice` has one bit for each filter, and those not set are null."""
    every = rows.withColumn("choice", F.explode(F.sequence(F.lit(0), F.lit((1 << len(CUBE_FILTERS)) - 1))))
    return every.withColumns({name: F.when(_is_set(i), F.col(name)) for i, name in enumerate(CUBE_FILTERS)})


def _place_counts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """How many places every choice and combination of filter values has; the rows are sorted by place, the last column."""
    place = rows.column(rows.num_columns - 1)
    changes = pc.not_equal(place[1:], place[:-1]).to_numpy(zero_copy_only=False)
    places = np.concatenate([[0], np.cumsum(changes)]).astype(np.int64)
    combined, choices, firsts, counts = {}, [], [], []
    for choice in range(1 << len(CUBE_FILTERS)):
        if choice:
            top = choice.bit_length() - 1
            encoded = rows.column(top).dictionary_encode(null_encoding="encode")
            values = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            keys = combined[choice ^ (1 << top)] * len(encoded.dictionary) + values
        else:
            keys = np.zeros(len(places), np.int64)
        _, first, keys = np.unique(keys, return_index=True, return_inverse=True)
        combined[choice] = keys
        counts.append(np.bincount(np.unique(places * len(first) + keys) % len(first)))
        choices.append(np.full(len(first), choice, np.int32))
        firsts.append(first)
    choice, first = np.concatenate(choices), np.concatenate(firsts)
    filters = [rows.column(i).take(pa.array(first, mask=choice & (1 << i) == 0)) for i in range(len(CUBE_FILTERS))]
    return pa.record_batch([pa.array(choice), *filters, pa.array(np.concatenate(counts))], ["choice", *CUBE_FILTERS, "places"])


def _count_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`_place_counts` of whole places: the last one of a batch may go on in the next."""
    left = None
    for batch in batches:
        rows = batch if left is None else pa.concat_batches([left, batch])
        if not rows.num_rows:
            continue
        place = rows.column(rows.num_columns - 1)
        start = pc.index(place, place[-1]).as_py()
        if start:
            yield _place_counts(rows.slice(0, start))
        left = rows.slice(start)
    if left is not None:
        yield _place_counts(left)


def _places_by_choice(cases: DataFrame, place: str, count: str) -> DataFrame:
    """How many different values of `place` every choice and combination of filter values has.

    All rows of a place are brought together once. Whatever filters are set, its
    repeats then meet in the same task, and only counts are shuffled again.
    """
    held = cases.where(F.col(place).isNotNull()).select(*CUBE_FILTERS, place).distinct()
    fields = [T.StructField("choice", T.IntegerType()), *[held.schema[name] for name in CUBE_FILTERS]]
    schema = T.StructType([*fields, T.StructField("places", T.LongType())])
    counts = held.repartition(place).sortWithinPartitions(place).mapInArrow(_count_places, schema)
    return counts.groupBy("choice", *CUBE_FILTERS).agg(F.sum("places").alias(count))


def dashboard_cube(cases: DataFrame) -> DataFrame:
    """Cases, districts, localities and mean age for every choice of the five dashboard filters.

    `grouped_by` names the filters that are set; the other filter columns are
    null. A null in the data is a value of its own. Cases and ages are first
    added up per combination of all filters, so the 32 choices multiply that
    small table and not the cases.
    """
    sums = _for_every_choice(cases.groupBy(*CUBE_FILTERS).agg(
        F.sum("case_count").alias("cases"), F.sum("age_years").alias("age_sum"), F.count("age_years").alias("ages")
    ))
    parts = sums.unionByName(_places_by_choice(cases, "ubigeo", "districts"), allowMissingColumns=True).unionByName(
        _places_by_choice(cases, "locality_code", "localities"), allowMissingColumns=True
    )
    names = F.concat_ws(",", *[F.when(_is_set(i), F.lit(name)) for i, name in enumerate(CUBE_FILTERS)])
    return parts.groupBy("choice", *CUBE_FILTERS).agg(
        F.sum("cases").alias("cases"), F.coalesce(F.sum("districts"), F.lit(0)).alias("districts"),
        F.coalesce(F.sum("localities"), F.lit(0)).alias("localities"),
        (F.sum("age_sum") / F.sum("ages")).alias("avg_age_years"),
    ).select(names.alias("grouped_by"), *CUBE_FILTERS, "cases", "districts", "localities", "avg_age_years")
