"""Data-quality checks over the case table and the feed.

Checks report; they never remove rows. Multi-rule checks compute every rule in
one aggregation pass and unpivot the single result row into one row per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions import age_band, age_in_years, clean_text, share_pct, severity_level, strip_text
from casewatch.operators.marts import (
    cases_where,
    department_weekly,
    department_yearly,
    national_weekly,
    severity_cases,
)
from casewatch.schema import CASE_COLUMNS
from casewatch.session import materialize


def _rule_rows(one_row: DataFrame, rules: list[str], value: str) -> DataFrame:
    return one_row.unpivot([], rules, "rule", value)


def range_anomalies(cases: DataFrame) -> DataFrame:
    """Rows and cases with a week outside 1-53 and with a negative age; nothing is removed."""
    week_bad = (F.col("epidemiological_week") < 1) | (F.col("epidemiological_week") > 53)
    age_bad = F.col("age_value") < 0
    row = cases.agg(
        F.count_if(week_bad).alias("week_rows"),
        F.coalesce(F.sum(F.when(week_bad, F.col("case_count"))), F.lit(0)).cast("long").alias("week_cases"),
        F.count_if(age_bad).alias("age_rows"),
        F.coalesce(F.sum(F.when(age_bad, F.col("case_count"))), F.lit(0)).cast("long").alias("age_cases"),
    )
    return row.select(
        F.inline(F.array(
            F.struct(F.lit("week_out_of_range").alias("rule"), F.col("week_rows").alias("rows"), F.col("week_cases").alias("cases")),
            F.struct(F.lit("negative_age").alias("rule"), F.col("age_rows").alias("rows"), F.col("age_cases").alias("cases")),
        ))
    )


def null_profile(cases: DataFrame, columns: tuple[str, ...] = CASE_COLUMNS) -> DataFrame:
    """Null count of every column, with the row count; empty strings are not null."""
    row = cases.agg(F.count(F.lit(1)).alias("__total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return row.unpivot(["__total"], list(columns), "column_name", "null_rows").select(
        "column_name", "null_rows", F.col("__total").alias("total_rows")
    )


def identical_case_groups(cases: DataFrame) -> DataFrame:
    """Every combination of all 18 columns occurring more than once, with its number of copies.

    Grouping treats nulls as equal; partial aggregation absorbs heavily repeated rows.
    As most rows are distinct, it holds nearly all rows of a task in memory. So rows are
    first dealt into parts of limited size, whatever the size of the stored files.
    """
    dealt = cases.withColumn("deal", F.xxhash64(*CASE_COLUMNS)).hint("rebalance", "deal")
    return (
        dealt.groupBy(*CASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def derived_field_mismatches(cases: DataFrame) -> DataFrame:
    """Rows whose stored age_years, age_group or severity_level disagree with the cleaning rules."""
    expected_years = age_in_years(F.col("age_value"), F.col("age_unit"))
    stored_years = F.col("age_years")
    years_bad = (expected_years.isNull() != stored_years.isNull()) | (F.abs(expected_years - stored_years) > 0.01)
    band_bad = ~age_band(stored_years).eqNullSafe(F.col("age_group"))
    level_bad = ~severity_level(F.col("disease")).eqNullSafe(F.col("severity_level"))
    row = cases.agg(
        F.count_if(F.coalesce(years_bad, F.lit(False))).alias("age_years"),
        F.count_if(band_bad).alias("age_group"),
        F.count_if(level_bad).alias("severity_level"),
    )
    return _rule_rows(row, ["age_years", "age_group", "severity_level"], "rows")


def mart_totals_check(cases: DataFrame) -> DataFrame:
    """Grand total of cases in the case table and in each of the three marts, and whether they agree."""
    weekly = materialize(department_weekly(cases))  # one read for the three marts

    def grand_total(mart: DataFrame):
        return mart.agg(F.sum("total_cases").cast("long")).scalar()

    row = cases.agg(cases_where().alias("fact_cases")).select(
        "fact_cases",
        grand_total(weekly).alias("weekly_cases"),
        grand_total(department_yearly(weekly)).alias("yearly_cases"),
        grand_total(national_weekly(weekly)).alias("national_cases"),
    )
    fact = F.col("fact_cases")
    consistent = (
        fact.eqNullSafe(F.col("weekly_cases"))
        & fact.eqNullSafe(F.col("yearly_cases"))
        & fact.eqNullSafe(F.col("national_cases"))
    )
    return row.withColumn("consistent", consistent)


def diagnosis_severity_crosstab(cases: DataFrame) -> DataFrame:
    """Cases by diagnosis code and severity level (a null code is a group of its own)."""
    return cases.groupBy("diagnosis_code", "severity_level").agg(cases_where().alias("cases"))


def severe_share_by_age_band(cases: DataFrame) -> DataFrame:
    """Total and severe cases per age band, with the severe share."""
    return (
        cases.groupBy("age_group")
        .agg(cases_where().alias("total_cases"), severity_cases("severe").alias("severe_cases"))
        .withColumn("severe_share_pct", share_pct("severe_cases", "total_cases"))
    )


def department_spellings(feed: DataFrame, column: str = "departamento") -> DataFrame:
    """Raw spellings per cleaned department and the number of lines that carry them.

    countDistinct is planned as a two-level aggregation on (department, spelling)
    then department, so the distinct spellings never gather in one task.
    """
    department = clean_text(column, upper=True)
    return (
        feed.select(department.alias("department"), F.col(column).alias("raw"))
        .where(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.countDistinct("raw").alias("raw_spellings"), F.count(F.lit(1)).alias("lines"))
    )


def unmapped_diseases(cases: DataFrame) -> DataFrame:
    """Cleaned clinical classes that map to severity 'other', with their number of rows."""
    return (
        cases.where(F.col("severity_level") == "other")
        .groupBy("disease")
        .agg(F.count(F.lit(1)).alias("cases"))
    )


AGE_FAILURE_REASONS = ("missing_value", "unparseable_value", "missing_unit", "unknown_unit")


def age_parse_failures(cases_with_raw_age: DataFrame, raw_age: str = "raw_age") -> DataFrame:
    """Why loaded rows have no age in years, first applicable reason per row, four rows always.

    Expects the cleaned rows plus the raw age text in column `raw_age`.
    """
    raw = strip_text(raw_age)
    reason = (
        F.when(F.col(raw_age).isNull() | (raw == ""), F.lit("missing_value"))
        .when(F.col("age_value").isNull(), F.lit("unparseable_value"))
        .when(F.col("age_unit").isNull(), F.lit("missing_unit"))
        .when(~F.col("age_unit").isin("A", "M", "D"), F.lit("unknown_unit"))
    )
    row = cases_with_raw_age.select(reason.alias("reason")).agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in AGE_FAILURE_REASONS]
    )
    return row.unpivot([], list(AGE_FAILURE_REASONS), "reason", "rows")
