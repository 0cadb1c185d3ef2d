"""Report datasets: severity totals and mix, coverage, leaders and the executive summary.

Each result is one row or a handful of rows. Leaders are picked with
min_by over (-cases, name), a single aggregation that breaks ties by name, and
one-row results are combined with scalar subqueries rather than joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions import share_pct
from casewatch.operators.marts import cases_where, department_totals, department_weekly, severity_cases
from casewatch.operators.rankings import latest_year_top
from casewatch.schema import SEVERITY_LEVELS


def severity_totals(cases: DataFrame) -> DataFrame:
    """One row: mild, alert and severe cases ('other' not reported); nulls on an empty table."""
    return cases.agg(*[severity_cases(level).alias(f"{level}_cases") for level in SEVERITY_LEVELS])


def severity_mix(cases: DataFrame) -> DataFrame:
    """Three rows (mild, alert, severe) with their cases."""
    totals = severity_totals(cases).toDF(*SEVERITY_LEVELS)
    return totals.unpivot([], list(SEVERITY_LEVELS), "severity", "cases")


def coverage_summary(weekly: DataFrame) -> DataFrame:
    """First and last year, number of department-weeks and total cases."""
    return weekly.agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count(F.lit(1)).alias("total_department_weeks"),
        F.sum("total_cases").cast("long").alias("total_cases"),
    )


def _leader(df: DataFrame, name: str, measure: str) -> DataFrame:
    """One row: the struct (name, measure) of the row with the largest measure, ties by name."""
    pick = F.min_by(F.struct(F.col(name).alias("name"), F.col(measure).cast("long").alias("cases")),
                    F.struct((-F.col(measure)).alias("neg"), F.col(name).alias("name")))
    return df.where(F.col(measure).isNotNull()).agg(pick.alias("leader"))


def _leader_columns(totals: DataFrame, latest_top: DataFrame, mix: DataFrame) -> list[Column]:
    top = _leader(totals, "department", "total_cases").scalar()
    latest = _leader(latest_top, "department", "total_cases").scalar()
    dominant = _leader(mix, "severity", "cases").scalar()
    return [
        top["name"].alias("top_department"),
        top["cases"].alias("top_department_cases"),
        latest["name"].alias("top_latest_department"),
        latest["cases"].alias("top_latest_department_cases"),
        dominant["name"].alias("dominant_severity"),
        dominant["cases"].alias("dominant_severity_cases"),
    ]


def leader_columns(cases: DataFrame) -> list[Column]:
    """The six leader columns as scalar subqueries over `cases`."""
    return _leader_columns(department_totals(cases), latest_year_top(cases, 5), severity_mix(cases))


def leaders(weekly: DataFrame) -> DataFrame:
    """One row: all-time department, latest-year department and dominant severity, with cases."""
    return weekly.agg(F.count("*")).select(*_weekly_leader_columns(weekly))


def executive_summary(cases: DataFrame, weekly: DataFrame | None = None) -> DataFrame:
    """Coverage followed by the three leaders, as one row."""
    weekly = department_weekly(cases) if weekly is None else weekly
    return coverage_summary(weekly).select("*", *leader_columns(cases))


def severity_mix_from_weekly(weekly: DataFrame) -> DataFrame:
    """severity_mix computed from a weekly mart instead of the case rows."""
    totals = weekly.agg(*[F.sum(f"{level}_cases").cast("long").alias(level) for level in SEVERITY_LEVELS])
    return totals.unpivot([], list(SEVERITY_LEVELS), "severity", "cases")


def _weekly_leader_columns(weekly: DataFrame) -> list[Column]:
    totals = weekly.groupBy("department").agg(F.sum("total_cases").cast("long").alias("total_cases"))
    return _leader_columns(totals, latest_year_top(weekly, 5, measure="total_cases"), severity_mix_from_weekly(weekly))


def summary_from_weekly(weekly: DataFrame) -> DataFrame:
    """executive_summary computed from a weekly mart, so the case rows are read only once."""
    return coverage_summary(weekly).select("*", *_weekly_leader_columns(weekly))


def severity_shares(cases: DataFrame) -> DataFrame:
    """Cases and share of all cases for every severity level present, 'other' included."""
    per_level = cases.groupBy("severity_level").agg(cases_where().alias("cases"))
    grand_total = cases.agg(cases_where().alias("all_cases")).scalar()
    return per_level.withColumn("share_pct", share_pct("cases", grand_total))


def severity_reconciliation(cases: DataFrame) -> DataFrame:
    """Total, classified and unclassified cases, and whether the three levels add up."""
    classified = cases_where(F.col("severity_level").isin(*SEVERITY_LEVELS))
    return (
        cases.agg(F.coalesce(cases_where(), F.lit(0)).alias("total_cases"),
                  F.coalesce(classified, F.lit(0)).alias("classified_cases"))
        .withColumn("other_cases", F.col("total_cases") - F.col("classified_cases"))
        .withColumn("balanced", F.col("other_cases") == 0)
    )


def age_sex_distribution(cases: DataFrame) -> DataFrame:
    """Cases by age band and sex; a missing band or sex is a group of its own."""
    return cases.groupBy("age_group", "sex").agg(cases_where().alias("cases"))
