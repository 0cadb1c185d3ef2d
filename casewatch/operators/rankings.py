"""Rankings, top-k lists and per-group peaks.

Global top-k uses orderBy().limit(), which Spark plans as a per-partition top-k
followed by a merge (TakeOrderedAndProject): no full sort. Per-group top-k
filters a row_number() window, which Spark plans with a partial
WindowGroupLimit before the shuffle, so a hot group sends at most k rows per
task. Ties are broken by name ascending so that results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.functions import share_pct
from casewatch.operators.marts import cases_where, department_totals, severity_cases


def top_k(df: DataFrame, k: int, measure: str = "total_cases", name: str = "department") -> DataFrame:
    """First k rows by `measure` descending, ties by `name` ascending."""
    return df.orderBy(F.col(measure).desc(), F.col(name).asc()).limit(k)


def ranked_within(df: DataFrame, group: list[str], order: list, k: int | None = None,
                  rank_col: str = "rank") -> DataFrame:
    """Number the rows of each group 1, 2, ... in `order`, keeping ranks up to k."""
    numbered = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return numbered.where(F.col(rank_col) <= k) if k is not None else numbered


def top_departments(cases: DataFrame, k: int = 10) -> DataFrame:
    """The k departments with the most cases over all years."""
    return top_k(department_totals(cases), k)


def burden_ranking(cases: DataFrame, k: int = 10) -> DataFrame:
    """Top k departments by all-time cases, with severe cases and their share of all cases."""
    per_department = cases.groupBy("department").agg(
        cases_where().alias("total_cases"), severity_cases("severe").alias("severe_cases")
    )
    return top_k(per_department, k).withColumn("severe_share_pct", share_pct("severe_cases", "total_cases"))


def latest_year(cases_or_mart: DataFrame) -> DataFrame:
    """One row: the largest year anywhere in the input (null when empty)."""
    return cases_or_mart.agg(F.max("year").cast("int").alias("latest_year"))


def in_latest_year(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Rows of `df` whose year is the largest year of `source` (default `df`).

    The year is a scalar subquery, so it is computed once and the comparison is
    evaluated like a literal filter.
    """
    latest = latest_year(df if source is None else source)
    return df.where(F.col("year") == latest.scalar())


def year_slice(weekly: DataFrame, year: int | None = None) -> DataFrame:
    """One year of the weekly mart (default: the latest year): cases per department and week."""
    rows = in_latest_year(weekly) if year is None else weekly.where(F.col("year") == F.lit(year))
    return rows.select("department", "epidemiological_week", "total_cases")


def latest_year_rows(yearly: DataFrame) -> DataFrame:
    """The yearly mart restricted to the latest year."""
    return in_latest_year(yearly)


def latest_year_ranking(yearly: DataFrame, k: int = 10) -> DataFrame:
    """Top k departments of the latest year with their severity split."""
    return top_k(latest_year_rows(yearly), k).select(
        "department", "year", "total_cases", "severe_cases", "alert_cases", "mild_cases"
    )


def sex_distribution(yearly: DataFrame, k: int = 10) -> DataFrame:
    """Sex split of the latest year's top k departments; the ranking measure is not returned."""
    return top_k(latest_year_rows(yearly), k).select(
        "department",
        "male_cases",
        "female_cases",
        share_pct("female_cases", F.col("male_cases") + F.col("female_cases")).alias("female_share_pct"),
    )


def latest_year_top(cases_or_mart: DataFrame, k: int = 5, measure: str = "case_count") -> DataFrame:
    """The k departments with the most cases in the latest year, ties by name."""
    rows = in_latest_year(cases_or_mart)
    totals = rows.groupBy("department").agg(F.sum(measure).cast("long").alias("total_cases"))
    return top_k(totals, k)


def latest_year_trend(weekly: DataFrame, k: int = 5) -> DataFrame:
    """Weekly series, in the latest year, of that year's top k departments.

    The top-k side holds at most k rows, so it is broadcast into a semi-join.
    Weeks without cases are not filled in.
    """
    year_rows = in_latest_year(weekly)
    leaders = latest_year_top(weekly, k, measure="total_cases").select("department")
    return year_rows.join(F.broadcast(leaders), "department", "left_semi").select(
        "department", "epidemiological_week", "total_cases"
    )


def peak_weeks(weekly: DataFrame) -> DataFrame:
    """The busiest week of each department over all years; ties go to the later year, then week."""
    order = [F.col("total_cases").desc(), F.col("year").desc(), F.col("epidemiological_week").desc()]
    return ranked_within(weekly, ["department"], order, 1).select(
        "department", "year", "epidemiological_week", "total_cases"
    )


def peak_week_per_year(weekly: DataFrame) -> DataFrame:
    """The busiest week of each department in each year; ties go to the later week."""
    order = [F.col("total_cases").desc(), F.col("epidemiological_week").desc()]
    return ranked_within(weekly, ["department", "year"], order, 1).select(
        "department", "year", "epidemiological_week", "total_cases"
    )


def national_peak_weeks(national: DataFrame) -> DataFrame:
    """The busiest national week of each year, with its severe cases; ties go to the later week."""
    order = [F.col("total_cases").desc(), F.col("epidemiological_week").desc()]
    return ranked_within(national, ["year"], order, 1).select(
        "year", "epidemiological_week", "total_cases", "severe_cases"
    )


def top_departments_per_year(yearly: DataFrame, k: int = 10) -> DataFrame:
    """For each year, its k departments with the most cases, ranked 1..k."""
    order = [F.col("total_cases").desc(), F.col("department").asc()]
    return ranked_within(yearly, ["year"], order, k).select(
        "year", F.col("rank").cast("int").alias("rank"), "department", "total_cases"
    )


def top_localities(cases: DataFrame, k: int = 10) -> DataFrame:
    """The k locality codes with the most cases in each department (codes compared as text)."""
    per_locality = (
        cases.where(F.col("locality_code").isNotNull())
        .groupBy("department", "locality_code")
        .agg(cases_where().alias("cases"))
    )
    order = [F.col("cases").desc(), F.col("locality_code").asc()]
    return ranked_within(per_locality, ["department"], order, k).select(
        "department", F.col("rank").cast("int").alias("rank"), "locality_code", "cases"
    )
