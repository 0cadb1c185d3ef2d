"""Marts, rankings and reports on a ten-case table with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casewatch.operators import marts, quality, rankings, reports, series
from casewatch.schema import CASE_SCHEMA

# Ten made-up cases: department, year, week, severity, sex, age in years.
TEN_CASES = [
    ("A", 2023, 52, "mild", "M", 10.0),
    ("A", 2023, 52, "mild", "F", 20.0),
    ("A", 2023, 52, "alert", "F", 30.0),
    ("A", 2024, 1, "mild", "M", 10.0),
    ("A", 2024, 1, "alert", "F", 20.0),
    ("A", 2024, 1, "severe", "F", 30.0),
    ("A", 2024, 3, "other", None, 60.0),
    ("B", 2024, 1, "mild", None, None),
    ("B", 2024, 3, "mild", None, 40.0),
    ("C", 2023, 52, "severe", "M", 5.0),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = []
    for dep, year, week, level, sex, age in TEN_CASES:
        row = {f.name: None for f in CASE_SCHEMA.fields}
        row.update(department=dep, year=year, epidemiological_week=week, severity_level=level, sex=sex,
                   age_years=age, disease="X", case_count=1)
        rows.append(tuple(row[f.name] for f in CASE_SCHEMA.fields))
    return spark.createDataFrame(rows, CASE_SCHEMA)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly(cases):
    weekly = {(r.department, r.year, r.epidemiological_week): r for r in marts.department_weekly(cases).collect()}
    assert len(weekly) == 6
    a3 = weekly[("A", 2024, 3)]
    assert (a3.total_cases, a3.mild_cases, a3.alert_cases, a3.severe_cases, a3.male_cases, a3.female_cases) == (1, 0, 0, 0, 0, 0)
    assert weekly[("B", 2024, 1)].avg_age_years is None


def test_yearly_uses_mean_of_weekly_means(cases):
    yearly = {(r.department, r.year): r for r in marts.department_yearly(marts.department_weekly(cases)).collect()}
    assert len(yearly) == 4
    assert yearly[("A", 2024)].total_cases == 4
    assert yearly[("A", 2024)].avg_age_years == 40.0


def test_national(cases):
    national = marts.national_weekly(marts.department_weekly(cases))
    assert _rows(national, "year", "epidemiological_week", "total_cases", "mild_cases", "alert_cases", "severe_cases") == [
        (2023, 52, 4, 2, 1, 1), (2024, 1, 4, 2, 1, 1), (2024, 3, 2, 1, 0, 0)
    ]


def test_severity_mix_and_coverage(cases):
    assert _rows(reports.severity_mix(cases), "severity", "cases") == sorted([("mild", 5), ("alert", 2), ("severe", 2)])
    cov = reports.coverage_summary(marts.department_weekly(cases)).first()
    assert tuple(cov) == (2023, 2024, 6, 10)


def test_burden_ranking(cases):
    got = [tuple(r) for r in rankings.burden_ranking(cases).collect()]
    assert got == [("A", 7, 1, 14.29), ("B", 2, 0, 0.0), ("C", 1, 1, 100.0)]


def test_latest_year_ranking_and_sex_distribution(cases):
    yearly = marts.department_yearly(marts.department_weekly(cases))
    assert [tuple(r) for r in rankings.latest_year_ranking(yearly).collect()] == [
        ("A", 2024, 4, 1, 1, 1), ("B", 2024, 2, 0, 0, 2)
    ]
    assert [tuple(r) for r in rankings.sex_distribution(yearly).collect()] == [("A", 1, 2, 66.67), ("B", 0, 0, None)]


def test_peak_weeks_break_ties_by_later_year_then_week(cases):
    got = _rows(rankings.peak_weeks(marts.department_weekly(cases)), "department", "year", "epidemiological_week", "total_cases")
    assert got == [("A", 2024, 1, 3), ("B", 2024, 3, 1), ("C", 2023, 52, 1)]


def test_latest_year_trend_top_one(cases):
    got = _rows(rankings.latest_year_trend(marts.department_weekly(cases), k=1), "department", "epidemiological_week", "total_cases")
    assert got == [("A", 1, 3), ("A", 3, 1)]


def test_week_gaps_and_reconciliation(cases):
    gaps = series.week_gaps(marts.national_weekly(marts.department_weekly(cases)))
    assert _rows(gaps, "year", "epidemiological_week") == [(2024, 2)]
    assert tuple(reports.severity_reconciliation(cases).first()) == (10, 9, 1, False)


def test_leaders_and_summary(cases):
    summary = reports.executive_summary(cases).first().asDict()
    assert summary["top_department"] == "A" and summary["top_department_cases"] == 7
    assert summary["top_latest_department"] == "A" and summary["top_latest_department_cases"] == 4
    assert summary["dominant_severity"] == "mild" and summary["dominant_severity_cases"] == 5
    weekly = marts.department_weekly(cases)
    assert reports.summary_from_weekly(weekly).first() == reports.executive_summary(cases).first()


def test_empty_table(spark):
    empty = spark.createDataFrame([], CASE_SCHEMA)
    summary = reports.executive_summary(empty).first().asDict()
    assert summary["total_department_weeks"] == 0
    assert all(v is None for k, v in summary.items() if k != "total_department_weeks")
    assert rankings.burden_ranking(empty).count() == 0
    assert [r.cases for r in reports.severity_mix(empty).collect()] == [None, None, None]
    assert tuple(reports.severity_reconciliation(empty).first()) == (0, 0, 0, True)
    assert series.week_gaps(marts.department_weekly(empty)).count() == 0
    assert tuple(quality.mart_totals_check(empty).first()) == (None, None, None, None, True)


def test_cube_counts_places_that_span_batches_once(spark, cases):
    # Made-up places: two localities in one district; a batch holds two rows at most.
    place = F.when(F.col("department") == "A", "1").when(F.col("department") == "C", "2")
    placed = cases.withColumns({"locality_code": place, "ubigeo": F.lit("010101")})
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 2)
    try:
        rows = {(r.grouped_by, r.department, r.year): r for r in marts.dashboard_cube(placed).collect()
                if r.grouped_by in ("", "department", "department,year")}
    finally:
        spark.conf.set(size, before)
    found = {key: (r.cases, r.districts, r.localities) for key, r in rows.items()}
    assert found == {
        ("", None, None): (10, 1, 2),
        ("department", "A", None): (7, 1, 1), ("department", "B", None): (2, 1, 0), ("department", "C", None): (1, 1, 1),
        ("department,year", "A", 2023): (3, 1, 1), ("department,year", "A", 2024): (4, 1, 1),
        ("department,year", "B", 2024): (2, 1, 0), ("department,year", "C", 2023): (1, 1, 1),
    }


def test_cube_does_not_multiply_the_cases(spark, cases):
    # Only sums and places are repeated for every choice of filters.
    plan = marts.dashboard_cube(cases)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
