"""Physical plans: pruning, pushdown, partial aggregation and top-k strategies."""

from __future__ import annotations

from pyspark.sql import functions as F

from casewatch.operators import marts, rankings
from casewatch.plans import analytics
from casewatch.sources.tables import read_cases


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan_through_both_mart_levels(spark, sf001):
    yearly = marts.department_yearly(marts.department_weekly(read_cases(spark, sf001)))
    plan = _plan(yearly.where(F.col("year") == 2020))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2020)]" in plan


def test_scans_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(analytics.department_totals(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<department:string,case_count:int>"


def test_weekly_mart_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = _plan(analytics.department_weekly(spark, sf001))
    assert plan.count("HashAggregate") >= 2
    assert plan.index("Exchange") > plan.index("HashAggregate")


def test_identical_rows_are_counted_in_parts_of_limited_size(spark, sf001):
    plan = _plan(analytics.identical_case_groups(spark, sf001))
    assert plan.count("HashAggregate") == 2
    assert plan.index("REBALANCE_PARTITIONS_BY_COL") > plan.rindex("HashAggregate")


def test_global_top_k_is_a_bounded_merge_not_a_sort(spark, sf001):
    plan = _plan(analytics.top_departments(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(rankings.top_localities(read_cases(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_no_python_evaluation_in_the_analytic_jobs(spark, sf001):
    for job in (analytics.department_weekly, analytics.burden_ranking, analytics.week_gaps_by_department,
                analytics.weekly_case_forecast, analytics.approx_age_quantiles):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__
