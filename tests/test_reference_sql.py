"""Every job over the stored tables agrees with its DuckDB reference SQL (sf0.01 and the odd-rows copy)."""

from __future__ import annotations

import os

import duckdb
import pytest

from casewatch.plans import analytics, corrections, deliveries, layout, loading, publishing
from casewatch.plans import reference_sql as R
from tests.helpers import same_rows

JOBS = {
    "ingest_feed": (loading.ingest_feed, R.INGESTED_CASES),
    "validate_headers": (loading.validate_headers, R.HEADER_REPORT),
    "contract_violations": (loading.contract_violations, R.CONTRACT_VIOLATIONS),
    "quarantine_rejects": (loading.quarantine_rejects, R.QUARANTINED_LINES),
    "load_completeness": (loading.load_completeness, R.LOAD_COMPLETENESS),
    "batch_reconciliation": (loading.batch_reconciliation, R.BATCH_RECONCILIATION),
    "age_parse_failures": (loading.age_parse_failures, R.AGE_PARSE_FAILURES),
    "unmapped_diseases": (loading.unmapped_diseases, R.UNMAPPED_DISEASES),
    "department_spellings": (loading.department_spellings, R.DEPARTMENT_SPELLINGS),
    "department_weekly": (analytics.department_weekly, R.DEPARTMENT_WEEKLY),
    "department_yearly": (analytics.department_yearly, R.DEPARTMENT_YEARLY),
    "national_weekly": (analytics.national_weekly, R.NATIONAL_WEEKLY),
    "province_weekly": (analytics.province_weekly, R.PROVINCE_WEEKLY),
    "district_yearly": (analytics.district_yearly, R.DISTRICT_YEARLY),
    "department_age_band_yearly": (analytics.department_age_band_yearly, R.DEPARTMENT_AGE_BAND_YEARLY),
    "national_yearly_severity": (analytics.national_yearly_severity, R.NATIONAL_YEARLY_SEVERITY),
    "sex_split_yearly": (analytics.sex_split_yearly, R.SEX_SPLIT_YEARLY),
    "department_totals": (analytics.department_totals, R.DEPARTMENT_TOTALS),
    "latest_year": (analytics.latest_year, R.LATEST_YEAR),
    "year_slice": (analytics.year_slice, R.YEAR_SLICE),
    "latest_year_rows": (analytics.latest_year_rows, R.LATEST_YEAR_ROWS),
    "top_departments": (analytics.top_departments, R.TOP_DEPARTMENTS),
    "burden_ranking": (analytics.burden_ranking, R.BURDEN_RANKING),
    "latest_year_ranking": (analytics.latest_year_ranking, R.LATEST_YEAR_RANKING),
    "sex_distribution": (analytics.sex_distribution, R.SEX_DISTRIBUTION),
    "latest_year_top5": (analytics.latest_year_top5, R.LATEST_YEAR_TOP5),
    "latest_year_trend": (analytics.latest_year_trend, R.LATEST_YEAR_TREND),
    "peak_weeks": (analytics.peak_weeks, R.PEAK_WEEKS),
    "peak_week_per_year": (analytics.peak_week_per_year, R.PEAK_WEEK_PER_YEAR),
    "national_peak_weeks": (analytics.national_peak_weeks, R.NATIONAL_PEAK_WEEKS),
    "top_departments_per_year": (analytics.top_departments_per_year, R.TOP_DEPARTMENTS_PER_YEAR),
    "top_localities": (analytics.top_localities, R.TOP_LOCALITIES),
    "yearly_change": (analytics.yearly_change, R.YEARLY_CHANGE),
    "cumulative_weekly": (analytics.cumulative_weekly, R.CUMULATIVE_WEEKLY),
    "national_share_weekly": (analytics.national_share_weekly, R.NATIONAL_SHARE_WEEKLY),
    "department_week_coverage": (analytics.department_week_coverage, R.DEPARTMENT_WEEK_COVERAGE),
    "week_gaps": (analytics.week_gaps, R.WEEK_GAPS),
    "week_gaps_by_department": (analytics.week_gaps_by_department, R.WEEK_GAPS_BY_DEPARTMENT),
    "severity_totals": (analytics.severity_totals, R.SEVERITY_TOTALS),
    "severity_mix": (analytics.severity_mix, R.SEVERITY_MIX),
    "coverage_summary": (analytics.coverage_summary, R.COVERAGE_SUMMARY),
    "leaders": (analytics.leaders, R.LEADERS),
    "executive_summary": (analytics.executive_summary, R.EXECUTIVE_SUMMARY),
    "severity_shares": (analytics.severity_shares, R.SEVERITY_SHARES),
    "severity_reconciliation": (analytics.severity_reconciliation, R.SEVERITY_RECONCILIATION),
    "age_sex_distribution": (analytics.age_sex_distribution, R.AGE_SEX_DISTRIBUTION),
    "range_anomalies": (analytics.range_anomalies, R.RANGE_ANOMALIES),
    "null_profile": (analytics.null_profile, R.NULL_PROFILE),
    "identical_case_groups": (analytics.identical_case_groups, R.IDENTICAL_CASE_GROUPS),
    "derived_field_mismatches": (analytics.derived_field_mismatches, R.DERIVED_FIELD_MISMATCHES),
    "mart_totals_check": (analytics.mart_totals_check, R.MART_TOTALS_CHECK),
    "diagnosis_severity_crosstab": (analytics.diagnosis_severity_crosstab, R.DIAGNOSIS_SEVERITY_CROSSTAB),
    "severe_share_by_age_band": (analytics.severe_share_by_age_band, R.SEVERE_SHARE_BY_AGE_BAND),
    "table_layout": (layout.table_layout, R.CASE_TABLE),
    "publish_marts": (publishing.publish_marts, R.PUBLISHED_VIEW_COUNTS),
    "build_reports": (publishing.build_reports, R.EXECUTIVE_SUMMARY),
    "run_all": (publishing.run_all, R.INGESTED_SUMMARY),
    "redelivery_report": (deliveries.redelivery, R.REDELIVERY_REPORT),
    "merge_redeliveries": (deliveries.merge_redeliveries, R.MERGED_DELIVERIES),
    "incremental_ingest": (deliveries.incremental_ingest, R.INGESTED_CASES),
    "epidemic_alerts": (analytics.epidemic_alerts, R.EPIDEMIC_ALERTS),
    "district_week_alerts": (analytics.district_week_alerts, R.DISTRICT_WEEK_ALERTS),
    "load_diff": (corrections.load_diff, R.LOAD_DIFF),
    "backfill_years": (corrections.backfill_years, R.BACKFILLED_CASES),
    "replay_quarantine": (corrections.replay_quarantine, R.REPLAYED_CASES),
    "district_directory": (corrections.district_directory, R.DISTRICT_DIRECTORY),
    "complete_places": (corrections.complete_places, R.COMPLETED_CASES),
    "dashboard_cube": (analytics.dashboard_cube, R.DASHBOARD_CUBE),
    "weekly_count_history": (corrections.weekly_count_history, R.COUNT_HISTORY),
    "public_release": (corrections.public_release, R.PUBLIC_RELEASE),
    "gated_publish": (publishing.gated_publish, R.GATED_PUBLISH),
    "case_hotspots": (analytics.case_hotspots, R.CASE_HOTSPOTS),
}

# The feed-reading jobs are slow enough that the odd-rows copy only runs the ones
# that exercise its nulls and repeats most.
ODD_JOBS = [
    "ingest_feed", "contract_violations", "quarantine_rejects", "batch_reconciliation", "redelivery_report",
    "department_weekly", "department_yearly", "identical_case_groups", "null_profile", "week_gaps_by_department",
    "executive_summary", "merge_redeliveries", "load_diff", "replay_quarantine", "complete_places", "dashboard_cube",
    "weekly_count_history", "public_release", "gated_publish", "case_hotspots",
]


def _duck(folder: str):
    con = duckdb.connect()
    for t in ("case_feed", "feed_batches", "case_records"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf001, duck_sf001, name):
    job, sql = JOBS[name]
    got = job(spark, sf001).collect()
    expected = duck_sf001.execute(sql).fetchall()
    assert same_rows(got, expected), name


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-rows copy of the tables")
    job, sql = JOBS[name]
    got = job(spark, odd_dir).collect()
    expected = _duck(odd_dir).execute(sql).fetchall()
    assert same_rows(got, expected), name
