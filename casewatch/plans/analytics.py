"""Marts, rankings, series, reports and checks over the stored case table.

Every job takes a SparkSession and the folder holding the stored tables, reads
the case table lazily and returns an unevaluated DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewatch.operators import alerts, approx, forecast, hotspots, marts, quality, rankings, reports, series
from casewatch.session import materialize
from casewatch.sources.tables import read_cases


def _cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cases(spark, tables_dir)


def _weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.department_weekly(_cases(spark, tables_dir))


def _yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.department_yearly(_weekly(spark, tables_dir))


# Marts


def department_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per department, year and week, by severity and sex, with the mean age."""
    return _weekly(spark, tables_dir)


def department_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per department and year, built on the weekly mart."""
    return _yearly(spark, tables_dir)


def national_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per year and week over all departments, by severity."""
    return marts.national_weekly(_weekly(spark, tables_dir))


def province_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly mart per department and province."""
    return marts.province_weekly(_cases(spark, tables_dir))


def district_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly cases per district code."""
    return marts.district_yearly(_cases(spark, tables_dir))


def department_age_band_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per department, year and age band."""
    return marts.department_age_band_yearly(_cases(spark, tables_dir))


def national_yearly_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National cases per year with alert and severe shares."""
    return marts.national_yearly_severity(_cases(spark, tables_dir))


def sex_split_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male, female and unknown-sex cases per department and year."""
    return marts.sex_split_yearly(_yearly(spark, tables_dir))


def department_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cases per department over all years."""
    return marts.department_totals(_cases(spark, tables_dir))


# Rankings


def latest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest year in the case table."""
    return rankings.latest_year(_cases(spark, tables_dir))


def year_slice(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Cases per department and week in one year (default: the latest)."""
    return rankings.year_slice(_weekly(spark, tables_dir), year)


def latest_year_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly mart in the latest year."""
    return rankings.latest_year_rows(_yearly(spark, tables_dir))


def top_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten departments with the most cases."""
    return rankings.top_departments(_cases(spark, tables_dir))


def burden_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten departments with severe cases and their share."""
    return rankings.burden_ranking(_cases(spark, tables_dir))


def latest_year_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten departments of the latest year with their severity split."""
    return rankings.latest_year_ranking(_yearly(spark, tables_dir))


def sex_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex split of the latest year's top ten departments."""
    return rankings.sex_distribution(_yearly(spark, tables_dir))


def latest_year_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five departments with the most cases in the latest year."""
    return rankings.latest_year_top(_cases(spark, tables_dir), 5)


def latest_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly series in the latest year of that year's top five departments."""
    return rankings.latest_year_trend(materialize(_weekly(spark, tables_dir)))


def peak_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest week of each department over all years."""
    return rankings.peak_weeks(_weekly(spark, tables_dir))


def peak_week_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest week of each department in each year."""
    return rankings.peak_week_per_year(_weekly(spark, tables_dir))


def national_peak_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest national week of each year."""
    return rankings.national_peak_weeks(marts.national_weekly(_weekly(spark, tables_dir)))


def top_departments_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten departments with the most cases in every year."""
    return rankings.top_departments_per_year(_yearly(spark, tables_dir))


def top_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten localities with the most cases in each department."""
    return rankings.top_localities(_cases(spark, tables_dir))


# Series


def yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of cases per department."""
    return series.yearly_change(_yearly(spark, tables_dir))


def cumulative_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of cases per department through each year."""
    return series.cumulative_weekly(_weekly(spark, tables_dir))


def national_share_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's share of the national cases in each week."""
    return series.national_share_weekly(_weekly(spark, tables_dir))


def department_week_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks with cases per department and year, first and last week."""
    return series.department_week_coverage(_weekly(spark, tables_dir))


def week_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National weeks without cases inside the observed span."""
    return series.week_gaps(marts.national_weekly(_weekly(spark, tables_dir)))


def week_gaps_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks without cases inside each department's observed span."""
    return series.week_gaps_by_department(_weekly(spark, tables_dir))


# Reports


def severity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals of mild, alert and severe cases."""
    return reports.severity_totals(_cases(spark, tables_dir))


def severity_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases of each dengue severity level as rows."""
    return reports.severity_mix(_cases(spark, tables_dir))


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year, department-weeks and total cases."""
    return reports.coverage_summary(_weekly(spark, tables_dir))


def leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time leader, latest-year leader and dominant severity."""
    return reports.leaders(materialize(_weekly(spark, tables_dir)))


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage and leaders as one row."""
    return reports.summary_from_weekly(materialize(_weekly(spark, tables_dir)))


def severity_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all cases per severity level."""
    return reports.severity_shares(_cases(spark, tables_dir))


def severity_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the three dengue levels add up to the total."""
    return reports.severity_reconciliation(_cases(spark, tables_dir))


def age_sex_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases by age band and sex."""
    return reports.age_sex_distribution(_cases(spark, tables_dir))


# Checks


def range_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implausible but kept week numbers and ages."""
    return quality.range_anomalies(_cases(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every case-table column."""
    return quality.null_profile(_cases(spark, tables_dir))


def identical_case_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeated with every value identical."""
    return quality.identical_case_groups(_cases(spark, tables_dir))


def derived_field_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored derived fields that disagree with the cleaning rules."""
    return quality.derived_field_mismatches(_cases(spark, tables_dir))


def mart_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals of the case table and the three marts."""
    return quality.mart_totals_check(_cases(spark, tables_dir))


def diagnosis_severity_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases by diagnosis code and severity level."""
    return quality.diagnosis_severity_crosstab(_cases(spark, tables_dir))


def severe_share_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severe share of cases per age band."""
    return quality.severe_share_by_age_band(_cases(spark, tables_dir))


# Approximate aggregates and forecasting


def approx_distinct_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct localities with cases per department and year."""
    return approx.approx_distinct_localities(_cases(spark, tables_dir))


def approx_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of age per department."""
    return approx.approx_age_quantiles(_cases(spark, tables_dir))


def weekly_case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases forecast for the next four weeks of every department."""
    return forecast.weekly_case_forecast(_weekly(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error per department over four replayed cut-off weeks."""
    return forecast.forecast_backtest(_weekly(spark, tables_dir))


def epidemic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department-weeks above the endemic channel of the five previous years."""
    return alerts.epidemic_alerts(_weekly(spark, tables_dir))


def district_week_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District-weeks (per department and ubigeo) above the endemic channel of the five previous years."""
    cases = _cases(spark, tables_dir)
    weekly = cases.groupBy("department", "ubigeo", "year", "epidemiological_week").agg(
        marts.cases_where().alias("total_cases")
    )
    return alerts.epidemic_alerts(weekly, area=("department", "ubigeo"))


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dashboard figure for any choice of department, year, age band, sex and severity."""
    return marts.dashboard_cube(_cases(spark, tables_dir))


def case_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when each department's cases were most concentrated, from a week in a district to half a year everywhere."""
    return hotspots.case_hotspots(_cases(spark, tables_dir))
