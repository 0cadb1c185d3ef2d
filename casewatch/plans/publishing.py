"""Publishing the marts as SQL views, writing the report datasets and running the whole chain.

The three marts are published as SQL-text views over a named case table, so
every query re-reads the table: a reload of the table shows through without
republishing. The report datasets all derive from one weekly mart, computed
once and staged, so the case table is scanned a single time per report run.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions import share_pct
from casewatch.operators import marts, rankings, reports, series
from casewatch.plans.loading import accepted_and_status, load_feed, read_feed
from casewatch.schema import CASE_COLUMNS
from casewatch.session import broadcast_if_small, materialize, scratch_dir
from casewatch.sources.tables import point_table, read_cases, write_version

log = logging.getLogger(__name__)

# Names of the published views.
WEEKLY_VIEW = "department_weekly_cases"
YEARLY_VIEW = "department_yearly_cases"
NATIONAL_VIEW = "national_weekly_cases"

_WEEKLY_SQL = """
SELECT department, year, epidemiological_week,
  CAST(SUM(case_count) AS BIGINT) AS total_cases,
  CAST(SUM(CASE WHEN severity_level = 'mild' THEN case_count ELSE 0 END) AS BIGINT) AS mild_cases,
  CAST(SUM(CASE WHEN severity_level = 'alert' THEN case_count ELSE 0 END) AS BIGINT) AS alert_cases,
  CAST(SUM(CASE WHEN severity_level = 'severe' THEN case_count ELSE 0 END) AS BIGINT) AS severe_cases,
  AVG(age_years) AS avg_age_years,
  CAST(SUM(CASE WHEN sex = 'M' THEN case_count ELSE 0 END) AS BIGINT) AS male_cases,
  CAST(SUM(CASE WHEN sex = 'F' THEN case_count ELSE 0 END) AS BIGINT) AS female_cases
FROM {source}
GROUP BY department, year, epidemiological_week"""

_YEARLY_SQL = """
SELECT department, year,
  CAST(SUM(total_cases) AS BIGINT) AS total_cases, CAST(SUM(mild_cases) AS BIGINT) AS mild_cases,
  CAST(SUM(alert_cases) AS BIGINT) AS alert_cases, CAST(SUM(severe_cases) AS BIGINT) AS severe_cases,
  AVG(avg_age_years) AS avg_age_years,
  CAST(SUM(male_cases) AS BIGINT) AS male_cases, CAST(SUM(female_cases) AS BIGINT) AS female_cases
FROM {weekly}
GROUP BY department, year"""

_NATIONAL_SQL = """
SELECT year, epidemiological_week,
  CAST(SUM(total_cases) AS BIGINT) AS total_cases, CAST(SUM(mild_cases) AS BIGINT) AS mild_cases,
  CAST(SUM(alert_cases) AS BIGINT) AS alert_cases, CAST(SUM(severe_cases) AS BIGINT) AS severe_cases
FROM {weekly}
GROUP BY year, epidemiological_week"""


def publish_mart_views(spark: SparkSession, source: str, temporary: bool = True) -> list[str]:
    """Create or replace the weekly, yearly and national views over table or view `source`.

    Temporary views live for the session; with `temporary=False` they are
    stored in the catalog (the source must then be a catalog table).
    """
    kind = "TEMPORARY VIEW" if temporary else "VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {WEEKLY_VIEW} AS {_WEEKLY_SQL.format(source=source)}")
    spark.sql(f"CREATE OR REPLACE {kind} {YEARLY_VIEW} AS {_YEARLY_SQL.format(weekly=WEEKLY_VIEW)}")
    spark.sql(f"CREATE OR REPLACE {kind} {NATIONAL_VIEW} AS {_NATIONAL_SQL.format(weekly=WEEKLY_VIEW)}")
    return [WEEKLY_VIEW, YEARLY_VIEW, NATIONAL_VIEW]


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """One row per view with the number of rows it yields."""
    parts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(v).alias("view_name"), "row_count")
        for v in views
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_case_table(spark: SparkSession, location: str, name: str = "case_table") -> str:
    """Expose a stored case table under `name` as a view that re-lists its files on every query."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{location}`")
    return name


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three mart views over the stored case table and report their row counts."""
    source = register_case_table(spark, f"{tables_dir.rstrip('/')}/case_records.parquet")
    return view_row_counts(spark, publish_mart_views(spark, source))


# Report datasets.

REPORT_DATASETS = ("top_departments", "latest_year_trend", "severity_mix", "executive_summary")


def report_frames(weekly: DataFrame) -> dict[str, DataFrame]:
    """The four report datasets, all derived from the weekly mart."""
    return {
        "top_departments": rankings.top_k(
            weekly.groupBy("department").agg(F.sum("total_cases").cast("long").alias("total_cases")), 10
        ),
        "latest_year_trend": rankings.latest_year_trend(weekly),
        "severity_mix": reports.severity_mix_from_weekly(weekly),
        "executive_summary": reports.summary_from_weekly(weekly),
    }


@dataclass
class ReportRun:
    """Where each report dataset was written."""

    locations: dict[str, str]


def write_reports(cases: DataFrame, out_dir: str, fmt: str = "parquet") -> ReportRun:
    """Compute the weekly mart once, stage it, and overwrite the four report datasets under `out_dir`."""
    spark = cases.sparkSession
    staged = scratch_dir(spark, "weekly")
    marts.department_weekly(cases).write.parquet(staged)
    weekly = spark.read.parquet(staged)
    locations = {}
    for name, frame in report_frames(weekly).items():
        path = f"{out_dir.rstrip('/')}/{name}"
        frame.coalesce(1).write.mode("overwrite").format(fmt).save(path)
        locations[name] = path
    return ReportRun(locations)


def build_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report datasets for the stored case table and return the executive summary row."""
    run = write_reports(read_cases(spark, tables_dir), scratch_dir(spark, "reports"))
    return spark.read.parquet(run.locations["executive_summary"])


def run_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed -> case table -> published views -> report datasets; returns the executive summary.

    Each stage is a function of its own (load_feed, publish_mart_views,
    write_reports) and can be run alone on an existing table.
    """
    feed, batches = read_feed(spark, tables_dir)
    report = load_feed(feed, batches, "cases", scratch_dir(spark, "warehouse"))
    log.info("%d rows loaded", report.rows_loaded)
    # The views read the catalog table, so a later load shows through.
    publish_mart_views(spark, "cases")
    run = write_reports(spark.table("cases").select(*CASE_COLUMNS), scratch_dir(spark, "reports"))
    return spark.read.parquet(run.locations["executive_summary"])


@dataclass(frozen=True)
class QualityGate:
    """What a load must keep to before readers may see it."""

    min_loaded_pct: float = 90.0
    max_other_pct: float = 1.0
    max_new_gaps: int = 0


def publish_if_good(cases: DataFrame, source_rows: int, table: str, root: str, gate: QualityGate = QualityGate()) -> dict:
    """Write a load aside, test it, and let `table` and the mart views show it only if it passes.

    `source_rows` is how many feed lines the cases come from. Gaps are weeks without
    any case that the table published so far does not have. After a load that fails
    the test, or whose write fails, table and views are as before.
    """
    spark = cases.sparkSession
    location, rows = write_version(cases.select(*CASE_COLUMNS), table, root)
    load = spark.read.parquet(location)
    shares = load.agg(F.count_if(F.col("severity_level") == "other").alias("other"), F.count("*").alias("rows")).select(
        share_pct("rows", F.lit(source_rows).cast("long")).alias("loaded"), share_pct("other", "rows").alias("other")
    ).first()
    new_gaps = 0
    if spark.catalog.tableExists(table):
        new_gaps = series.week_gaps(load).join(
            series.week_gaps(spark.table(table)), ["year", "epidemiological_week"], "left_anti"
        ).count()
    passed = (
        rows > 0 and shares["loaded"] >= gate.min_loaded_pct and shares["other"] <= gate.max_other_pct
        and new_gaps <= gate.max_new_gaps
    )
    if passed:
        point_table(spark, table, location)
        publish_mart_views(spark, table)
    return {"loaded_pct": shares["loaded"], "other_pct": shares["other"], "new_gaps": new_gaps, "passed": passed, "rows": rows}


LOAD_DAYS = tuple(date(year, 1, 1) for year in range(2022, 2026))


def gated_publish(spark: SparkSession, tables_dir: str, days: Sequence[date] = LOAD_DAYS,
                  gate: QualityGate = QualityGate()) -> DataFrame:
    """Load the deliveries received before each of some days (UTC) in turn, and publish the loads that pass the gate."""
    feed, batches = read_feed(spark, tables_dir)
    cases, status = accepted_and_status(feed, batches)
    deliveries = materialize(status.select("batch_id", "read_rows").join(batches.select("batch_id", "received_at"), "batch_id"))
    root = scratch_dir(spark, "warehouse")
    # A table of its own for every run, so that nothing is published at first.
    table = os.path.basename(root).replace("-", "_")
    outcomes, published = [], 0
    for day in days:
        before = deliveries.where(F.col("received_at") < F.lit(f"{day}T00:00:00Z").cast("timestamp"))
        source_rows = before.agg(F.sum("read_rows")).first()[0] or 0
        load = cases.join(broadcast_if_small(before.select("batch_id")), "batch_id", "left_semi")
        found = publish_if_good(load, source_rows, table, root, gate)
        published = found["rows"] if found["passed"] else published
        outcomes.append((day, found["loaded_pct"], found["other_pct"], found["new_gaps"], found["passed"], published))
    return spark.createDataFrame(outcomes, (
        "received_before date, loaded_pct double, other_pct double, new_gaps long, passed boolean, published_rows long"
    ))
