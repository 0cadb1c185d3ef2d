"""Jobs that compare, correct and complete what a load brings in.

Each job cleans the feed once: the cleaned lines are staged, and every later step
reads the staged copy. Tables are replaced as a whole by a new version, so a run
that fails leaves the earlier one in place and a repeated run gives the same table.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.operators import comparison, places, release, timeliness, validation
from casewatch.plans.deliveries import latest_deliveries
from casewatch.plans.loading import CASE_TABLE, accepted_and_status, load_feed, read_feed, stage_checked
from casewatch.schema import CASE_COLUMNS
from casewatch.session import broadcast_if_small, materialize, scratch_dir
from casewatch.sources.tables import append_table, read_cases, replace_table

log = logging.getLogger(__name__)


def load_diff(spark: SparkSession, tables_dir: str, loaded_until: str = "2024-01-01") -> DataFrame:
    """What a load of all deliveries, resent files replacing earlier ones, would change in the table loaded before.

    The present table holds every delivery received before the day `loaded_until` (UTC).
    """
    feed, batches = read_feed(spark, tables_dir)
    cases, _ = accepted_and_status(feed, batches)
    before = batches.where(F.col("received_at") < F.lit(f"{loaded_until}T00:00:00Z").cast("timestamp"))
    current, new = (
        cases.join(broadcast_if_small(materialize(side.select("batch_id"))), "batch_id", "left_semi").select(*CASE_COLUMNS)
        for side in (before, latest_deliveries(batches))
    )
    return comparison.table_diff(current, new, ["department", "year"])


def backfill_years(spark: SparkSession, tables_dir: str, years: Collection[int] = (2023, 2024)) -> DataFrame:
    """The case table with some years loaded again from the feed; all other years stay as they were."""
    feed, batches = read_feed(spark, tables_dir)
    cases, _ = accepted_and_status(feed, batches)
    chosen = F.col("year").isin(*years)
    kept = read_cases(spark, tables_dir).where(~chosen)
    loaded = cases.where(chosen).select(*CASE_COLUMNS)
    location, _ = replace_table(kept.unionByName(loaded), CASE_TABLE, scratch_dir(spark, "warehouse"))
    table = spark.read.parquet(location).select(*CASE_COLUMNS)
    log.info("%d rows loaded for the years %s", table.where(chosen).count(), sorted(years))
    return table


# Spelled-out sexes that some senders use, as cleaned text.
SEX_CORRECTIONS = {"FEMENINO": "F", "MASCULINO": "M"}


def release_quarantined(quarantined: DataFrame, sexes: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Correct quarantined deliveries: (cases of those that now keep the table contract, lines that stay).

    A delivery that still breaks the contract stays as a whole; one that passes
    leaves only its incomplete lines behind, with the missing key as the reason.
    """
    broken = quarantined.where(F.col("reason") == validation.REASON_CONTRACT).drop("reason")
    corrected = stage_checked(broken).replace(dict(sexes), subset=["sex"])
    checked = validation.with_checks(corrected.drop("is_complete", "violates"))
    status = materialize(
        checked.groupBy("batch_id").agg(F.count_if("violates").alias("violating"))
        .select("batch_id", F.when(F.col("violating") > 0, validation.REASON_CONTRACT).alias("reason"))
    )
    cases = validation.accepted_cases(broken, status, checked=checked)
    others = quarantined.where(F.col("reason") != validation.REASON_CONTRACT)
    return cases, others.unionByName(validation.quarantine(broken, status))


def replay_quarantine(spark: SparkSession, tables_dir: str, sexes: Mapping[str, str] = SEX_CORRECTIONS) -> DataFrame:
    """Load the feed, then correct the quarantined deliveries and add those that pass; returns the case table."""
    feed, batches = read_feed(spark, tables_dir)
    warehouse = scratch_dir(spark, "warehouse")
    report = load_feed(feed, batches, CASE_TABLE, warehouse)
    location, _ = replace_table(validation.quarantine(feed, report.status), "quarantine", warehouse)
    recovered, left = release_quarantined(spark.read.parquet(location), sexes)
    # The rows loaded before stay as they are stored; only the recovered ones are written.
    rows = append_table(recovered.select(*CASE_COLUMNS), report.location)
    spark.catalog.refreshTable(CASE_TABLE)
    replace_table(left, "quarantine", warehouse)
    log.info("%d rows recovered from quarantine", rows)
    return spark.read.parquet(report.location).select(*CASE_COLUMNS)


def district_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed place name for every district code of the loaded feed."""
    cases, _ = accepted_and_status(*read_feed(spark, tables_dir))
    return places.district_directory(cases)


def complete_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed with missing place names filled in from the district code."""
    feed, batches = read_feed(spark, tables_dir)
    checked = stage_checked(feed)
    status = validation.batch_status(feed, batches, checked=checked)
    directory = materialize(places.district_directory(validation.accepted_cases(feed, status, checked=checked)))
    nameless = F.col("department").isNull().alias("nameless")
    completed = places.complete_places(checked.select("*", nameless).drop("is_complete", "violates"), directory)
    completed = validation.with_checks(completed)
    status = validation.batch_status(feed, batches, checked=completed)
    cases = validation.accepted_cases(feed, status, keep=("nameless",), checked=completed)
    location, _ = replace_table(cases, CASE_TABLE, scratch_dir(spark, "warehouse"))
    table = spark.read.parquet(location)
    log.info("%d rows loaded only because their department was filled in", table.where("nameless").count())
    return table.select(*CASE_COLUMNS)


def weekly_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cases recent weeks will have once late reports are in."""
    feed, batches = read_feed(spark, tables_dir)
    cases, _ = accepted_and_status(feed, batches)
    return timeliness.weekly_nowcast(timeliness.first_arrivals(cases, batches), batches)


def weekly_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each week's count was at any past moment."""
    feed, batches = read_feed(spark, tables_dir)
    cases, _ = accepted_and_status(feed, batches)
    return timeliness.weekly_count_history(cases, batches)


def public_release(spark: SparkSession, tables_dir: str, smallest: int = 5) -> DataFrame:
    """Write the case table's counts as open data, in as much local detail as patients' privacy allows."""
    released, withheld = release.public_release(read_cases(spark, tables_dir), smallest)
    path = scratch_dir(spark, "public_release")
    released.write.parquet(path)
    log.info("%d cases withheld", withheld.agg(F.sum("cases")).first()[0] or 0)
    return spark.read.parquet(path)
