"""Loading the feed into the case table, and the checks that explain a load.

`load_feed` is the ingest job. It cleans and checks every feed line once and
stages the result as Parquet on shared storage; the per-batch status (header
binding, completeness, table contract) is an aggregate over the staged copy,
and the accepted lines are written from it as a new version of the case table.
The rejected-batch list that this write anti-joins is broadcast only after its
row count is checked. Jobs that only need the status (completeness,
reconciliation, contract breaches) aggregate the cleaned lines directly and
write nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.functions import share_pct
from casewatch.operators import quality, timeliness, validation
from casewatch.schema import CASE_COLUMNS
from casewatch.session import compiled_methods, scratch_dir
from casewatch.sources.delimited import deliveries_from_files
from casewatch.sources.tables import read_table, replace_table

FEED_TABLE = "case_feed"
BATCHES_TABLE = "feed_batches"
CASE_TABLE = "cases"


@dataclass
class LoadReport:
    """Outcome of a load: the catalog table, its location, rows loaded and per-batch status."""

    table: str
    location: str
    rows_loaded: int
    status: DataFrame


def read_feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw feed lines and the delivery records stored in `tables_dir`."""
    return read_table(spark, tables_dir, FEED_TABLE), read_table(spark, tables_dir, BATCHES_TABLE)


def stage_checked(feed: DataFrame, columns: set[str] | None = None) -> DataFrame:
    """Clean and check every feed line once, stage the result as Parquet and return it read back.

    The staged copy lives under the shared checkpoint folder; it carries the
    case columns plus batch_id, raw_age, age_number, is_complete and violates.
    With `columns` it keeps only those besides batch_id, is_complete and violates.
    """
    spark = feed.sparkSession
    staging = scratch_dir(spark, "staging")
    with compiled_methods(spark):
        rows = validation.checked_rows(feed)
        if columns is not None:
            rows = rows.select("batch_id", "is_complete", "violates", *sorted(columns))
        rows.write.mode("errorifexists").parquet(staging)
    return spark.read.parquet(staging)


def accepted_and_status(feed: DataFrame, batches: DataFrame,
                        keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(cases of accepted batches with batch_id and `keep` columns, per-batch status), cleaning once."""
    checked = stage_checked(feed)
    status = validation.batch_status(feed, batches, checked=checked)
    cases = validation.accepted_cases(feed, status, keep=keep, checked=checked, keep_batch_id=True)
    return cases, status


def load_feed(feed: DataFrame, batches: DataFrame, table: str, root: str,
              status: DataFrame | None = None) -> LoadReport:
    """Clean the feed and replace `table` with the cases of every accepted batch.

    A batch is rejected when its header lacks a required column or any of its
    kept rows breaks the table contract. The feed is cleaned once: the cleaned
    lines are staged as Parquet under the shared checkpoint folder, and both the
    per-batch status and the final write read the staged copy. The table is replaced, never appended
    to, so a rerun does not double counts; if the write fails the previous
    version stays in place.
    """
    checked = stage_checked(feed)
    status = validation.batch_status(feed, batches, checked=checked) if status is None else status
    cases = validation.accepted_cases(feed, status, checked=checked)
    location, rows = replace_table(cases, table, root)
    return LoadReport(table, location, rows, status)


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored feed into a fresh case table and return the table's rows."""
    feed, batches = read_feed(spark, tables_dir)
    report = load_feed(feed, batches, CASE_TABLE, scratch_dir(spark, "warehouse"))
    return spark.read.parquet(report.location).select(*CASE_COLUMNS)


def validate_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and extra header columns of every delivered file."""
    return validation.header_report(read_table(spark, tables_dir, BATCHES_TABLE))


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table-contract breaches of cleaned, kept rows, per batch, column and rule."""
    feed, batches = read_feed(spark, tables_dir)
    return validation.contract_violations(feed, batches)


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed line the load rejects, with the reason, written to a quarantine table."""
    feed, batches = read_feed(spark, tables_dir)
    status = validation.batch_status(feed, batches)
    rejects = validation.quarantine(feed, status)
    location, _ = replace_table(rejects, "quarantine", scratch_dir(spark, "warehouse"))
    return spark.read.parquet(location)


def load_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines read, loaded and dropped, and the loaded share."""
    feed, batches = read_feed(spark, tables_dir)
    status = validation.batch_status(feed, batches)
    return (
        status.agg(
            F.coalesce(F.sum("read_rows"), F.lit(0)).cast("long").alias("source_rows"),
            F.coalesce(F.sum("loaded_rows"), F.lit(0)).cast("long").alias("loaded_rows"),
        )
        .withColumn("dropped_rows", F.col("source_rows") - F.col("loaded_rows"))
        .withColumn("loaded_pct", share_pct("loaded_rows", "source_rows"))
    )


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines declared, received, loaded and dropped."""
    feed, batches = read_feed(spark, tables_dir)
    status = validation.batch_status(feed, batches)
    return status.where("in_batches").select(
        "batch_id",
        "file_name",
        F.col("declared_rows").cast("int").alias("declared_rows"),
        "read_rows",
        "loaded_rows",
        (F.col("read_rows") - F.col("loaded_rows")).alias("dropped_rows"),
        F.when(F.col("declared_rows").isNotNull(), F.col("declared_rows") == F.col("read_rows")).alias(
            "matches_declared"
        ),
    )


def age_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why loaded lines have no age in years, by first applicable reason."""
    feed, batches = read_feed(spark, tables_dir)
    cases, _ = accepted_and_status(feed, batches, keep=("raw_age",))
    return quality.age_parse_failures(cases, raw_age="raw_age")


def unmapped_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned clinical classes of loaded lines that fall outside the three dengue levels."""
    feed, batches = read_feed(spark, tables_dir)
    cases, _ = accepted_and_status(feed, batches)
    return quality.unmapped_diseases(cases)


def department_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw spellings of each department in the feed, whatever the header status."""
    return quality.department_spellings(read_table(spark, tables_dir, FEED_TABLE))


def reporting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after their epidemiological week loaded cases reached the feed, per department and year."""
    feed, batches = read_feed(spark, tables_dir)
    cases, _ = accepted_and_status(feed, batches)
    return timeliness.reporting_delay(timeliness.first_arrivals(cases, batches))


def load_feed_files(spark: SparkSession, paths: str | list[str], table: str, root: str) -> LoadReport:
    """The load as run on delivered files: read each file with its own header, clean, check, replace `table`.

    Files are expected one delivery per folder (`.../batch_id=<n>/<file>`); the
    header of each file decides whether its delivery binds.
    """
    feed, batches = deliveries_from_files(spark, paths)
    return load_feed(feed, batches, table, root)
