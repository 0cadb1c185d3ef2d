"""Loads that follow the delivery history: redelivered files, upserts and incremental runs.

* redelivery_report: files delivered more than once and whether the resends
  carry the same multiset of lines.
* DeliveryTable: an upsert target where a later delivery of a file replaces
  the rows of its earlier one; merging a delivery again changes nothing.
* IncrementalLoader: appends the cleaned lines of batches not loaded yet. Each
  run writes its rows under a run folder and then commits the run by writing
  one ledger file; readers only see runs present in the ledger, so a run
  stopped part-way leaves nothing visible and its batches are loaded again by
  the next run, exactly once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.plans.loading import accepted_and_status, read_feed
from casewatch.schema import CASE_COLUMNS, CASE_SCHEMA, RAW_COLUMNS
from casewatch.session import broadcast_if_small, materialize, scratch_dir
from casewatch.sources.tables import append_table, replace_table


def redelivery_report(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Files delivered two or more times: deliveries, first and last arrival, same lines or not.

    Lines are compared as multisets of the 14 raw values (nulls equal): every
    distinct line must occur in every delivery of the file, the same number of
    times. Counting per (file, line, delivery) and then per (file, line) keeps
    the comparison distributed, and partial aggregation absorbs repeated lines.
    """
    resent = (
        batches.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("deliveries") >= 2)
    )
    resent = materialize(resent)
    members = materialize(batches.join(resent.select("file_name"), "file_name", "left_semi").select("batch_id", "file_name"))
    lines = feed.join(broadcast_if_small(members), "batch_id")
    per_delivery = lines.groupBy("file_name", *RAW_COLUMNS, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    per_line = per_delivery.groupBy("file_name", *RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("holding"), F.min("n").alias("min_n"), F.max("n").alias("max_n")
    )
    verdict = (
        per_line.join(resent.select("file_name", "deliveries"), "file_name")
        .groupBy("file_name")
        .agg(F.bool_and((F.col("holding") == F.col("deliveries")) & (F.col("min_n") == F.col("max_n"))).alias("same"))
    )
    return resent.join(verdict, "file_name", "left").select(
        "file_name", "deliveries", "first_received_at", "last_received_at",
        F.coalesce("same", F.lit(True)).alias("same_lines"),
    )


def latest_deliveries(batches: DataFrame) -> DataFrame:
    """The latest delivery of every file: greatest received_at, ties by greater batch_id."""
    order = Window.partitionBy("file_name").orderBy(F.col("received_at").desc(), F.col("batch_id").desc())
    return batches.withColumn("_rank", F.row_number().over(order)).where("_rank = 1").drop("_rank")


MERGED_COLUMNS = ("file_name", *CASE_COLUMNS)
_INDEX_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])


class DeliveryTable:
    """Case rows keyed by delivered file, where the latest delivery of a file wins.

    Rows are stored in `buckets` hash buckets of file_name, one folder per
    (bucket, version). A small catalog table `<name>_versions` names the current
    version of every bucket, and `<name>_deliveries` the delivery each file
    currently comes from. A merge finds the files whose winning delivery
    changed, rewrites only the buckets holding them as new versions (an empty
    version removes a file's rows), then repoints the version table. Old
    versions stay in place until they are cleaned up by the table's owner, so
    a merge never deletes data, and repeating an interrupted merge gives the
    same result.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "merged_cases", buckets: int = 256):
        self.spark, self.root, self.name, self.buckets = spark, root, name, buckets
        self.rows_dir = f"{root.rstrip('/')}/{name}_rows"
        self.versions_name = f"{name}_versions"
        self.index_name = f"{name}_deliveries"
        self._stored_schema = T.StructType([
            T.StructField("file_name", T.StringType()),
            *CASE_SCHEMA.fields,
            T.StructField("bucket", T.IntegerType()),
            T.StructField("version", T.StringType()),
        ])

    def bucket_of(self, file_name) -> F.Column:
        return F.pmod(F.xxhash64(file_name), F.lit(self.buckets)).cast("int")

    def _versions(self) -> DataFrame:
        if self.spark.catalog.tableExists(self.versions_name):
            return self.spark.table(self.versions_name)
        return self.spark.createDataFrame([], "bucket int, version string")

    def _stored_rows(self) -> DataFrame:
        """Current rows with their bucket; the version table has at most `buckets` rows."""
        try:
            stored = self.spark.read.schema(self._stored_schema).parquet(self.rows_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], self._stored_schema).drop("version")
        return stored.join(F.broadcast(self._versions()), ["bucket", "version"], "left_semi").drop("version")

    def rows(self) -> DataFrame:
        return self._stored_rows().select(*MERGED_COLUMNS)

    def index(self) -> DataFrame:
        if self.spark.catalog.tableExists(self.index_name):
            return self.spark.table(self.index_name)
        return self.spark.createDataFrame([], _INDEX_SCHEMA)

    def merge(self, feed: DataFrame, batches: DataFrame) -> int:
        """Merge the given deliveries (and their feed lines); returns the rows written to the touched buckets."""
        arriving = batches.select("file_name", "batch_id", F.col("received_at").cast("timestamp"))
        current = self.index()
        winners = materialize(latest_deliveries(current.unionByName(arriving).dropDuplicates(["batch_id"])))
        changed = materialize(
            winners.join(current, ["file_name", "batch_id"], "left_anti")
            .select("file_name", "batch_id", self.bucket_of(F.col("file_name")).alias("bucket"))
        )
        touched = changed.select("bucket").distinct()
        lines = feed.join(broadcast_if_small(changed.select("batch_id")), "batch_id", "left_semi")
        cases, _ = accepted_and_status(lines, batches.join(changed.select("batch_id"), "batch_id", "left_semi"))
        new_rows = cases.join(broadcast_if_small(changed), "batch_id").select(*MERGED_COLUMNS, "bucket")
        kept = (
            self._stored_rows()
            .join(F.broadcast(touched), "bucket", "left_semi")
            .join(changed.select("file_name"), "file_name", "left_anti")
            .select(*MERGED_COLUMNS, "bucket")
        )
        version = f"v{uuid.uuid4().hex}"
        written = append_table(
            # A salt spreads a bucket holding one very large file over several writers.
            kept.unionByName(new_rows).withColumn("version", F.lit(version))
            .repartition("bucket", F.pmod(F.xxhash64(*MERGED_COLUMNS), F.lit(8))),
            self.rows_dir,
            partition_by=("bucket", "version"),
        )
        versions = self._versions().join(F.broadcast(touched), "bucket", "left_anti").unionByName(
            touched.withColumn("version", F.lit(version))
        )
        replace_table(versions, self.versions_name, self.root)
        replace_table(winners, self.index_name, self.root)
        return written


def merge_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every delivered file into a fresh merged table and return its rows."""
    feed, batches = read_feed(spark, tables_dir)
    table = DeliveryTable(spark, scratch_dir(spark, "merged"), name=f"merged_{uuid.uuid4().hex[:8]}")
    table.merge(feed, batches)
    return table.rows()


@dataclass
class RunReport:
    """One incremental run: its id, the batches it loaded and the rows it appended."""

    run_id: str
    batches: int
    rows: int


class IncrementalLoader:
    """Appends newly delivered batches to a case table, each batch exactly once across runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.cases_dir = f"{root.rstrip('/')}/cases"
        self.ledger_dir = f"{root.rstrip('/')}/ledger"

    def ledger(self) -> DataFrame:
        """Committed runs: batch_id, run_id, loaded_rows (one file per run)."""
        try:
            return self.spark.read.parquet(self.ledger_dir)
        except AnalysisException:
            schema = "batch_id bigint, loaded_rows bigint, run_id string"
            return self.spark.createDataFrame([], schema)

    def table(self) -> DataFrame:
        """The case table: rows of committed runs only."""
        try:
            rows = self.spark.read.parquet(self.cases_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], CASE_SCHEMA)
        runs = self.ledger().select("run_id").distinct()
        return rows.join(F.broadcast(runs), "run_id", "left_semi").select(
            *[F.col(f.name).cast(f.dataType) for f in CASE_SCHEMA.fields]
        )

    def stage(self, feed: DataFrame, batches: DataFrame, as_of=None) -> tuple[str, DataFrame] | None:
        """Write the rows of pending batches under a new run folder; nothing is visible yet."""
        pending = batches if as_of is None else batches.where(F.col("received_at") <= F.lit(as_of))
        pending = materialize(pending.join(self.ledger().select("batch_id"), "batch_id", "left_anti"))
        if pending.isEmpty():
            return None
        run_id = uuid.uuid4().hex
        lines = feed.join(broadcast_if_small(pending.select("batch_id")), "batch_id", "left_semi")
        cases, status = accepted_and_status(lines, pending)
        cases.drop("batch_id").write.mode("errorifexists").parquet(f"{self.cases_dir}/run_id={run_id}")
        return run_id, status

    def commit(self, run_id: str, status: DataFrame) -> RunReport:
        """Record the run's batches in the ledger as one file; this makes the run visible."""
        entries = status.where("in_batches").select("batch_id", "loaded_rows")
        entries.coalesce(1).write.mode("errorifexists").parquet(f"{self.ledger_dir}/run_id={run_id}")
        counts = entries.agg(F.count(F.lit(1)).alias("b"), F.sum("loaded_rows").alias("r")).first()
        return RunReport(run_id, int(counts["b"]), int(counts["r"] or 0))

    def run(self, feed: DataFrame, batches: DataFrame, as_of=None) -> RunReport:
        """Load every batch received up to `as_of` (all when None) that is not loaded yet."""
        staged = self.stage(feed, batches, as_of)
        if staged is None:
            return RunReport("", 0, 0)
        return self.commit(*staged)


def arrival_cutoffs(batches: DataFrame, runs: int) -> list:
    """`runs` arrival times splitting the deliveries into roughly equal runs, the last one included."""
    quantiles = [i / runs for i in range(1, runs)]
    cuts = batches.select(F.col("received_at").cast("double").alias("t")).approxQuantile("t", quantiles, 0.01)
    last = batches.agg(F.max("received_at")).first()[0]
    from datetime import datetime, timezone

    return [datetime.fromtimestamp(c, tz=timezone.utc) for c in cuts] + [last]


def incremental_ingest(spark: SparkSession, tables_dir: str, runs: int = 4) -> DataFrame:
    """Load the stored feed in `runs` arrival-ordered runs, plus one rerun that finds nothing new."""
    feed, batches = read_feed(spark, tables_dir)
    loader = IncrementalLoader(spark, scratch_dir(spark, "incremental"))
    for cutoff in arrival_cutoffs(batches, runs):
        loader.run(feed, batches, as_of=cutoff)
    loader.run(feed, batches)
    return loader.table()


def redelivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once in the stored delivery records."""
    feed, batches = read_feed(spark, tables_dir)
    return redelivery_report(feed, batches)
