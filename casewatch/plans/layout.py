"""Rewriting the case table in a read-optimised layout.

Files are partitioned by year (so a year filter prunes directories), rows are
gathered by year and department and sorted by department, week and district code
(so Parquet min/max statistics skip row groups for department and week filters),
and a Parquet bloom filter on ubigeo lets readers skip row groups for a district
code. Spark rebalances the rows by their measured size: a large department-year is
split over several tasks, small ones share a task, so the number of tasks grows
with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.schema import CASE_SCHEMA
from casewatch.session import scratch_dir
from casewatch.sources.tables import read_cases

CLUSTER_KEYS = ("year", "department", "epidemiological_week", "ubigeo")


def write_layout(cases: DataFrame, path: str, ubigeo_ndv: int = 100_000) -> DataFrame:
    """Write `cases` to `path` in the read-optimised layout and return the table read back."""
    (
        cases.hint("rebalance", "year", "department")
        .sortWithinPartitions(*CLUSTER_KEYS)
        .write.mode("errorifexists")
        .partitionBy("year")
        .option("parquet.bloom.filter.enabled#ubigeo", "true")
        .option("parquet.bloom.filter.expected.ndv#ubigeo", str(ubigeo_ndv))
        .parquet(path)
    )
    return read_layout(cases.sparkSession, path)


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    """The laid-out table with the case schema and column order (year comes back from the folders)."""
    df = spark.read.schema(CASE_SCHEMA).option("basePath", path).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CASE_SCHEMA.fields])


def table_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored case table in the read-optimised layout and return it."""
    return write_layout(read_cases(spark, tables_dir), scratch_dir(spark, "layout"))
