"""Reading the stored tables and replacing or appending to the case table.

Tables are Parquet folders. Replacing a table writes a new, uniquely named
version folder first and only then points the catalog table at it, so a load
that fails part-way leaves the previous table readable and unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casewatch.schema import CASE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table `name` inside `tables_dir`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a DataFrame; scans are lazy and prune columns and row groups."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing was written there yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def conform_cases(df: DataFrame) -> DataFrame:
    """The 18 case columns in table order with the table's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CASE_SCHEMA.fields])


def read_cases(spark: SparkSession, tables_dir: str, name: str = "case_records") -> DataFrame:
    """The typed case table."""
    return conform_cases(read_table(spark, tables_dir, name))


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def write_version(df: DataFrame, table: str, root: str, partition_by: tuple[str, ...] = (),
                  fmt: str = "parquet") -> tuple[str, int]:
    """Write `df` to a new version folder of `table` under `root`; returns the folder and the number of rows.

    Readers of the table do not see the rows until `point_table` names the folder.
    """
    location = f"{root.rstrip('/')}/{table.replace('.', '_')}/version={uuid.uuid4().hex}"
    counter = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return location, int(counter.get.get("rows", 0) or 0)


def point_table(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> None:
    """Create catalog table `table` over `location`, or let the existing one read from there."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quote(table)}")
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING {fmt} LOCATION '{location}'")


def replace_table(df: DataFrame, table: str, root: str, partition_by: tuple[str, ...] = (),
                  fmt: str = "parquet") -> tuple[str, int]:
    """Replace catalog table `table` with the rows of `df`, keeping the old table on failure.

    The rows go to a new version folder under `root`; the catalog entry is
    created or repointed only after the write commits, so a rerun never doubles
    counts and a failed load never leaves a half-written table. Returns the new
    location and the number of rows written.
    """
    location, rows = write_version(df, table, root, partition_by, fmt)
    point_table(df.sparkSession, table, location, fmt)
    return location, rows


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> int:
    """Append the rows of `df` to the table at `path` and return how many were written.

    The count is observed while the rows are written, so the data is read once.
    """
    counter = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(counter, F.count(F.lit(1)).alias("rows")).write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(counter.get.get("rows", 0) or 0)
