"""Relational database sink and source through Spark's JDBC data source.

The case table goes out in batched inserts (1,000 rows per round trip by
default) from every task in parallel; mart queries come back as DataFrames,
either as one pushed-down query or split over a numeric column for parallel
reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.schema import CASE_SCHEMA, TEXT_WIDTHS

# Column types of the case table in the database (text widths as in the table contract).
CASE_TABLE_COLUMN_TYPES = ", ".join(
    f"{f.name} VARCHAR({TEXT_WIDTHS[f.name]})" if f.name in TEXT_WIDTHS
    else f"{f.name} DECIMAL(10,2)" if f.name == "age_value"
    else f"{f.name} FLOAT" if f.name == "age_years"
    else f"{f.name} INT"
    for f in CASE_SCHEMA.fields
)


def export_cases(cases: DataFrame, url: str, table: str, properties: dict | None = None,
                 batch_size: int = 1000, partitions: int | None = None) -> int:
    """Append the case rows to database table `table`; returns the number of rows sent."""
    props = dict(properties or {})
    out = cases if partitions is None else cases.repartition(partitions)
    rows = out.count()
    (
        out.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("createTableColumnTypes", CASE_TABLE_COLUMN_TYPES)
        .options(**props)
        .mode("append")
        .save()
    )
    return rows


def import_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of `query`, run inside the database, as a DataFrame."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**(properties or {})).load()


def import_table(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                 partitions: int, properties: dict | None = None) -> DataFrame:
    """A database table read in `partitions` parallel ranges of numeric `column`."""
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", partitions)
        .options(**(properties or {}))
        .load()
    )


def conform_imported_yearly(df: DataFrame) -> DataFrame:
    """Database types of the yearly mart back to the mart's Spark types."""
    longs = ("total_cases", "mild_cases", "alert_cases", "severe_cases", "male_cases", "female_cases")
    return df.select(
        F.col("department").cast("string"), F.col("year").cast("int"),
        *[F.col(c).cast("long").alias(c) for c in longs[:4]],
        F.col("avg_age_years").cast("double"),
        *[F.col(c).cast("long").alias(c) for c in longs[4:]],
    )
