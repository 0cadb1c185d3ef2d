"""Time-series views of the marts: running totals, shares, year-over-year change and gaps.

Weeks are ordered as weeks 1-52 of each year in turn; a week index
year * 52 + (week - 1) turns that order into consecutive integers. Week 53 and
out-of-range week numbers are left out of gap detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.functions import share_pct
from casewatch.session import broadcast_if_small, materialize

WEEKS_PER_YEAR = 52


def week_index(year: Column | str = "year", week: Column | str = "epidemiological_week") -> Column:
    """Consecutive index of (year, week) for weeks 1-52."""
    y = F.col(year) if isinstance(year, str) else year
    w = F.col(week) if isinstance(week, str) else week
    return y.cast("long") * WEEKS_PER_YEAR + (w.cast("long") - 1)


def _index_to_week(idx: Column) -> list[Column]:
    week0 = F.pmod(idx, F.lit(WEEKS_PER_YEAR))
    return [
        ((idx - week0) / WEEKS_PER_YEAR).cast("int").alias("year"),
        (week0 + 1).cast("int").alias("epidemiological_week"),
    ]


def _regular_weeks(df: DataFrame) -> DataFrame:
    return df.where(F.col("epidemiological_week").between(1, WEEKS_PER_YEAR))


def yearly_change(yearly: DataFrame) -> DataFrame:
    """Year-over-year change of cases per department against the calendar year before."""
    w = Window.partitionBy("department").orderBy("year")
    prev_year, prev_total = F.lag("year").over(w), F.lag("total_cases").over(w)
    out = yearly.select(
        "department",
        "year",
        "total_cases",
        F.when(prev_year.cast("long") == F.col("year").cast("long") - 1, prev_total).alias("prev_year_cases"),
    )
    return out.withColumn(
        "change_pct", share_pct(F.col("total_cases") - F.col("prev_year_cases"), "prev_year_cases")
    )


def cumulative_weekly(weekly: DataFrame) -> DataFrame:
    """Running total of cases per department through each year (the epidemic curve)."""
    w = (
        Window.partitionBy("department", "year")
        .orderBy("epidemiological_week")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return weekly.select(
        "department", "year", "epidemiological_week", "total_cases",
        F.sum("total_cases").over(w).cast("long").alias("cumulative_cases"),
    )


def national_share_weekly(weekly: DataFrame) -> DataFrame:
    """Each department's share of the country's cases in each week.

    The national total is a window sum over (year, week) of the weekly mart, so
    no second aggregation and no join are needed.
    """
    national = F.sum("total_cases").over(Window.partitionBy("year", "epidemiological_week")).cast("long")
    return weekly.select(
        "department", "year", "epidemiological_week", "total_cases", national.alias("national_cases")
    ).withColumn("share_pct", share_pct("total_cases", "national_cases"))


def department_week_coverage(weekly: DataFrame) -> DataFrame:
    """Weeks with cases per department and year, with the first and last week."""
    return weekly.groupBy("department", "year").agg(
        F.count(F.lit(1)).alias("weeks_with_cases"),
        F.min("epidemiological_week").cast("int").alias("first_week"),
        F.max("epidemiological_week").cast("int").alias("last_week"),
    )


def _calendar(spark: SparkSession, observed: DataFrame) -> DataFrame | None:
    """All week indexes between the smallest and largest observed one, as a distributed range."""
    bounds = observed.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return None
    return spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "idx")


def week_gaps(weekly: DataFrame) -> DataFrame:
    """National weeks (1-52) without any case between the first and last observed week."""
    spark = weekly.sparkSession
    observed = _regular_weeks(weekly).select(week_index().alias("idx")).distinct()
    calendar = _calendar(spark, observed)
    if calendar is None:
        schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("epidemiological_week", T.IntegerType())])
        return spark.createDataFrame([], schema)
    return calendar.join(observed, "idx", "left_anti").select(*_index_to_week(F.col("idx")))


def week_gaps_by_department(weekly: DataFrame) -> DataFrame:
    """Weeks (1-52) without cases inside each department's own observed span."""
    spark = weekly.sparkSession
    observed = _regular_weeks(weekly).select("department", week_index().alias("idx")).distinct()
    calendar = _calendar(spark, observed)
    if calendar is None:
        schema = T.StructType([
            T.StructField("department", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("epidemiological_week", T.IntegerType()),
        ])
        return spark.createDataFrame([], schema)
    spans = observed.groupBy("department").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    # Each span is listed once per calendar year it covers, so the calendar joins it on
    # the year (an equi-join) and the range test only filters the matches.
    span_years = spans.select(
        "department", "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / WEEKS_PER_YEAR), F.floor(F.col("hi") / WEEKS_PER_YEAR))).alias("y"),
    )
    span_years = broadcast_if_small(materialize(span_years))
    weeks = calendar.withColumn("y", F.floor(F.col("idx") / WEEKS_PER_YEAR))
    expected = (
        weeks.join(span_years, "y")
        .where(F.col("idx").between(F.col("lo"), F.col("hi")))
        .select("department", "idx")
    )
    return expected.join(observed, ["department", "idx"], "left_anti").select(
        "department", *_index_to_week(F.col("idx"))
    )
