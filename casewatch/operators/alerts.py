"""Epidemic alerts: weeks whose cases exceed the endemic channel of earlier years.

For an area-week (a department by default, or a district code), the endemic channel is built from the same week of the
previous `years` years that lie inside the department's observed span
(a year without cases in that week counts as 0). Week 53 comes only every five or
six years, so it is compared with week 52 of the years before. The threshold is the mean plus `k` sample standard deviations; a week is
an alert when its cases exceed the threshold, number at least `min_cases`, and at
least `min_years` earlier years are available. Week numbers outside 1-53 have no
channel and are never alerts.

The history join is an equi-join on (department, week) with a year range, so
each week meets at most `years` earlier weeks; all inputs are marts bounded by
departments x years x weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.session import materialize


def epidemic_alerts(weekly: DataFrame, years: int = 5, k: float = 2.0, min_years: int = 3,
                    area: tuple[str, ...] = ("department",), min_cases: int = 5) -> DataFrame:
    """Every area-week with cases, its channel mean and threshold, and whether it is an alert.

    `weekly` holds one row per (area..., year, epidemiological_week) with
    total_cases; the area is the department by default.
    """
    area = list(area)
    weekly = materialize(weekly.select(*area, "year", "epidemiological_week", "total_cases"))
    first_year = weekly.groupBy(*area).agg(F.min("year").alias("first_year"))
    history = weekly.select(
        *[F.col(a).alias(f"h_{a}") for a in area],
        F.col("year").alias("h_year"),
        F.col("epidemiological_week").alias("h_week"),
        F.col("total_cases").alias("h_cases"),
    )
    same_area = F.lit(True)
    for a in area:
        same_area = same_area & F.col(f"h_{a}").eqNullSafe(F.col(a))
    joined = weekly.join(
        history,
        same_area
        & (F.col("h_week") == F.when(F.col("epidemiological_week") == 53, 52).otherwise(F.col("epidemiological_week")))
        & F.col("h_year").cast("long").between(F.col("year").cast("long") - years, F.col("year").cast("long") - 1),
        "left",
    )
    sums = joined.groupBy(*area, "year", "epidemiological_week", "total_cases").agg(
        F.coalesce(F.sum("h_cases"), F.lit(0)).cast("double").alias("s"),
        F.coalesce(F.sum(F.col("h_cases") * F.col("h_cases")), F.lit(0)).cast("double").alias("ss"),
    )
    span = F.col("year").cast("long") - F.col("first_year")
    earlier_years = F.when(F.col("epidemiological_week").between(1, 53), F.least(F.lit(years).cast("long"), span)).otherwise(0)
    with_n = sums.join(first_year, [sums[a].eqNullSafe(first_year[a]) for a in area]).select(
        *[sums[a] for a in area], "year", "epidemiological_week", "total_cases", "s", "ss", earlier_years.cast("int").alias("n")
    )
    mean = F.col("s") / F.col("n")
    variance = (F.col("ss") - F.col("n") * mean * mean) / (F.col("n") - 1)
    out = with_n.select(
        *area,
        "year",
        "epidemiological_week",
        "total_cases",
        F.col("n").alias("history_years"),
        F.when(F.col("n") > 0, F.round(mean, 4)).alias("channel_mean"),
        F.when(F.col("n") > 1, F.round(mean + k * F.sqrt(F.greatest(variance, F.lit(0.0))), 4)).alias("threshold"),
    )
    return out.withColumn(
        "alert",
        (F.col("history_years") >= min_years)
        & (F.col("total_cases") >= min_cases)
        & (F.col("total_cases") > F.col("threshold")),
    )
