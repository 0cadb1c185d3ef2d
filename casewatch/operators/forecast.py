"""Short-term forecast of weekly cases per department from the weekly history.

Method (seasonal profile scaled by the current level), per department, for
the `horizon` weeks after the last week of the whole table (weeks 1-52 in order;
cases of a week 53 count in week 52, and a silent week counts as 0):

* seasonal(t): mean of the cases in the same week of up to `seasons` earlier
  years that fall inside the department's observed span (a week without a row
  counts as 0 cases);
* level ratio: cases of the last `window` weeks divided by the mean of the same
  `window` weeks in the earlier years;
* forecast = seasonal(t) x ratio. When there is no earlier year or the ratio is
  undefined, the forecast is the mean of the last `window` weeks ('recent_mean').

Everything is joins and aggregations on the weekly mart, which is bounded by
departments x years x weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.series import WEEKS_PER_YEAR, _index_to_week, week_index
from casewatch.session import materialize


def _indexed_weeks(weekly: DataFrame) -> DataFrame:
    """department, idx and cases, with week 53 added to week 52; impossible week numbers have no place in time."""
    week = F.least("epidemiological_week", F.lit(WEEKS_PER_YEAR))
    return (
        weekly.where(F.col("epidemiological_week").between(1, WEEKS_PER_YEAR + 1))
        .groupBy("department", week_index(week=week).alias("idx"))
        .agg(F.sum("total_cases").alias("cases"))
    )


def _last_week(obs: DataFrame) -> int | None:
    """The last week of the country's series; weeks cut off from it by more than a year are mistyped."""
    in_time = Window.orderBy("idx")
    apart = F.col("idx") - F.lag("idx").over(in_time) > WEEKS_PER_YEAR
    weeks = obs.groupBy("idx").agg(F.sum("cases").alias("cases")).withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
    stretches = weeks.withColumn("stretch", F.sum("apart").over(in_time)).groupBy("stretch").agg(
        F.sum("cases").alias("cases"), F.max("idx").alias("last")
    )
    longest = stretches.orderBy(F.desc("cases"), F.desc("last")).first()
    return longest["last"] if longest else None


def weekly_case_forecast(weekly: DataFrame, horizon: int = 4, seasons: int = 3, window: int = 8) -> DataFrame:
    """Forecast cases for the next `horizon` weeks of every department, the same weeks for all."""
    obs = materialize(_indexed_weeks(weekly))
    last = _last_week(obs)
    return _forecast(obs if last is None else obs.where(F.col("idx") <= last), last, horizon, seasons, window)


def _forecast(obs: DataFrame, last: int | None, horizon: int, seasons: int = 3, window: int = 8) -> DataFrame:
    """Forecast the weeks after index `last` from the weeks up to it."""
    spans = obs.groupBy("department").agg(F.min("idx").alias("lo")).withColumn("hi", F.lit(last).cast("long"))

    targets = spans.select("department", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    targets = targets.withColumn("t", F.col("hi") + F.col("horizon"))
    lags = targets.select("department", "lo", "horizon", "t", F.explode(F.sequence(F.lit(1), F.lit(seasons))).alias("k"))
    lags = lags.withColumn("src", F.col("t") - F.col("k") * WEEKS_PER_YEAR).where(F.col("src") >= F.col("lo"))
    seasonal = (
        lags.join(obs.withColumnRenamed("idx", "src"), ["department", "src"], "left")
        .groupBy("department", "horizon")
        .agg(F.avg(F.coalesce("cases", F.lit(0))).alias("seasonal"))
    )

    ends = spans.select("department", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(seasons))).alias("k"))
    ends = ends.withColumn("e", F.col("hi") - F.col("k") * WEEKS_PER_YEAR).where(F.col("e") - (window - 1) >= F.col("lo"))
    joined = ends.join(
        obs.withColumnRenamed("department", "d"),
        (F.col("d") == F.col("department")) & F.col("idx").between(F.col("e") - (window - 1), F.col("e")),
        "left",
    )
    sums = joined.groupBy("department", "k").agg(F.coalesce(F.sum("cases"), F.lit(0)).alias("s"))
    level = sums.groupBy("department").agg(
        F.max(F.when(F.col("k") == 0, F.col("s"))).alias("recent"),
        F.avg(F.when(F.col("k") > 0, F.col("s"))).alias("past"),
    )
    recent_mean = (
        obs.join(spans, "department")
        .where(F.col("idx") > F.col("hi") - window)
        .groupBy("department")
        .agg((F.sum("cases") / F.lit(float(window))).alias("recent_mean"))
    )

    ratio = F.when(F.col("past") > 0, F.col("recent") / F.col("past"))
    use_seasonal = F.col("seasonal").isNotNull() & ratio.isNotNull()
    return (
        targets.join(seasonal, ["department", "horizon"], "left")
        .join(level, "department", "left")
        .join(recent_mean, "department", "left")
        .select(
            "department",
            *_index_to_week(F.col("t")),
            F.col("horizon").cast("int").alias("horizon"),
            F.round(F.when(use_seasonal, F.col("seasonal") * ratio).otherwise(F.coalesce("recent_mean", F.lit(0.0))), 2).alias(
                "forecast_cases"
            ),
            F.when(use_seasonal, F.lit("seasonal")).otherwise(F.lit("recent_mean")).alias("method"),
        )
    )


def forecast_backtest(weekly: DataFrame, origins: int = 4, horizon: int = 4, **options) -> DataFrame:
    """Forecast error per department, replaying the forecast from `origins` earlier cut-off weeks.

    Cut-offs are the last observed week of any department minus
    horizon, 2 x horizon, ...; each forecast sees only the weeks up to its
    cut-off and is compared with the cases that followed (0 for a week
    without a row). Output per department: forecasts scored, mean absolute
    error, mean actual cases and their ratio.
    """
    obs = materialize(_indexed_weeks(weekly))
    last = _last_week(obs)
    if last is None:
        return weekly.sparkSession.createDataFrame(
            [], "department string, forecasts long, mean_abs_error double, mean_actual double, relative_error double"
        )
    scored = None
    for j in range(1, origins + 1):
        cutoff = last - j * horizon
        predicted = _forecast(obs.where(F.col("idx") <= cutoff), cutoff, horizon, **options)
        scored = predicted if scored is None else scored.unionByName(predicted)
    actual = obs.withColumnRenamed("cases", "actual")
    joined = (
        scored.withColumn("idx", week_index())
        .join(actual, ["department", "idx"], "left")
        .withColumn("actual", F.coalesce("actual", F.lit(0)))
    )
    return (
        joined.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("forecasts"),
            F.round(F.avg(F.abs(F.col("forecast_cases") - F.col("actual"))), 4).alias("mean_abs_error"),
            F.round(F.avg("actual"), 4).alias("mean_actual"),
        )
        .withColumn(
            "relative_error",
            F.when(F.col("mean_actual") > 0, F.round(F.col("mean_abs_error") / F.col("mean_actual"), 4)),
        )
    )
