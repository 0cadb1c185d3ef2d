"""Reporting timeliness: how long after its epidemiological week a case reaches the feed.

Epidemiological weeks run Sunday to Saturday; week 1 is the week that holds
January 4 (so it has at least four days of the new year), as in the usual
surveillance calendar. A case's delay is the number of days from the end of its
week to the arrival of the delivery that carried it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.session import broadcast_if_small, materialize

# Delays (in days) used for the completeness shares of the report.
PROMPT_DAYS = 28
LATE_DAYS = 56


def week_end(year: Column | str = "year", week: Column | str = "epidemiological_week") -> Column:
    """Saturday that closes epidemiological week `week` of `year`."""
    y = F.col(year) if isinstance(year, str) else year
    w = F.col(week) if isinstance(week, str) else week
    # Calendar dates exist for years 1-9999 only; other years have no week end.
    plausible = y.between(2, 9998) & w.between(1, 53)
    jan4 = F.make_date(y, F.lit(1), F.lit(4))
    week1_start = F.date_sub(jan4, F.dayofweek(jan4) - 1)
    return F.when(plausible, F.date_add(week1_start, (w - 1) * 7 + 6))


def reporting_delay(arrivals: DataFrame) -> DataFrame:
    """Per department and year: cases, median, 90th percentile and maximum delay, and timeliness shares.

    Takes the rows of `first_arrivals`. Cases whose week is not in the calendar
    have no delay; they are counted in `undated_cases` alone.
    """
    rows = arrivals.withColumn("delay_days", F.datediff(F.to_date("received_at"), week_end()))
    delay, n = F.col("delay_days"), F.col("new_cases")

    def cases(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    q = F.percentile("delay_days", [0.5, 0.9], n)
    dated = cases(delay.isNotNull())
    return rows.groupBy("department", "year").agg(
        dated.alias("cases"),
        q[0].alias("median_delay_days"),
        q[1].alias("p90_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.when(dated > 0, F.round(cases(delay <= PROMPT_DAYS) / dated * 100, 2)).alias("within_4_weeks_pct"),
        cases(delay > LATE_DAYS).alias("late_cases"),
        cases(delay.isNull()).alias("undated_cases"),
    )


def first_arrivals(cases: DataFrame, batches: DataFrame) -> DataFrame:
    """`new_cases` per delivery, department, year and week, each case at its first arrival.

    A file that is delivered again repeats its lines. Of equal lines, a later
    delivery adds only those beyond the most that an earlier one held. Lines of
    files delivered once are counted without being compared.
    """
    of_file = Window.partitionBy("file_name")
    deliveries = materialize(
        batches.select("batch_id", "file_name", "received_at", (F.count("*").over(of_file) > 1).alias("resent"))
    )
    line = F.struct(*[c for c in cases.columns if c != "batch_id"])
    keys = ["file_name", "department", "year", "epidemiological_week", "line"]
    held = (
        cases.withColumn("line", line).join(broadcast_if_small(deliveries), "batch_id")
        .withColumn("line", F.when(F.col("resent"), F.col("line")))
        .groupBy(*keys, "batch_id", "received_at").agg(F.count("*").alias("held"))
    )
    earlier = Window.partitionBy(*keys).orderBy("received_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("held") - F.coalesce(F.max("held").over(earlier), F.lit(0))
    return held.withColumn("new_cases", new).where("new_cases > 0").drop("line", "held")


def weekly_nowcast(arrivals: DataFrame, batches: DataFrame, past_days: int = 364) -> DataFrame:
    """Recent weeks with the cases expected once late reports are in.

    Takes the rows of `first_arrivals`. `completeness` is the share of the cases
    of weeks that ended `past_days` or more before today that had arrived when
    their week was as old as this one; later arrivals than `past_days` are left
    out. Today is the day of the latest delivery. Only the delay curve, one row
    per day, passes through a single task.
    """
    today = batches.agg(F.to_date(F.max("received_at")).alias("today"))
    weeks = materialize(
        arrivals.withColumn("delay", F.datediff(F.to_date("received_at"), week_end())).where("delay is not null")
        .groupBy("department", "year", "epidemiological_week", "delay").agg(F.sum("new_cases").alias("cases"))
        .join(F.broadcast(today)).withColumn("age_days", F.datediff("today", week_end()))
    )
    recent = weeks.where(F.col("age_days") < past_days).groupBy("department", "year", "epidemiological_week", "age_days").agg(
        F.sum("cases").alias("reported_cases")
    )
    past = weeks.where((F.col("age_days") >= past_days) & (F.col("delay") <= past_days))
    # Days on which a delay was seen or a recent week now stands, each with the past cases that had arrived by then.
    days = past.select(F.col("delay").alias("day"), "cases").union(recent.select("age_days", F.lit(0)).distinct())
    by_day = Window.orderBy("day")
    curve = days.groupBy("day").agg(F.sum("cases").alias("cases")).select(
        F.col("day").alias("age_days"),
        (F.sum("cases").over(by_day) / F.nullif(F.sum("cases").over(Window.partitionBy()), F.lit(0))).alias("completeness"),
    )
    return recent.join(F.broadcast(curve), "age_days").select(
        "department", "year", "epidemiological_week", "age_days", "reported_cases", "completeness",
        (F.col("reported_cases") / F.nullif("completeness", F.lit(0.0))).alias("expected_cases"),
    )


def weekly_count_history(cases: DataFrame, batches: DataFrame) -> DataFrame:
    """What every department-week counted over time, as late reports and resent files came in.

    Takes accepted cases with their batch_id. A delivery counts from its arrival
    until the same file arrives again. One row per span of time with the same
    count; the last one has no `known_until`. Cases are counted per delivery
    before anything is ordered, so a span costs one row per delivery and week.
    """
    following = Window.partitionBy("file_name").orderBy("received_at", "batch_id")
    spans = batches.select(
        "batch_id", F.col("received_at").alias("known_from"), F.lead("received_at").over(following).alias("replaced_at")
    )
    week = ["department", "year", "epidemiological_week"]
    counts = cases.groupBy("batch_id", *week).agg(F.count("*").alias("rows")).join(spans, "batch_id")
    changes = counts.select(*week, "known_from", "rows").union(
        counts.where("replaced_at is not null").select(*week, "replaced_at", -F.col("rows"))
    )
    changes = changes.groupBy(*week, "known_from").agg(F.sum("rows").alias("change")).where("change <> 0")
    in_time = Window.partitionBy(*week).orderBy("known_from")
    return changes.select(
        *week, "known_from", F.lead("known_from").over(in_time).alias("known_until"), F.sum("change").over(in_time).alias("cases")
    )
