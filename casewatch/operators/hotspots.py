"""Where and when each department's cases were most concentrated.

A space-time scan: every place (a department, a province or a district) and every
period of up to half a year is scored by how much likelier its cases are if the
place had a rate of its own in that period than if cases fell there in the usual
proportion (a Poisson log-likelihood ratio). Case rows are summed to place-weeks
first, so the scan is bounded by places x weeks x period lengths, not by cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.timeliness import week_end
from casewatch.session import materialize

LONGEST_WEEKS = 26


def _place_weeks(weekly: DataFrame) -> DataFrame:
    """Cases per place and week; `level` is 0 for departments, 1 for provinces and 2 for districts."""
    nothing = F.lit(None).cast("string")
    levels = [(F.lit(True), nothing, nothing), (F.col("province").isNotNull(), F.col("province"), nothing),
              (F.col("province").isNotNull() & F.col("district").isNotNull(), F.col("province"), F.col("district"))]
    places = F.array_compact(F.array(*[
        F.when(known, F.struct(F.lit(level).alias("level"), province.alias("province"), district.alias("district")))
        for level, (known, province, district) in enumerate(levels)
    ]))
    return (
        weekly.select("department", F.explode(places).alias("place"), "year", "epidemiological_week", "day", "cases")
        .groupBy("department", "place", "year", "epidemiological_week", "day").agg(F.sum("cases").alias("cases"))
    )


def case_hotspots(cases: DataFrame, longest: int = LONGEST_WEEKS) -> DataFrame:
    """For each department, its place and period of up to `longest` weeks with the most surprising number of cases.

    Rows whose year has no such week are left out. `expected_cases` is what the place
    would have had in the period at its usual share of the country's cases. Ties
    go to the shorter, then the earlier period, then to the larger place, then by
    name. A department whose cases are nowhere above expectation has no row.
    """
    in_year = (F.col("epidemiological_week") <= 52) | (week_end() < week_end(F.col("year") + 1, F.lit(1)))
    weekly = materialize(
        cases.where(week_end().isNotNull() & in_year)
        .groupBy("department", "province", "district", "year", "epidemiological_week", F.unix_date(week_end()).alias("day"))
        .agg(F.sum("case_count").alias("cases"))
    )
    # One row per calendar week, so a single task and a broadcast are enough.
    by_day = Window.orderBy("day")
    country = weekly.groupBy("day").agg(F.sum("cases").alias("n")).select(
        "day", F.sum("n").over(by_day).alias("country_upto"), (F.sum("n").over(by_day) - F.col("n")).alias("country_before"),
        F.sum("n").over(Window.partitionBy()).alias("country_cases"),
    )
    place = Window.partitionBy("department", "place")
    upto = F.sum("cases").over(place.orderBy("day"))
    series = _place_weeks(weekly).join(F.broadcast(country), "day").select(
        "*", upto.alias("upto"), (upto - F.col("cases")).alias("before"), F.sum("cases").over(place).alias("place_cases"),
    )
    # The best period starts and ends in weeks with cases: an empty week at its edge only adds to what is expected.
    first = F.struct("day", "year", "epidemiological_week", "before", "country_before")
    recent = place.orderBy("day").rangeBetween(-7 * (longest - 1), 0)
    starts = series.withColumn("starts", F.collect_list(first).over(recent))
    periods = starts.withColumn("first", F.explode("starts")).select(
        "department", "place", "first", "year", "epidemiological_week", "country_cases",
        ((F.col("day") - F.col("first.day")) / 7).alias("length"),
        (F.col("upto") - F.col("first.before")).alias("cases"),
        (F.col("place_cases").cast("double") * (F.col("country_upto") - F.col("first.country_before"))
         / F.nullif("country_cases", F.lit(0))).alias("expected"),
    ).where("cases > expected")
    c, e, n = F.col("cases"), F.nullif("expected", F.lit(0.0)), F.col("country_cases")
    outside = F.when(n > c, (n - c) * F.ln((n - c) / F.nullif(n - e, F.lit(0.0)))).otherwise(0.0)
    score = F.round(c * F.ln(c / e) + outside, 6)
    best = F.min(F.struct(
        (-score).alias("rank"), "length", F.col("first.day").alias("day"), "place", "first", "year", "epidemiological_week",
        "cases", "expected",
    )).alias("best")
    return periods.groupBy("department").agg(best).select(
        "department", "best.place.province", "best.place.district",
        F.col("best.first.year").alias("first_year"), F.col("best.first.epidemiological_week").alias("first_week"),
        F.col("best.year").alias("last_year"), F.col("best.epidemiological_week").alias("last_week"),
        "best.cases", F.col("best.expected").alias("expected_cases"), (-F.col("best.rank")).alias("score"),
    )
