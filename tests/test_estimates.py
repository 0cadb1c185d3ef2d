"""Approximate aggregates, the forecast and reporting delay against brute-force computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from casewatch.operators import forecast, marts, timeliness
from casewatch.sources.tables import read_cases


def _series(weekly) -> dict[str, dict[int, int]]:
    """Cases by department and week index; week 53 counts in week 52."""
    series = defaultdict(lambda: defaultdict(int))
    for r in weekly.where("epidemiological_week between 1 and 53").collect():
        series[r.department][r.year * 52 + min(r.epidemiological_week, 52) - 1] += r.total_cases
    return series


def _brute_force_forecast(series: dict[int, int], hi: int, horizon=4, seasons=3, window=8):
    lo = min(series)
    recent = sum(series.get(i, 0) for i in range(hi - window + 1, hi + 1))
    past = [sum(series.get(i, 0) for i in range(e - window + 1, e + 1))
            for e in (hi - 52 * k for k in range(1, seasons + 1)) if e - window + 1 >= lo]
    ratio = recent / (sum(past) / len(past)) if past and sum(past) > 0 else None
    recent_mean = sum(series.get(i, 0) for i in range(hi - window + 1, hi + 1) if i in series) / window
    out = {}
    for h in range(1, horizon + 1):
        t = hi + h
        lags = [t - 52 * k for k in range(1, seasons + 1) if t - 52 * k >= lo]
        seasonal = sum(series.get(i, 0) for i in lags) / len(lags) if lags else None
        value = seasonal * ratio if seasonal is not None and ratio is not None else recent_mean
        out[h] = round(value, 2)
    return out


def test_forecast_matches_a_brute_force_computation(spark, sf001):
    weekly = marts.department_weekly(read_cases(spark, sf001))
    series = _series(weekly)
    last = max(max(s) for s in series.values())
    got = forecast.weekly_case_forecast(weekly).collect()
    assert len(got) == 4 * len(series)
    for r in got:
        assert r.year * 52 + r.epidemiological_week - 1 == last + r.horizon
        expected = _brute_force_forecast(series[r.department], last)[r.horizon]
        assert abs(r.forecast_cases - expected) < 0.011, (r.department, r.horizon, r.forecast_cases, expected)


def test_forecast_holds_out_the_last_weeks_reasonably(spark, sf001):
    weekly = marts.department_weekly(read_cases(spark, sf001)).where("epidemiological_week between 1 and 52")
    idx = F.col("year") * 52 + F.col("epidemiological_week") - 1
    last = weekly.agg(F.max(idx)).first()[0]
    history = weekly.where(idx <= last - 4)
    predicted = forecast.weekly_case_forecast(history).withColumn("idx", F.col("year") * 52 + F.col("epidemiological_week") - 1)
    actual = weekly.withColumn("idx", idx).select("department", "idx", "total_cases")
    joined = predicted.join(actual, ["department", "idx"], "left").fillna(0, ["total_cases"]).collect()
    error = sum(abs(r.forecast_cases - r.total_cases) for r in joined) / len(joined)
    scale = sum(r.total_cases for r in joined) / len(joined)
    assert error <= max(2.0, 1.5 * scale)


def test_epidemiological_week_end_dates(spark):
    df = spark.createDataFrame([(2024, 1), (2024, 10), (2021, 1), (2020, 53)], "year int, epidemiological_week int")
    got = [r[0] for r in df.select(timeliness.week_end()).collect()]
    assert got == [dt.date(2024, 1, 6), dt.date(2024, 3, 9), dt.date(2021, 1, 9), dt.date(2021, 1, 2)]


def test_backtest_matches_a_brute_force_replay(spark, sf001):
    weekly = marts.department_weekly(read_cases(spark, sf001))
    series = _series(weekly)
    last = max(max(s) for s in series.values())
    expected = {}
    for dep, s in series.items():
        errors, actuals = [], []
        for j in range(1, 5):
            history = {i: v for i, v in s.items() if i <= last - 4 * j}
            if not history:
                continue
            hi = last - 4 * j
            for h, value in _brute_force_forecast(history, hi).items():
                actual = s.get(hi + h, 0)
                errors.append(abs(value - actual))
                actuals.append(actual)
        expected[dep] = (len(errors), sum(errors) / len(errors))
    for r in forecast.forecast_backtest(weekly).collect():
        n, mae = expected[r.department]
        assert r.forecasts == n
        assert abs(r.mean_abs_error - mae) < 0.01, (r.department, r.mean_abs_error, mae)


def test_a_resent_line_counts_once_at_its_first_arrival(spark):
    batches = spark.createDataFrame(
        [(1, "a.csv", dt.datetime(2024, 1, 16)), (2, "a.csv", dt.datetime(2024, 7, 16)), (3, "b.csv", dt.datetime(2024, 1, 8))],
        "batch_id long, file_name string, received_at timestamp",
    )
    # Week 1 of 2024 ends on January 6. The resend of a.csv holds one more case than the first delivery.
    rows = [(1, "X", 1), (2, "X", 1), (2, "X", 1), (3, "X", 1), (3, "X", 1), (3, "X", 99)]
    cases = spark.createDataFrame(
        [(b, "NORTE", 2024, w, x) for b, x, w in rows],
        "batch_id long, department string, year int, epidemiological_week int, locality string",
    )
    (r,) = timeliness.reporting_delay(timeliness.first_arrivals(cases, batches)).collect()
    assert (r.cases, r.undated_cases, r.late_cases, r.max_delay_days) == (4, 1, 1, 192)
    assert (r.median_delay_days, r.within_4_weeks_pct) == (6.0, 75.0)


def test_a_mistyped_year_does_not_move_the_forecasts(spark):
    schema = "department string, year int, epidemiological_week int, total_cases long"
    rows = [(d, y, w, w % 7 + k) for k, d in enumerate(("NORTE", "SUR")) for y in (2021, 2022, 2023) for w in range(1, 53)]
    plain, mistyped = (spark.createDataFrame(r, schema) for r in (rows, [*rows, ("SUR", 2204, 3, 1)]))
    want = sorted(forecast.weekly_case_forecast(plain).collect())
    assert {r.year for r in want} == {2024}
    assert sorted(forecast.weekly_case_forecast(mistyped).collect()) == want


def test_nowcast_against_a_count_by_hand(spark):
    batches = spark.createDataFrame(
        [(1, "a", dt.datetime(2022, 1, 10)), (2, "b", dt.datetime(2022, 1, 28)), (3, "c", dt.datetime(2024, 1, 15)),
         (4, "d", dt.datetime(2024, 1, 16, 12))],
        "batch_id long, file_name string, received_at timestamp",
    )
    # Week 1 of 2022 ended on January 8: two cases arrived after 2 days, one after 20, one only two years later.
    # Week 1 of 2024 ended on January 6, ten days before the latest delivery; week 2 three days before it.
    rows = [(1, 2022, 1), (1, 2022, 1), (2, 2022, 1), (3, 2022, 1), (3, 2024, 1), (4, 2024, 1), (4, 2024, 2), (4, 2024, 60)]
    cases = spark.createDataFrame([("NORTE", *r) for r in rows], "department string, batch_id long, year int, epidemiological_week int")
    found = timeliness.weekly_nowcast(timeliness.first_arrivals(cases, batches), batches).collect()
    got = {(r.year, r.epidemiological_week): (r.age_days, r.reported_cases, round(r.completeness, 6), r.expected_cases) for r in found}
    assert got == {(2024, 1): (10, 2, 0.666667, 3.0), (2024, 2): (3, 1, 0.666667, 1.5)}
