"""Epidemic alerts against answers worked out by hand."""

from __future__ import annotations

from casewatch.operators.alerts import epidemic_alerts


def test_alerts_compare_weeks_with_the_same_week_of_earlier_years(spark):
    rows = [("NORTE", y, 10, 2) for y in range(2012, 2018)] + [
        ("NORTE", 2018, 10, 9),  # far above a constant history of 2
        ("NORTE", 2018, 11, 1),  # above an empty history, but a single case
        ("NORTE", 2018, 12, 5),  # above an empty history
        ("NORTE", 2018, 99, 50),  # no such week
        ("NORTE", 2014, 52, 4),
        ("NORTE", 2016, 52, 4),
        ("NORTE", 2017, 52, 4),
        ("NORTE", 2014, 53, 4),
        ("NORTE", 2018, 53, 50),
    ]
    weekly = spark.createDataFrame(rows, "department string, year int, epidemiological_week int, total_cases long")
    found = {(r.department, r.year, r.epidemiological_week): r for r in epidemic_alerts(weekly).collect()}
    assert len(found) == len(rows)
    assert {k for k, r in found.items() if r.alert} == {("NORTE", 2018, 10), ("NORTE", 2018, 12), ("NORTE", 2018, 53)}
    assert (found["NORTE", 2018, 10].history_years, found["NORTE", 2018, 10].threshold) == (5, 2.0)
    # Week 53 is compared with week 52 of 2013 to 2017: 0, 4, 0, 4 and 4 cases, mean 2.4, deviation 2.1909.
    last = found["NORTE", 2018, 53]
    assert (last.history_years, last.channel_mean, last.threshold) == (5, 2.4, 6.7818)
    assert (found["NORTE", 2018, 99].history_years, found["NORTE", 2018, 99].threshold) == (0, None)
