"""Hotspots against answers worked out by hand."""

from __future__ import annotations

import math

from casewatch.operators.hotspots import case_hotspots


def hotspots(spark, rows):
    cases = spark.createDataFrame(
        rows, "department string, province string, district string, year int, epidemiological_week int, case_count int"
    )
    return {r.department: r for r in case_hotspots(cases).collect()}


def test_an_outbreak_over_the_turn_of_the_year(spark):
    """One district has 8 cases in three successive weeks; 2014 has a week 53, 2015 has none."""
    quiet = [(d, "P", q, 2014, w, 1) for d, q in (("NORTE", "A"), ("NORTE", "B"), ("SUR", "C")) for w in range(1, 41)]
    outbreak = [("NORTE", "P", "A", 2014, 52, 3), ("NORTE", "P", "A", 2014, 53, 2), ("NORTE", "P", "A", 2015, 1, 3)]
    found = hotspots(spark, [*quiet, *outbreak, ("NORTE", "P", "A", 2015, 53, 900), ("SUR", "P", "C", 2014, 99, 900)])
    north = found["NORTE"]
    assert tuple(north)[:8] == ("NORTE", "P", "A", 2014, 52, 2015, 1, 8)
    expected = 48 * 8 / 128
    assert math.isclose(north.expected_cases, expected)
    assert math.isclose(north.score, 8 * math.log(8 / expected) + 120 * math.log(120 / (128 - expected)), abs_tol=1e-6)


def test_ties_go_to_the_larger_place_and_missing_names(spark):
    """All of a department's cases lie in one district, so its three levels tie; without names only the department counts."""
    found = hotspots(spark, [("NORTE", "P", "A", 2020, 5, 4), ("SUR", None, "B", 2020, 9, 4)])
    assert tuple(found["NORTE"])[:8] == ("NORTE", None, None, 2020, 5, 2020, 5, 4)
    assert tuple(found["SUR"])[:8] == ("SUR", None, None, 2020, 9, 2020, 9, 4)


def test_nothing_stands_out(spark):
    assert hotspots(spark, []) == {}
    assert hotspots(spark, [("NORTE", "P", "A", 2020, 5, 4)]) == {}
