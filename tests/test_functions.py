"""Column expressions: whitespace, null tokens, number parsing, ages, bands, severity, percentages."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casewatch.functions import (
    WHITESPACE,
    age_band,
    age_in_years,
    clean_text,
    parse_decimal,
    parse_number,
    parse_whole_number,
    severity_label,
    severity_level,
    share_pct,
    strip_text,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


def test_age_units_convert_to_years(spark):
    df = spark.createDataFrame([(24.0, "M"), (730.0, "D"), (18.0, "A")], "age_value double, age_unit string")
    got = [r[0] for r in df.select(age_in_years("age_value", "age_unit")).collect()]
    assert got == [2.0, 2.0, 18.0]


def test_age_in_years_rounds_months_and_days_and_nulls_unknown_units(spark):
    df = spark.createDataFrame(
        [(7.0, "M"), (100.0, "D"), (4.999, "A"), (1824.0, "D"), (30.0, "H"), (30.0, None), (None, "A")],
        "v double, u string",
    )
    got = [r[0] for r in df.select(age_in_years("v", "u")).collect()]
    assert got == [0.58, 0.27, 4.999, 5.0, None, None, None]


def test_age_band_edges_and_null(spark):
    df = spark.createDataFrame([(-1.0,), (4.999,), (5.0,), (18.0,), (30.0,), (45.0,), (60.0,), (None,)], "a double")
    got = [r[0] for r in df.select(age_band("a")).collect()]
    assert got == ["0-4", "0-4", "5-17", "18-29", "30-44", "45-59", "60+", None]


def test_strip_removes_the_python_whitespace_set(spark):
    value = WHITESPACE + "junín" + WHITESPACE
    assert _one(spark, strip_text, value) == "junín"
    assert value.strip() == "junín"
    assert _one(spark, strip_text, "a b") == "a b"


def test_clean_text_nulls_tokens_after_stripping_and_upper_cases(spark):
    assert _one(spark, lambda c: clean_text(c, upper=True), "\tjunín ") == "JUNÍN"
    for token in ("  ", " nan ", "None", ""):
        assert _one(spark, lambda c: clean_text(c, upper=True), token) is None
    assert _one(spark, clean_text, " NA ") == "NA"
    assert _one(spark, clean_text, "NaN") == "NaN"


def test_number_parsing(spark):
    cases = {
        "2024.0": 2024,
        " 1e1 ": 10,
        "10.5": None,
        "s/d": None,
        "12d": None,
        "NaN": None,
        "inf": None,
        "1,5": None,
        "99": 99,
        "0": 0,
        "1e400": None,
        "99999999999": None,
    }
    for text, expected in cases.items():
        assert _one(spark, parse_whole_number, text) == expected, text
    assert _one(spark, parse_number, "4.999") == 4.999
    assert _one(spark, parse_number, "-1") == -1.0
    assert _one(spark, parse_number, "1e400") is None
    assert float(_one(spark, parse_decimal, "4.999")) == 5.0
    assert _one(spark, parse_decimal, "123456789") is None


def test_severity_mapping(spark):
    df = spark.createDataFrame(
        [("DENGUE SIN SIGNOS DE ALARMA",), ("DENGUE CON SIGNOS DE ALARMA",), ("DENGUE GRAVE",), ("OTRO",), (None,)],
        "d string",
    )
    assert [r[0] for r in df.select(severity_level("d")).collect()] == ["mild", "alert", "severe", "other", "other"]
    assert _one(spark, severity_label, "severe_cases") == "severe"


def _expected_pct(a: int, b: int):
    if b == 0:
        return None
    q = Fraction(100 * a, b)
    sign = -1 if q < 0 else 1
    hundredths = (abs(q) * 100 + Fraction(1, 2)).__floor__()
    return sign * hundredths / 100


def test_share_pct_is_exact_half_up(spark):
    df = spark.createDataFrame([(23, 160), (201, 20000), (1, 3), (2, 3), (0, 0), (5, 0), (-1, 8), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(share_pct("a", "b")).collect()]
    assert got == [14.38, 1.01, 33.33, 66.67, None, None, -12.5, 12.5]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-5000, 5000), st.integers(0, 5000)), min_size=1, max_size=40))
def test_share_pct_matches_exact_rational_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(share_pct("a", "b")).collect()]
    for (a, b), value in zip(pairs, got):
        expected = _expected_pct(a, b)
        assert (value is None and expected is None) or value == float(expected), (a, b, value, expected)


def test_count_formatting(spark):
    df = spark.createDataFrame([(1029421,), (7,), (None,)], "n long")
    from casewatch.functions import format_count

    assert [r[0] for r in df.select(format_count("n")).collect()] == ["1,029,421", "7", None]
