"""Cleaning feed lines into case rows: header binding, text, numbers, derived fields, dropped rows."""

from __future__ import annotations

import pytest

from casewatch.operators.cleaning import bind_headers, clean_cases
from casewatch.schema import CASE_COLUMNS, CASE_SCHEMA, RAW_COLUMNS
from tests.helpers import raw_frame, raw_row


def _clean_one(spark, **overrides):
    rows = clean_cases(raw_frame(spark, [raw_row(**overrides)])).collect()
    return rows[0].asDict() if rows else None


def test_one_line_with_byte_order_mark_header(spark):
    columns = ["﻿departamento", *RAW_COLUMNS[1:]]
    df = raw_frame(spark, [dict(zip(columns, raw_row().values()))], columns=columns)
    out = clean_cases(df)
    assert out.columns == list(CASE_COLUMNS)
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in CASE_SCHEMA.fields]
    row = out.first().asDict()
    assert row["department"] == "ALTOBRÍO"
    assert row["sex"] == "M"
    assert row["severity_level"] == "mild"
    assert row["age_years"] == 1.2
    assert row["age_group"] == "0-4"
    assert row["case_count"] == 1
    assert row["locality"] == "Barrio Nuevo"
    assert row["locality_code"] is None
    assert float(row["age_value"]) == 438.0
    assert row["ubigeo"] == "071203"


def test_headers_bind_by_normalised_name_in_any_order(spark):
    shuffled = [" ANO ", "Sexo ", "observacion", *[c.upper() for c in RAW_COLUMNS if c not in ("ano", "sexo")]]
    base = raw_row()
    values = {" ANO ": base["ano"], "Sexo ": base["sexo"], "observacion": "x"}
    values.update({c.upper(): base[c] for c in RAW_COLUMNS if c not in ("ano", "sexo")})
    df = raw_frame(spark, [values], columns=shuffled)
    expected = clean_cases(raw_frame(spark, [base])).first()
    assert clean_cases(df).first() == expected


def test_missing_columns_are_named_sorted(spark):
    df = raw_frame(spark, [raw_row()], columns=[c for c in RAW_COLUMNS if c not in ("sexo", "ano")])
    with pytest.raises(ValueError, match=r"\['sex', 'year'\]"):
        bind_headers(df)


@pytest.mark.parametrize(
    "field, value, column, expected",
    [
        ("departamento", "\tjunín ", "department", "JUNÍN"),
        ("ubigeo", "010101", "ubigeo", "010101"),
        ("ano", "2024.0", "year", 2024),
        ("semana", "1e1", "epidemiological_week", 10),
        ("semana", "99", "epidemiological_week", 99),
        ("edad", "12d", "age_years", None),
        ("edad", "1,5", "age_value", None),
        ("edad", "NaN", "age_group", None),
        ("localidad", " NA ", "locality", "NA"),
        ("enfermedad", "dengue grave", "severity_level", "severe"),
        ("enfermedad", "OTRO", "severity_level", "other"),
    ],
)
def test_field_rules(spark, field, value, column, expected):
    assert _clean_one(spark, **{field: value})[column] == expected


@pytest.mark.parametrize(
    "value, unit, years, band",
    [("7", "m", 0.58, "0-4"), ("100", "D", 0.27, "0-4"), ("4.999", "A", 4.999, "0-4"),
     ("1824", "D", 5.0, "5-17"), ("30", "H", None, None), ("30", None, None, None), ("-1", "A", -1.0, "0-4"),
     ("5", "A", 5.0, "5-17"), ("18", "A", 18.0, "18-29"), ("30", "A", 30.0, "30-44"), ("45", "A", 45.0, "45-59"),
     ("60", "A", 60.0, "60+")],
)
def test_ages(spark, value, unit, years, band):
    row = _clean_one(spark, edad=value, tipo_edad=unit)
    assert (row["age_years"], row["age_group"]) == (years, band)


@pytest.mark.parametrize(
    "field, value",
    [("departamento", "  "), ("departamento", " nan "), ("departamento", "None"), ("ano", "s/d"),
     ("semana", "10.5"), ("enfermedad", None)],
)
def test_incomplete_rows_are_dropped(spark, field, value):
    assert _clean_one(spark, **{field: value}) is None


def test_repeated_lines_stay_separate_cases(spark):
    df = raw_frame(spark, [raw_row(), raw_row()])
    assert clean_cases(df).count() == 2


def test_cleaning_needs_no_shuffle(spark):
    plan = clean_cases(raw_frame(spark, [raw_row()]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
