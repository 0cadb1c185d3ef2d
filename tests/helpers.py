"""Small helpers for building test rows and comparing results."""

from __future__ import annotations

import math

from casewatch.schema import RAW_COLUMNS


def raw_row(**overrides) -> dict:
    """A feed line shaped like a typical delivery; fields can be overridden by raw name.

    The values are made up for the tests.
    """
    row = {
        "departamento": "Altobrío",
        "provincia": "Río Manso",
        "distrito": "Las Lomas",
        "localidad": "Barrio Nuevo",
        "enfermedad": "dengue sin signos de alarma",
        "ano": "2019",
        "semana": "7",
        "diagnostic": "A97.0",
        "diresa": "07",
        "ubigeo": "071203",
        "localcod": " ",
        "edad": "438",
        "tipo_edad": "D",
        "sexo": " m",
    }
    row.update(overrides)
    return row


def raw_frame(spark, rows: list[dict], columns=RAW_COLUMNS, batch_id: int | None = None):
    """A DataFrame of raw feed lines (all strings), optionally with a batch_id column."""
    cols = list(columns)
    data = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ", ".join(f"`{c}` string" for c in cols)
    df = spark.createDataFrame(data, schema)
    if batch_id is not None:
        from pyspark.sql import functions as F

        df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    return df


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "as_tuple") and not isinstance(value, (tuple, list)):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "isoformat"):
        return (value.replace(tzinfo=None) if hasattr(value, "tzinfo") else value).isoformat()
    return value


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr([round(v, 3) if isinstance(v, float) else v for v in r]))


def same_rows(got, expected, rel: float = 1e-9) -> bool:
    a, b = sorted_rows(got), sorted_rows(expected)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=rel):
                    return False
            elif u != v:
                return False
    return True
