"""Every case-table job runs on extreme but storable values without failing."""

from __future__ import annotations

import decimal
import inspect

import pytest

from casewatch.plans import analytics
from casewatch.schema import CASE_SCHEMA

# Made-up rows with values the table accepts but that are implausible.
ROWS = [
    ("A", "P", "D", "L", "DENGUE GRAVE", 2147483647, 1, "A97.2", "01", "010101", "1", decimal.Decimal("99999999.99"), "A", 99999999.99, "60+", "M", "severe", 1),
    ("A", None, None, None, "X", -2147483648, 0, None, None, None, None, decimal.Decimal("-5.00"), "A", -5.0, "0-4", None, "other", 1),
    ("B", "P", "D", "L", "DENGUE SIN SIGNOS DE ALARMA", 2024, 99, "A97.0", "02", None, "2", None, None, None, None, "F", "mild", 1),
    ("B", "P", "D", "L", "DENGUE SIN SIGNOS DE ALARMA", 2024, 53, "A97.0", "02", "020202", "2", decimal.Decimal("3.00"), "H", None, None, "F", "mild", 1),
    ("C", "P", "D", "L", "DENGUE CON SIGNOS DE ALARMA", 1, 52, "A97.1", "03", "030303", "3", decimal.Decimal("0.00"), "D", 0.0, "0-4", "M", "alert", 1),
]

JOBS = [
    f for name, f in inspect.getmembers(analytics, inspect.isfunction)
    if not name.startswith("_") and f.__module__ == analytics.__name__
]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extreme"))
    spark.createDataFrame(ROWS, CASE_SCHEMA).write.parquet(f"{folder}/case_records.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_job_runs(spark, tables_dir, job):
    if job.__name__ in ("week_gaps", "week_gaps_by_department"):
        pytest.skip("spans billions of weeks between the extreme years by design")
    job(spark, tables_dir).collect()


def test_gap_jobs_stay_distributed_on_a_wide_span(spark, tables_dir):
    plan = analytics.week_gaps(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Range (" in plan


# Made-up feed lines with extreme raw values, in three deliveries.
FEED = [
    (1, {"ano": "2147483648", "semana": "1e10"}),
    (1, {"ano": " 2024.0 ", "semana": "-0", "edad": "1e9", "tipo_edad": "A"}),
    (2, {"ano": "2024", "semana": "5", "localidad": "x" * 300, "edad": "1e400"}),
    (2, {"ano": "9999", "semana": "53", "edad": "-0.5", "tipo_edad": "d"}),
    (3, {"ano": "2024", "semana": "7", "departamento": "﻿lima", "sexo": " f "}),
    (3, {"ano": "1", "semana": "1", "edad": "36500", "tipo_edad": "D"}),
]


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    import datetime as dt

    from casewatch.schema import RAW_COLUMNS
    from tests.helpers import raw_row

    folder = str(tmp_path_factory.mktemp("extreme-feed"))
    rows = [tuple(raw_row(**over).get(c) for c in RAW_COLUMNS) + (b,) for b, over in FEED]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", batch_id long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/case_feed.parquet")
    header = "﻿" + ";".join(RAW_COLUMNS)
    batches = [(1, "a.csv", "01", dt.datetime(2024, 1, 1), 2, header),
               (2, "b.csv", None, dt.datetime(2024, 1, 2), None, header),
               (3, "a.csv", "03", dt.datetime(2024, 1, 3), 2, ";".join(reversed(RAW_COLUMNS)))]
    spark.createDataFrame(
        batches, "batch_id long, file_name string, diresa string, received_at timestamp, declared_rows int, header_line string"
    ).write.parquet(f"{folder}/feed_batches.parquet")
    return folder


def test_feed_jobs_run_on_extreme_values(spark, feed_dir):
    from casewatch.plans import deliveries, loading

    jobs = [loading.ingest_feed, loading.validate_headers, loading.contract_violations, loading.quarantine_rejects,
            loading.load_completeness, loading.batch_reconciliation, loading.age_parse_failures,
            loading.unmapped_diseases, loading.department_spellings, loading.reporting_delay,
            deliveries.redelivery, deliveries.merge_redeliveries, deliveries.incremental_ingest]
    results = {job.__name__: job(spark, feed_dir).collect() for job in jobs}
    breaches = {(r.batch_id, r.column_name, r.rule) for r in results["contract_violations"]}
    assert (1, "age_value", "out_of_range") in breaches and (2, "locality", "too_long") in breaches
    loaded = results["ingest_feed"]
    # U+FEFF is not whitespace to the strip rules, so it stays inside a value.
    assert len(loaded) == 2 and {r.department for r in loaded} == {"﻿LIMA", "ALTOBRÍO"}
    # One line sets its own sex; the other keeps that of the sample line.
    assert {r.sex for r in loaded} == {"F", "M"}
    completeness = results["load_completeness"][0]
    assert (completeness.source_rows, completeness.loaded_rows) == (6, 2)
