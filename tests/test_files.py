"""Reading delivered delimited files: header binding per file, quoting, missing-value tokens, failures."""

from __future__ import annotations

import os
import re

import pytest

from casewatch.plans.loading import load_feed_files
from casewatch.schema import RAW_COLUMNS
from tests.helpers import raw_row

BOM = "﻿"


def _write(folder: str, name: str, header: list[str], rows: list[list[str]]) -> str:
    """Write one delivered file (values are made up for the tests)."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(BOM + ";".join(header) + "\n")
        for r in rows:
            f.write(";".join(r) + "\n")
    return path


def _line(row: dict, header: list[str]) -> list[str]:
    return [row.get(h.strip().lower(), "") or "" for h in header]


def test_file_load_rejects_a_file_missing_columns(spark, scratch):
    full = list(RAW_COLUMNS)
    partial = [c for c in RAW_COLUMNS if c != "sexo"]
    _write(f"{scratch}/in/batch_id=1", "a.csv", full, [_line(raw_row(), full), _line(raw_row(), full)])
    _write(f"{scratch}/in/batch_id=2", "b.csv", partial, [_line(raw_row(), partial)])
    report = load_feed_files(spark, f"{scratch}/in/*/*", "file_load_probe", f"{scratch}/warehouse")
    assert report.rows_loaded == 2
    status = {r.batch_id: r.reason for r in report.status.collect()}
    assert status == {1: None, 2: "invalid_header"}
