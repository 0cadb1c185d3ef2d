"""Delivery checks: header validation, the case-table contract and per-delivery status.

A delivered file (a batch) loads as a whole or not at all: a header missing a
required column, or any kept row breaking the table contract, rejects every
line of the batch. The per-batch status is computed in one aggregation over the
feed (partial aggregation first, so a batch or department holding a large share
of the lines does not concentrate work), and is small: one row per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.functions import WHITESPACE, clean_text, parse_whole_number
from casewatch.operators.cleaning import (
    bind_headers,
    clean_name,
    clean_rows,
    complete,
    first_missing_key,
    missing_columns,
)
from casewatch.schema import (
    AGE_VALUE_LIMIT,
    CASE_COLUMNS,
    COMPLETE_KEYS,
    NOT_NULL_COLUMNS,
    RAW_COLUMNS,
    RAW_TO_CLEAN,
    REQUIRED_CLEAN_COLUMNS,
    TEXT_WIDTHS,
)
from casewatch.session import broadcast_if_small, materialize

REASON_HEADER = "invalid_header"
REASON_CONTRACT = "contract_violation"


def _header_names(header_line: Column, sep: str = ";") -> Column:
    """Header fields normalised (U+FEFF removed, stripped, lower-cased) and translated."""
    rename = F.create_map(*[F.lit(x) for kv in RAW_TO_CLEAN.items() for x in kv])
    names = F.transform(
        F.split(header_line, sep, -1),
        lambda n: F.lower(F.btrim(F.replace(n, F.lit("﻿"), F.lit("")), F.lit(WHITESPACE))),
    )
    return F.transform(names, lambda n: F.coalesce(F.try_element_at(rename, n), n))


def header_report(batches: DataFrame, sep: str = ";") -> DataFrame:
    """One row per delivery: missing required columns, extra columns and whether the header binds."""
    required = F.array(*[F.lit(c) for c in REQUIRED_CLEAN_COLUMNS])
    names = F.coalesce(_header_names(F.col("header_line"), sep), F.array().cast("array<string>"))
    return batches.select(
        "batch_id",
        "file_name",
        F.array_sort(F.array_except(required, names)).alias("missing_columns"),
        F.array_sort(F.array_except(names, required)).alias("extra_columns"),
    ).withColumn("header_ok", F.size("missing_columns") == 0)


def _breach_checks() -> list[tuple[str, str, Column]]:
    """(column_name, rule, condition) for every rule of the case table's contract."""
    checks = [(c, "null", F.col(c).isNull()) for c in NOT_NULL_COLUMNS]
    # Characters are counted only where the bytes, whose number is known, exceed the width.
    checks += [(c, "too_long", (F.octet_length(c) > width) & (F.length(c) > width)) for c, width in TEXT_WIDTHS.items()]
    checks.append(("age_value", "out_of_range", F.abs(F.col("age_number")) >= AGE_VALUE_LIMIT))
    return checks


def breaks_contract() -> Column:
    """True when a cleaned row breaks any rule of the table contract."""
    out = F.lit(False)
    for _, _, condition in _breach_checks():
        out = out | F.coalesce(condition, F.lit(False))
    return out


def checked_rows(feed: DataFrame) -> DataFrame:
    """Every feed line cleaned, with batch_id, raw_age, age_number, is_complete and violates.

    `raw_age` is the age text as delivered; `violates` is true for a complete
    row that breaks the table contract.
    """
    bound = bind_headers(feed, keep=["batch_id"]).withColumn("raw_age", F.col("age_value"))
    return with_checks(clean_rows(bound, keep=["batch_id", "raw_age"], with_age_number=True))


def with_checks(rows: DataFrame) -> DataFrame:
    """Cleaned rows with `is_complete` and `violates` worked out, or worked out again after a change."""
    is_complete = F.lit(True)
    for key in COMPLETE_KEYS:
        is_complete = is_complete & F.col(key).isNotNull()
    return rows.withColumns({"is_complete": is_complete, "violates": is_complete & breaks_contract()})


def batch_status(feed: DataFrame, batches: DataFrame, checkpoint: bool = True,
                 checked: DataFrame | None = None) -> DataFrame:
    """Per-batch outcome of a load.

    Columns: batch_id, file_name, declared_rows, in_batches (the batch has a
    delivery record), header_ok, missing_columns, read_rows, kept_rows (complete
    after cleaning), violating_rows, reason (null, 'invalid_header' or
    'contract_violation') and loaded_rows. Lines whose batch has no delivery
    record have no header to bind and count as 'invalid_header'. Pass `checked`
    (the output of checked_rows, e.g. read back from staging) to avoid cleaning
    the feed again.
    """
    checked = checked_rows(feed) if checked is None else checked
    per_batch = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("read_rows"),
        F.count_if("is_complete").alias("kept_rows"),
        F.count_if("violates").alias("violating_rows"),
    )
    headers = header_report(batches).join(batches.select("batch_id", "declared_rows"), "batch_id")
    status = (
        headers.withColumn("in_batches", F.lit(True))
        .join(per_batch, "batch_id", "full")
        .select(
            "batch_id",
            "file_name",
            "declared_rows",
            F.coalesce("in_batches", F.lit(False)).alias("in_batches"),
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
            "missing_columns",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("read_rows", "kept_rows", "violating_rows")],
        )
        .withColumn(
            "reason",
            F.when(~F.col("header_ok"), F.lit(REASON_HEADER)).when(F.col("violating_rows") > 0, F.lit(REASON_CONTRACT)),
        )
        .withColumn("loaded_rows", F.when(F.col("reason").isNull(), F.col("kept_rows")).otherwise(F.lit(0)).cast("long"))
    )
    return materialize(status) if checkpoint else status


def rejected_batches(status: DataFrame) -> DataFrame:
    """batch_id and reason of every rejected batch, broadcast only when proven small."""
    return broadcast_if_small(status.where(F.col("reason").isNotNull()).select("batch_id", "reason"))


def accepted_cases(feed: DataFrame, status: DataFrame, keep: tuple[str, ...] = (),
                   checked: DataFrame | None = None, keep_batch_id: bool = False) -> DataFrame:
    """Clean case rows of the batches that pass both checks (the rows a load writes).

    With `checked` (checked_rows output, e.g. read back from staging) the feed
    is not cleaned again; case columns that it lacks are left out. `keep` names
    raw columns to pass through.
    """
    if checked is None:
        cases = complete(clean_rows(bind_headers(feed, keep=("batch_id", *keep)), keep=("batch_id", *keep)))
    else:
        cases = checked.where("is_complete").select(*[c for c in CASE_COLUMNS if c in checked.columns], "batch_id", *keep)
    accepted = cases.join(rejected_batches(status), "batch_id", "left_anti")
    return accepted if keep_batch_id else accepted.drop("batch_id")


def contract_violations(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Per (batch_id, column_name, rule): rows of header-valid batches breaking the contract.

    Every rule is counted per batch in one aggregation (no row filter ahead of
    it, so nothing is pushed into the cleaning projection); the per-batch row
    of counts is then unpivoted and rules without violations are dropped.
    """
    checks = _breach_checks()
    labels = [f"{c}|{rule}" for c, rule, _ in checks]
    rows = checked_rows(feed)
    counts = rows.groupBy("batch_id").agg(
        *[F.count_if(F.col("is_complete") & F.coalesce(cond, F.lit(False))).alias(label)
          for label, (_, _, cond) in zip(labels, checks)]
    )
    valid = header_report(batches).where("header_ok").select("batch_id")
    return (
        counts.unpivot(["batch_id"], labels, "check", "violations")
        .where(F.col("violations") > 0)
        .join(valid, "batch_id", "left_semi")
        .select(
            "batch_id",
            F.split_part(F.col("check"), F.lit("|"), F.lit(1)).alias("column_name"),
            F.split_part(F.col("check"), F.lit("|"), F.lit(2)).alias("rule"),
            "violations",
        )
    )


def quarantine(feed: DataFrame, status: DataFrame) -> DataFrame:
    """Every feed line a load rejects, raw values unchanged, with the reason.

    The reason is the batch's (header first, then contract); otherwise the first
    of department, disease, year, week that is null after cleaning.
    """
    missing = missing_columns(feed.columns)
    if missing:
        raise ValueError(f"Missing columns in source data: {missing}")
    source = {}
    for name in feed.columns:
        source.setdefault(clean_name(name), name)
    raw = {c: F.col(f"`{source[RAW_TO_CLEAN.get(c, c)]}`") for c in RAW_COLUMNS}
    keys = [
        clean_text(raw[r], upper=True).alias(c) if c in ("department", "disease")
        else parse_whole_number(raw[r]).alias(c)
        for r, c in RAW_TO_CLEAN.items()
        if c in COMPLETE_KEYS
    ]
    rows = feed.select(*[raw[c].alias(c) for c in RAW_COLUMNS], "batch_id", *keys)
    rejected = rejected_batches(status).withColumnRenamed("reason", "batch_reason")
    return (
        rows.join(rejected, "batch_id", "left")
        .withColumn("reason", F.coalesce(F.col("batch_reason"), first_missing_key()))
        .where(F.col("reason").isNotNull())
        .select(*RAW_COLUMNS, "batch_id", "reason")
    )
