"""Loads: table replacement, delivery rejection, quarantine, incremental runs and delivery upserts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casewatch.operators import validation
from casewatch.plans import corrections, loading
from casewatch.plans.deliveries import DeliveryTable, IncrementalLoader, redelivery_report
from casewatch.plans.loading import load_feed, read_feed
from casewatch.schema import RAW_COLUMNS
from casewatch.sources.tables import replace_table
from tests.helpers import raw_frame, raw_row, same_rows

HEADER = "﻿" + ";".join(RAW_COLUMNS)


def _batches(spark, rows):
    """Delivery records (batch_id, file_name, received_at, declared_rows, header_line); made up for the tests."""
    data = [(b, f, dt.datetime(2024, 1, d), n, h) for b, f, d, n, h in rows]
    return spark.createDataFrame(
        data, "batch_id long, file_name string, received_at timestamp, declared_rows int, header_line string"
    )


def _feed(spark, per_batch: dict[int, list[dict]]):
    frames = [raw_frame(spark, rows, batch_id=b) for b, rows in per_batch.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_replace_keeps_the_old_table_when_the_write_fails(spark, scratch):
    table = "replace_probe"
    replace_table(spark.range(3).toDF("x"), table, scratch)
    failing = spark.range(5).toDF("x").withColumn("x", F.when(F.col("x") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("x")))
    with pytest.raises(Exception):
        replace_table(failing, table, scratch)
    assert sorted(r.x for r in spark.table(table).collect()) == [0, 1, 2]
    replace_table(spark.range(4).toDF("x"), table, scratch)
    assert spark.table(table).count() == 4


def test_rerunning_a_load_does_not_double_counts(spark, sf0001, scratch):
    feed, batches = read_feed(spark, sf0001)
    first = load_feed(feed, batches, "rerun_probe", scratch)
    second = load_feed(feed, batches, "rerun_probe", scratch)
    assert first.rows_loaded == second.rows_loaded == spark.table("rerun_probe").count()


def test_bad_header_and_contract_breach_reject_whole_deliveries(spark):
    no_sex = "﻿" + ";".join(c for c in RAW_COLUMNS if c != "sexo")
    batches = _batches(spark, [(1, "ok.csv", 1, 2, HEADER), (2, "nosex.csv", 2, 1, no_sex), (3, "wide.csv", 3, 2, HEADER)])
    feed = _feed(spark, {
        1: [raw_row(), raw_row(ano="s/d")],
        2: [raw_row(sexo=None)],
        3: [raw_row(), raw_row(sexo="FEMENINO")],
    })
    status = {r.batch_id: r for r in validation.batch_status(feed, batches).collect()}
    assert status[1].reason is None and status[1].loaded_rows == 1
    assert status[2].reason == "invalid_header" and status[2].missing_columns == ["sex"]
    assert status[3].reason == "contract_violation" and status[3].loaded_rows == 0
    breaches = validation.contract_violations(feed, batches).collect()
    assert [(r.batch_id, r.column_name, r.rule, r.violations) for r in breaches] == [(3, "sex", "too_long", 1)]
    st = validation.batch_status(feed, batches)
    loaded = validation.accepted_cases(feed, st).count()
    rejected = {(r.batch_id, r.reason) for r in validation.quarantine(feed, st).collect()}
    assert loaded == 1
    assert rejected == {(1, "year"), (2, "invalid_header"), (3, "contract_violation")}
    assert loaded + validation.quarantine(feed, st).count() == feed.count()


def test_lines_of_an_unknown_delivery_are_not_loaded(spark):
    batches = _batches(spark, [(1, "ok.csv", 1, 1, HEADER)])
    feed = _feed(spark, {1: [raw_row()], 9: [raw_row()]})
    st = validation.batch_status(feed, batches)
    assert validation.accepted_cases(feed, st).count() == 1
    assert [r.reason for r in validation.quarantine(feed, st).collect()] == ["invalid_header"]


def test_incremental_runs_load_every_batch_once_even_after_a_stop(spark, sf0001, scratch):
    feed, batches = read_feed(spark, sf0001)
    expected = validation.accepted_cases(feed, validation.batch_status(feed, batches)).collect()
    loader = IncrementalLoader(spark, scratch)
    times = sorted(r.received_at for r in batches.select("received_at").collect())
    middle = times[len(times) // 2]
    first = loader.run(feed, batches, as_of=middle)
    assert first.batches > 0
    staged = loader.stage(feed, batches)          # a run stopped after writing its rows, before committing
    assert staged is not None
    assert loader.table().count() == first.rows   # nothing of the stopped run is visible
    second = loader.run(feed, batches)            # the next run picks the same batches up again
    assert second.batches == batches.count() - first.batches
    assert loader.run(feed, batches).batches == 0
    assert same_rows(loader.table().collect(), expected)


def test_merging_deliveries_one_at_a_time_or_all_at_once_gives_the_same_table(spark, sf0001, scratch):
    feed, batches = read_feed(spark, sf0001)
    together = DeliveryTable(spark, scratch, "merge_all")
    together.merge(feed, batches)
    stepwise = DeliveryTable(spark, scratch, "merge_steps")
    times = sorted(r.received_at for r in batches.select("received_at").distinct().collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3], times[-1]]
    low = None
    for cut in cuts:
        step = batches.where(F.col("received_at") <= F.lit(cut))
        if low is not None:
            step = step.where(F.col("received_at") > F.lit(low))
        stepwise.merge(feed, step)
        low = cut
    assert same_rows(stepwise.rows().collect(), together.rows().collect())
    before = together.rows().collect()
    assert together.merge(feed, batches) == 0     # the same deliveries again rewrite no bucket
    assert same_rows(together.rows().collect(), before)


def test_a_rejected_resend_removes_the_file(spark, scratch):
    batches = _batches(spark, [(1, "f.csv", 1, 1, HEADER), (2, "f.csv", 2, 1, HEADER), (3, "g.csv", 3, 1, HEADER)])
    feed = _feed(spark, {1: [raw_row()], 2: [raw_row(sexo="FEMENINO")], 3: [raw_row(departamento="Lima")]})
    table = DeliveryTable(spark, scratch, "merge_resend")
    table.merge(feed, batches.where("batch_id in (1, 3)"))
    assert sorted(r.file_name for r in table.rows().collect()) == ["f.csv", "g.csv"]
    table.merge(feed, batches.where("batch_id = 2"))
    assert [r.file_name for r in table.rows().collect()] == ["g.csv"]


def test_redelivery_report_compares_line_multisets(spark):
    batches = _batches(spark, [(1, "f.csv", 1, 1, HEADER), (2, "f.csv", 5, 1, HEADER), (3, "g.csv", 3, 1, HEADER),
                               (4, "g.csv", 4, 1, HEADER), (5, "h.csv", 2, 1, HEADER)])
    feed = _feed(spark, {1: [raw_row(), raw_row()], 2: [raw_row(), raw_row()], 3: [raw_row()], 4: [raw_row(), raw_row()],
                         5: [raw_row()]})
    got = {r.file_name: (r.deliveries, r.same_lines) for r in redelivery_report(feed, batches).collect()}
    assert got == {"f.csv": (2, True), "g.csv": (2, False)}


def test_append_reports_the_rows_written(spark, scratch):
    from casewatch.sources.tables import append_table

    assert append_table(spark.range(3).toDF("x"), f"{scratch}/t") == 3
    assert append_table(spark.range(2).toDF("x"), f"{scratch}/t") == 2
    assert spark.read.parquet(f"{scratch}/t").count() == 5


def test_cleaning_runs_in_methods_that_the_jvm_compiles(spark, monkeypatch):
    limits = []
    checked_rows = validation.checked_rows

    def noted(feed):
        limits.append(int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")))
        return checked_rows(feed)

    monkeypatch.setattr(validation, "checked_rows", noted)
    before = int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
    assert loading.stage_checked(raw_frame(spark, [raw_row()], batch_id=1)).count() == 1
    assert limits == [8000]
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) == before


def test_recovered_rows_are_added_without_rewriting_the_table(spark, scratch):
    _batches(spark, [(1, "ok.csv", 1, 2, HEADER), (2, "spelled.csv", 2, 2, HEADER)]).write.parquet(f"{scratch}/feed_batches.parquet")
    feed = _feed(spark, {1: [raw_row(), raw_row()], 2: [raw_row(sexo="Femenino"), raw_row(ano="s/d")]})
    feed.write.parquet(f"{scratch}/case_feed.parquet")
    found = corrections.replay_quarantine(spark, scratch)
    assert sorted(r.sex for r in found.collect()) == ["F", "M", "M"]
    assert spark.table(loading.CASE_TABLE).count() == 3
    assert [r.reason for r in spark.table("quarantine").collect()] == ["year"]
    versions = Path(found.inputFiles()[0].removeprefix("file:")).parent.parent
    assert len(list(versions.iterdir())) == 1
