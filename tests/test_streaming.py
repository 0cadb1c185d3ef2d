"""The streaming load: the same rows and marts as a batch load, across a stop and restart."""

from __future__ import annotations

import datetime as dt

import pytest

from casewatch.operators import marts, rankings, validation
from casewatch.plans.loading import stage_checked
from casewatch.schema import RAW_COLUMNS
from casewatch.streaming import feed_stream as fs
from tests.helpers import raw_frame, raw_row, same_rows

HEADER = "﻿" + ";".join(RAW_COLUMNS)


def test_stream_matches_the_batch_load_across_a_restart(spark, scratch):
    # Deliveries made up for the test: one late line, one rejected delivery, one repeated line.
    waves = [
        {1: [raw_row(), raw_row(semana="12")], 2: [raw_row(departamento="Lima", ano="2021")]},
        {3: [raw_row(sexo="FEMENINO")], 4: [raw_row(), raw_row(), raw_row(edad="7", tipo_edad="M")]},
    ]
    records = [(b, f"f{b}.csv", dt.datetime(2024, 1, b), None, HEADER) for b in range(1, 5)]
    batches = spark.createDataFrame(
        records, "batch_id long, file_name string, received_at timestamp, declared_rows int, header_line string"
    )
    sink = fs.FeedStreamSink(lambda: batches, f"{scratch}/out", marts=[fs.WEEKLY_STATE, fs.NATIONAL_STATE, fs.DEPARTMENT_STATE])
    everything = None
    for i, wave in enumerate(waves):
        frames = [raw_frame(spark, rows, batch_id=b) for b, rows in wave.items()]
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        df.repartition(len(wave), "batch_id").write.parquet(f"{scratch}/in/wave{i}")
        everything = df if everything is None else everything.unionByName(df)
        fs.run_feed_stream(fs.feed_stream(spark, f"{scratch}/in/*"), sink, f"{scratch}/checkpoint")

    expected = validation.accepted_cases(everything, validation.batch_status(everything, batches))
    assert same_rows(fs.streamed_cases(spark, f"{scratch}/out").collect(), expected.collect())
    weekly = marts.department_weekly(expected)
    assert same_rows(fs.streamed_department_weekly(spark, f"{scratch}/out").collect(), weekly.collect())
    assert same_rows(fs.streamed_national_weekly(spark, f"{scratch}/out").collect(), marts.national_weekly(weekly).collect())
    assert same_rows(fs.streamed_top_departments(spark, f"{scratch}/out").collect(),
                     rankings.top_departments(expected).collect())


def test_lines_wait_for_their_delivery_record(spark, scratch):
    schema = "batch_id long, file_name string, received_at timestamp, declared_rows int, header_line string"
    records = [(b, f"f{b}.csv", dt.datetime(2024, 1, b), None, HEADER) for b in range(1, 4)]
    sink = fs.FeedStreamSink(lambda: spark.read.schema(schema).parquet(f"{scratch}/records"), f"{scratch}/out", marts=[fs.WEEKLY_STATE])

    def loaded(new_lines: int | None, new_record: int | None) -> tuple[int, int]:
        if new_record:
            spark.createDataFrame([records[new_record - 1]], schema).write.mode("append").parquet(f"{scratch}/records")
        if new_lines:
            raw_frame(spark, [raw_row()] * new_lines, batch_id=new_lines).write.mode("append").parquet(f"{scratch}/in")
        fs.run_feed_stream(fs.feed_stream(spark, f"{scratch}/in"), sink, f"{scratch}/checkpoint")
        weekly = fs.streamed_department_weekly(spark, f"{scratch}/out").collect()
        return fs.streamed_cases(spark, f"{scratch}/out").count(), sum(r.total_cases for r in weekly)

    assert loaded(1, 1) == (1, 1)
    assert loaded(3, None) == (1, 1)  # no record yet
    assert loaded(2, 2) == (3, 3)
    assert loaded(None, 3) == (6, 6)  # the record comes last, without a new file
    assert loaded(None, None) == (6, 6)
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 0
    fresh = fs.FeedStreamSink(sink.deliveries, f"{scratch}/lost", marts=[fs.WEEKLY_STATE])
    with pytest.raises(RuntimeError, match="no earlier step"):
        fresh(raw_frame(spark, [raw_row()], batch_id=1), 3)


def test_replaying_a_micro_batch_rewrites_the_same_output(spark, scratch):
    records = [(1, "f1.csv", dt.datetime(2024, 1, 1), None, HEADER)]
    batches = spark.createDataFrame(
        records, "batch_id long, file_name string, received_at timestamp, declared_rows int, header_line string"
    )
    micro = raw_frame(spark, [raw_row(), raw_row(semana="11")], batch_id=1)
    sink = fs.FeedStreamSink(lambda: batches, f"{scratch}/out", marts=[fs.WEEKLY_STATE])
    sink(micro, 0)
    sink(micro, 0)
    assert fs.streamed_cases(spark, f"{scratch}/out").count() == 2
    assert sum(r.total_cases for r in fs.streamed_department_weekly(spark, f"{scratch}/out").collect()) == 2


def test_many_small_files_are_one_micro_batch(spark, scratch):
    records = [(b, f"f{b}.csv", dt.datetime(2024, 1, b), None, HEADER) for b in range(1, 5)]
    batches = spark.createDataFrame(
        records, "batch_id long, file_name string, received_at timestamp, declared_rows int, header_line string"
    )
    for b in range(1, 5):
        raw_frame(spark, [raw_row()], batch_id=b).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    sink = fs.FeedStreamSink(lambda: batches, f"{scratch}/out")
    fs.run_feed_stream(fs.feed_stream(spark, f"{scratch}/in", bytes_per_trigger=1 << 20), sink, f"{scratch}/checkpoint")
    assert fs.streamed_cases(spark, f"{scratch}/out").count() == 4
    assert spark.read.parquet(f"{scratch}/out/epochs").count() == 1


def test_a_stream_without_case_table_stages_only_what_its_marts_read(spark, scratch, monkeypatch):
    records = [(1, "f1.csv", dt.datetime(2024, 1, 1), None, HEADER)]
    batches = spark.createDataFrame(
        records, "batch_id long, file_name string, received_at timestamp, declared_rows int, header_line string"
    )
    staged = []
    monkeypatch.setattr(fs, "stage_checked", lambda *args: staged.append(stage_checked(*args)) or staged[-1])
    marts_kept = [fs.WEEKLY_STATE, fs.NATIONAL_STATE, fs.DEPARTMENT_STATE]
    fs.FeedStreamSink(lambda: batches, f"{scratch}/out", write_cases=False, marts=marts_kept)(
        raw_frame(spark, [raw_row(), raw_row(semana="11")], batch_id=1), 0
    )
    assert set(staged[0].columns) == {
        "batch_id", "is_complete", "violates", "department", "year", "epidemiological_week", "case_count",
        "severity_level", "age_years", "sex",
    }
    assert sum(r.total_cases for r in fs.streamed_national_weekly(spark, f"{scratch}/out").collect()) == 2
