"""Continuous ingestion of delivered feed files with Structured Streaming.

Delivered files land in a folder; a file stream picks them up in arrival
order and every micro-batch goes through the same load as a batch run (header
check, cleaning, table contract, rejection of whole deliveries). A delivery
must arrive within one file, so that a micro-batch always holds whole
deliveries.

Exactly-once results come from the micro-batch id: every output of a micro-batch
is written to a folder keyed by its id with overwrite, so one replayed after a
stop rewrites the same folder with the same input. Marts are kept as one state
table per step: the state before merged with the step's partial aggregates. Lateness never discards a line:
the state is keyed by the week a line belongs to, not by its arrival.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch.operators import validation
from casewatch.operators.rankings import top_k
from casewatch.plans.loading import stage_checked
from casewatch.schema import CASE_SCHEMA, RAW_COLUMNS
from casewatch.session import broadcast_if_small, materialize
from casewatch.sources.tables import conform_cases, read_if_there

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS] + [T.StructField("batch_id", T.LongType())]
)


def feed_stream(spark: SparkSession, path: str, files_per_trigger: int = 1, fmt: str = "parquet",
                bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of raw feed lines (14 raw columns and batch_id) from files under `path`.

    Every micro-batch has a fixed cost, whatever it loads. With `bytes_per_trigger`
    it takes files up to that size instead of a number of files, so a backlog of
    many small files needs few micro-batches.
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if bytes_per_trigger is None else ("maxBytesPerTrigger", bytes_per_trigger)
    return spark.readStream.schema(FEED_SCHEMA).option(*limit).format(fmt).load(path)


@dataclass
class MartState:
    """An additive mart kept as one state folder per micro-batch.

    `measures()` gives the partial aggregates of one micro-batch by name;
    merging two states sums them. `reads` names the case columns they are made
    from, besides the keys; without it all columns are kept for them.
    """

    name: str
    keys: tuple[str, ...]
    measures: Callable[[], dict]
    publish: Callable[[DataFrame], DataFrame] | None = None
    reads: tuple[str, ...] | None = None

    def partial(self, cases: DataFrame) -> DataFrame:
        return cases.groupBy(*self.keys).agg(*[expr.alias(name) for name, expr in self.measures().items()])

    def merge(self, previous: DataFrame | None, partial: DataFrame) -> DataFrame:
        combined = partial if previous is None else previous.unionByName(partial)
        return combined.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures()])


def _count_where(predicate) -> F.Column:
    return F.sum(F.when(predicate, F.col("case_count")).otherwise(F.lit(0))).cast("long")


WEEKLY_STATE = MartState(
    "department_weekly",
    ("department", "year", "epidemiological_week"),
    lambda: {
        "total_cases": F.sum("case_count").cast("long"),
        "mild_cases": _count_where(F.col("severity_level") == "mild"),
        "alert_cases": _count_where(F.col("severity_level") == "alert"),
        "severe_cases": _count_where(F.col("severity_level") == "severe"),
        "age_sum": F.sum("age_years"),
        "age_n": F.count("age_years"),
        "male_cases": _count_where(F.col("sex") == "M"),
        "female_cases": _count_where(F.col("sex") == "F"),
    },
    reads=("case_count", "severity_level", "age_years", "sex"),
)

NATIONAL_STATE = MartState(
    "national_weekly",
    ("year", "epidemiological_week"),
    lambda: {
        "total_cases": F.sum("case_count").cast("long"),
        "mild_cases": _count_where(F.col("severity_level") == "mild"),
        "alert_cases": _count_where(F.col("severity_level") == "alert"),
        "severe_cases": _count_where(F.col("severity_level") == "severe"),
    },
    reads=("case_count", "severity_level"),
)

DEPARTMENT_STATE = MartState(
    "department_totals",
    ("department",),
    lambda: {"total_cases": F.sum("case_count").cast("long")},
    publish=lambda state: top_k(state.select("department", "total_cases"), 10),
    reads=("case_count",),
)


@dataclass
class FeedStreamSink:
    """foreachBatch sink: loads each micro-batch and updates the chosen marts.

    `deliveries` reads the delivery records; it is called in every micro-batch,
    so records may arrive while the stream runs. Lines whose delivery has no
    record yet wait and are loaded with the first micro-batch after it arrives.

    Output folders under `root`, one `epoch=<n>` folder per step: cases/,
    quarantine/, waiting/ and one folder per mart with its state; epochs/ names
    the steps that are complete. A micro-batch is an even step; the odd one after
    it loads waiting lines when no new file comes.
    """

    deliveries: Callable[[], DataFrame]
    root: str
    write_cases: bool = True
    marts: list = field(default_factory=list)

    def __call__(self, micro: DataFrame, batch_id: int) -> None:
        previous = self._last_step(micro.sparkSession, before=2 * batch_id)
        if previous is None and batch_id > 0:
            raise RuntimeError(f"the stream goes on at micro-batch {batch_id}, but {self.root} holds no earlier step")
        lines = micro.select(*FEED_SCHEMA.names)
        if previous is not None:
            lines = lines.unionByName(self._read(micro.sparkSession, "waiting", previous))
        self._load(lines, 2 * batch_id, previous)

    def load_waiting(self, spark: SparkSession) -> None:
        """Load waiting lines whose delivery has been recorded since the last micro-batch."""
        last = self._last_step(spark)
        if last is None:
            return
        previous = last - last % 2
        lines = self._read(spark, "waiting", previous)
        if not lines.join(self.deliveries(), "batch_id", "left_semi").isEmpty():
            self._load(lines, previous + 1, previous)

    def _load(self, lines: DataFrame, step: int, previous: int | None) -> None:
        spark, records = lines.sparkSession, materialize(self.deliveries())
        known = broadcast_if_small(records.select("batch_id"))
        self._write(lines.join(known, "batch_id", "left_anti").select(*FEED_SCHEMA.names), "waiting", step)
        lines = lines.join(known, "batch_id", "left_semi")
        checked = stage_checked(lines, self._columns())  # each micro-batch is cleaned once
        status = validation.batch_status(lines, records, checked=checked)
        cases = validation.accepted_cases(lines, status, checked=checked)
        if self.write_cases:
            self._write(cases, "cases", step)
            self._write(validation.quarantine(lines, status), "quarantine", step)
        for mart in self.marts:
            state = None if previous is None else self._read(spark, mart.name, previous)
            self._write(mart.merge(state, mart.partial(cases)), mart.name, step)
            if mart.publish is not None:
                # The refreshed view of this step (e.g. the current top ten).
                self._write(mart.publish(self._read(spark, mart.name, step)), f"{mart.name}_published", step)
        self._write(spark.range(1), "epochs", step)

    def _columns(self) -> set[str] | None:
        """The case columns that the outputs need; None means all."""
        if self.write_cases or any(mart.reads is None for mart in self.marts):
            return None
        return {c for mart in self.marts for c in (*mart.keys, *mart.reads)}

    def _last_step(self, spark: SparkSession, before: int | None = None) -> int | None:
        steps = read_if_there(spark, f"{self.root}/epochs")
        if steps is None:
            return None
        return steps.where(F.lit(True) if before is None else F.col("epoch") < before).agg(F.max("epoch")).first()[0]

    def _read(self, spark: SparkSession, name: str, step: int) -> DataFrame:
        return spark.read.parquet(f"{self.root}/{name}/epoch={step}")

    def _write(self, rows: DataFrame, name: str, step: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/epoch={step}")


def run_feed_stream(stream: DataFrame, sink: FeedStreamSink, checkpoint: str) -> None:
    """Process every file available now, resuming from `checkpoint`, then stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    sink.load_waiting(stream.sparkSession)


def streamed_cases(spark: SparkSession, root: str) -> DataFrame:
    """The case table the stream has written so far."""
    rows = read_if_there(spark, f"{root}/cases")
    return spark.createDataFrame([], CASE_SCHEMA) if rows is None else conform_cases(rows)


def _latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """What the last step wrote under `name`."""
    steps = read_if_there(spark, f"{root}/{name}")
    return None if steps is None else steps.where(F.col("epoch") == steps.agg(F.max("epoch")).scalar()).drop("epoch")


def current_state(spark: SparkSession, root: str, mart: MartState) -> DataFrame | None:
    """The latest state of `mart`."""
    return _latest(spark, root, mart.name)


def streamed_department_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The weekly department mart as maintained by the stream."""
    state = current_state(spark, root, WEEKLY_STATE)
    if state is None:
        state = spark.createDataFrame([], "department string, year int, epidemiological_week int, total_cases long, "
                                      "mild_cases long, alert_cases long, severe_cases long, age_sum double, "
                                      "age_n long, male_cases long, female_cases long")
    return state.select(
        "department", "year", "epidemiological_week", "total_cases", "mild_cases", "alert_cases", "severe_cases",
        F.when(F.col("age_n") > 0, F.col("age_sum") / F.col("age_n")).alias("avg_age_years"),
        "male_cases", "female_cases",
    )


def streamed_national_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The national weekly mart as maintained by the stream."""
    state = current_state(spark, root, NATIONAL_STATE)
    if state is None:
        state = spark.createDataFrame([], "year int, epidemiological_week int, total_cases long, mild_cases long, "
                                      "alert_cases long, severe_cases long")
    return state.select("year", "epidemiological_week", "total_cases", "mild_cases", "alert_cases", "severe_cases")


def streamed_top_departments(spark: SparkSession, root: str) -> DataFrame:
    """The ranking the stream published after its latest micro-batch (top ten, ties by name)."""
    published = _latest(spark, root, f"{DEPARTMENT_STATE.name}_published")
    if published is None:
        return spark.createDataFrame([], "department string, total_cases long")
    return published.select("department", "total_cases")
