"""Session helpers: scratch locations on shared storage and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may have to be broadcast after its size is checked.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster configures (spark.checkpoint.dir).

    When none is set and the session runs in local mode, a fresh local folder is
    used; on a cluster a missing setting is an error, because a machine-local
    folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casewatch-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not created yet)."""
    return f"{checkpoint_root(spark)}/casewatch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint on the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint only when the side is proven small; otherwise a shuffle join is planned.

    Counting runs a job, so pass a materialised (checkpointed) DataFrame.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


# The JVM never compiles a method of more bytecode than this unless it was started with -XX:-DontCompileHugeMethods.
COMPILED_METHOD_BYTES = 8000


@contextmanager
def _setting(spark: SparkSession, name: str, value: int):
    """Within this context a session setting has another value."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def compiled_methods(spark: SparkSession):
    """Within this context Spark generates no method that the JVM would interpret instead of compiling.

    A stage whose fused method would be too long runs operator by operator, in
    methods short enough to be compiled. The session's own setting is restored.
    """
    return _setting(spark, "spark.sql.codegen.hugeMethodLimit", COMPILED_METHOD_BYTES)


def listing_in_few_tasks(spark: SparkSession):
    """Within this context Spark lists many paths in a few tasks for each core instead of one for each path."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks)


def build_session(app_name: str = "casewatch", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """SparkSession with adaptive execution on, the UI off and UTC session time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        # Cleaning fuses many string expressions into one generated method; the JVM
        # only JIT-compiles methods under 8 KB of bytecode unless told otherwise,
        # and interpreting the fused method is several times slower. This only
        # takes effect when the JVMs start with these options.
        "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
        "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
