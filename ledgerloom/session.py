"""Spark session setup, checkpointing and partitioning helpers."""

import math
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

MAX_ROWS_PER_TASK = 4_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Performance settings that do not affect results and can be set at runtime.
TUNING_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, so wide stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sheet data is highly compressed, so even a few megabytes are worth splitting across many cores.
    "spark.sql.files.openCostInBytes": "524288",
    # Above this many groups per task, Spark falls back to sort-based aggregation to build sketches.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Jobs also work with any other session."""
    builder = SparkSession.builder.appName("ledgerloom").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply each ``TUNING_DEFAULTS`` setting that is not already set and return the same session."""
    for name, value in TUNING_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting open; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss. Row order is preserved."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it with the named aggregates, computed over all rows in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *aggregates)), observation.get


def task_count(spark: SparkSession, row_count: int, min_rows_per_task: int) -> int:
    """Return the session's shuffle partition count, adjusted to avoid undersized or oversized tasks."""
    target_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count / min_rows_per_task,
    )
    return math.ceil(max(1, target_tasks, row_count / MAX_ROWS_PER_TASK))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive work, as its few partitions may be empty.

    An input that already has enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < 2 * parallelism
        else df
    )
