"""Spark session setup, shared scratch storage, checkpointing and partition sizing."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from itertools import islice
from urllib.parse import urlparse

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Below the minimum, scheduling overhead exceeds a task's run time. Above the maximum, its join and
# aggregation hash tables exceed the memory of a typical executor slot.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 5_000_000

# A task of this size can count, weight and sort its links in a few hundred MB. Tasks only get
# larger when there are so many that shuffle blocks would shrink to a few hundred rows.
USUAL_ROWS_PER_TASK = 1_000_000
MAX_USUAL_TASKS = 2_000

# Beyond this many tasks, tracking shuffle blocks costs more than running larger tasks.
MAX_TASKS = 200_000

# Without this, shuffle files remain until their plan is garbage collected, so loops fill the disk.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints from finished iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for every column slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "linkloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for iterative jobs. Any other classic session also works."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def sql_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Where that is unset, a single-machine session gets a temporary folder. A cluster does not,
    because its executors could not read it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss.

    The shuffle files used to compute it are cleaned up.
    """
    get_shared_dir(rows.sparkSession)
    with sql_settings(rows.sparkSession, _FREE_SHUFFLES):
        # A DataFrame captures this setting when it is created, and only this copy should have it.
        cleanup_enabled_df = rows.select("*")
    return cleanup_enabled_df.checkpoint()


class RollingCheckpointer:
    """Checkpoints each iteration of a loop, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._stored: DataFrame | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, invalidating the previous checkpoint and any plan that reads it."""
        checkpoint_df = materialize(rows)
        self.clear()
        self._stored = checkpoint_df
        return checkpoint_df

    def clear(self) -> None:
        """Delete the latest checkpoint created by :meth:`keep`."""
        if self._stored is None:
            return
        df, self._stored = self._stored, None
        spark = df.sparkSession
        checkpoint_dir = df._jdf.logicalPlan().rdd().getCheckpointFile()
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir.get())
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table in the shared directory and read it back.

    Use this for large tables that are scanned repeatedly, and for iterative self-joins: a
    checkpoint would inherit its plan's size estimate, which grows until query planning stalls.
    """
    return save_table(rows, new_scratch_path(rows.sparkSession, label))


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new path, clean up the shuffle files, and read it back."""
    with sql_settings(rows.sparkSession, _FREE_SHUFFLES):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def task_count(spark: SparkSession, rows: float) -> int:
    """Return the number of tasks to use for the given number of narrow rows."""
    parallel_tasks = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / MIN_ROWS_PER_TASK)
    )
    target_tasks = min(math.ceil(rows / USUAL_ROWS_PER_TASK), MAX_USUAL_TASKS)
    required_tasks = min(math.ceil(rows / MAX_ROWS_PER_TASK), MAX_TASKS)
    return max(1, parallel_tasks, target_tasks, required_tasks)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def needs_more_partitions(spark: SparkSession, rows: float) -> bool:
    """Return whether Spark's default partitions may be too large for this many narrow rows."""
    num_tasks = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return rows > num_tasks * USUAL_ROWS_PER_TASK


def scaled_shuffle_partitions(
    spark: SparkSession, rows: float
) -> AbstractContextManager[None]:
    """Return a context manager that sets enough shuffle partitions for this many narrow rows."""
    settings = {
        "spark.sql.shuffle.partitions": task_count(spark, rows),
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return sql_settings(spark, settings if needs_more_partitions(spark, rows) else {})


def iter_parameter_batches(parameters_df: DataFrame, size: int) -> Iterator[list[Row]]:
    """Yield job parameters, such as topics or months, in sorted batches of up to ``size`` rows.

    Parameters become literals or columns in a query plan. Batching bounds plan size and driver
    memory regardless of the number of parameters.
    """
    sorted_df = parameters_df.orderBy(*parameters_df.columns)
    head = sorted_df.take(size + 1)
    rows = iter(head) if len(head) <= size else sorted_df.toLocalIterator()
    while batch := list(islice(rows, size)):
        yield batch
