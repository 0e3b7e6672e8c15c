"""Spark session setup, tuning settings and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SLICE_ROWS_KEY = "spark.sensorlake.sliceRows"
BROADCAST_ROWS_KEY = "spark.sensorlake.broadcastRows"
TASK_ROWS_KEY = "spark.sensorlake.taskRows"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs create checkpoints and generate the same code in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile larger methods, which wide aggregations would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on the tuning."""
    builder = SparkSession.builder.appName("sensorlake").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the approximate row count above which a single channel is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "100000"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of fixed-width rows that may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the partitions needed to bound the rows each task holds in memory. Triggers a count of each input.

    Spark sizes partitions by compressed bytes, a poor predictor of the memory that an aggregation or sort needs.
    If cores would be idle, partitions shrink to as little as a tenth of the row limit.
    """
    spark = dfs[0].sparkSession
    full_partitions = sum(df.count() for df in dfs) / int(
        spark.conf.get(TASK_ROWS_KEY, "250000")
    )
    return max(
        1,
        math.ceil(full_partitions),
        min(math.ceil(10 * full_partitions), spark.sparkContext.defaultParallelism),
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's directory under `spark.checkpoint.dir`, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_temp_folder(
            sc.master
        )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="sensorlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their jobs share the cluster. Waits for all, even if one fails."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
