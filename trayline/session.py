"""Spark session configuration and tuning for the jobs in this package."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results. The first three cannot be changed after session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# POS data is about 20x larger in memory than in Parquet.
_INPUT_BYTES_PER_PARTITION = 16 << 20
_MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` configs override the defaults.

    Omit ``master`` when running under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("trayline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count based on input size, unless already configured.

    Adaptive query execution coalesces small partitions but never splits those of a sort or
    aggregation, so the count errs on the high side.
    """
    if spark.conf.get(_SHUFFLE_SETTING, None) is None:
        num_partitions = max(
            task_slots(spark), input_bytes // _INPUT_BYTES_PER_PARTITION
        )
        spark.conf.set(_SHUFFLE_SETTING, min(num_partitions, _MAX_SHUFFLE_PARTITIONS))


def tune_split_size(spark: SparkSession) -> None:
    """Size input splits for subsequent reads to fit in task memory, unless already configured."""
    if spark.conf.get(_SPLIT_SETTING, None) is None:
        spark.conf.set(_SPLIT_SETTING, _INPUT_BYTES_PER_PARTITION)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, sharing its memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs.

    Returns results in input order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
