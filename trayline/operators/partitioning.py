"""Repartitioning helpers that derive the partition count from the row count.

Spark sizes shuffles by a fixed partition count and by compressed bytes. Point-of-sale data
compresses so well that a task ends up sorting or grouping millions of rows, and partitions keep
growing once that count is reached. Input splits are too large for the same reason, so a shuffle
with many partitions also reduces the session's split size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from trayline.session import tune_split_size, task_slots

ROWS_PER_TASK = 500_000
# A task streams shuffle output to at most this many partitions. Above that, it buffers and sorts.
_MAX_STREAMED_WIDTH = 200


def by_hash(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """Hash-partition a table of about ``rows`` rows by ``key`` into partitions of bounded size."""
    return df.repartition(*_partition_count_args(df, rows), *key)


def by_range(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """Range-partition by ``key``, with the same sizing as ``by_hash``.

    Adjacent keys stay together, which improves shuffle compression.
    """
    return df.repartitionByRange(*_partition_count_args(df, rows), *key)


def fits_one_task(rows: int) -> bool:
    """Return whether a single task can sort or group this many rows."""
    return rows <= ROWS_PER_TASK


def _partition_count_args(df: DataFrame, rows: int) -> tuple[int, ...]:
    """Return the partition count argument, rounded up to a multiple of the task slots.

    If the rows fit in one task, return an empty tuple to let Spark choose.
    """
    if fits_one_task(rows):
        return ()
    slots = task_slots(df.sparkSession)
    num_partitions = slots * math.ceil(rows / (slots * ROWS_PER_TASK))
    if num_partitions > _MAX_STREAMED_WIDTH:
        tune_split_size(df.sparkSession)
    return (num_partitions,)
