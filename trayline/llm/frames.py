"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from trayline.llm.arrays import bounded_slices
from trayline.operators.graph import connected_components
from trayline.operators.skew import skew_join_with_counts
from trayline.session import task_slots
from trayline.sources.scratch import materialize

T = TypeVar("T")

# Sentinel that replaces null ids when sorting or joining by id.
MAX_ID = (1 << 63) - 1

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CACHED_LENGTH = 64


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def document_key() -> list[Column]:
    """Return a composite key (``doc``, ``variant``) that handles null or duplicate document ids."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("doc"),
        F.hash(sanitize_text()).alias("variant"),
    ]


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the deterministic holdout fold, excluded from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def batch_udf(
    func_factory: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    max_size: int = 4 << 20,
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func_factory`` once per task and its result once per slice.

    A slice holds about ``max_size`` bytes or elements of the first argument, or one oversized row.
    """
    func_cache = []

    def process_batch(*columns: pa.Array) -> pa.Array:
        if not func_cache:
            func_cache.append(func_factory())
        slices = bounded_slices(columns[0], max_size)
        return pa.concat_arrays(
            [func_cache[0](*(c[rows] for c in columns)) for rows in slices]
        )

    return arrow_udf(process_batch, result_type)


def cache_short_texts(func: Callable[[str], T], entries: int) -> Callable[[str], T]:
    """Memoize ``func`` for short texts only, since a "word" can be as long as a whole document."""
    cached_func = lru_cache(entries)(func)
    return lambda text: (
        cached_func(text) if len(text) <= _MAX_CACHED_LENGTH else func(text)
    )


def with_fields(
    df: DataFrame, struct_col: Column, packed: str | None = None
) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any of the same name.

    If ``packed`` names a struct column, its fields first replace all existing columns of ``df``.
    """
    temp_col = f"_{uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    if packed:
        df = df.select(f"{packed}.*", temp_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each job's shuffle files as soon as the job ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count needed to stay within ``max_per_task`` and fill every task slot."""
    return max(task_slots(spark), -(-total_size // max_per_task))


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, ordered by a hash of ``key_col``, which must be unique.

    A map-side filter drops most rows, so few are shuffled for sorting.
    """
    key_hash = pmod(xxhash64(key_col), lit(1 << 62))
    is_candidate = key_hash < (1 << 63) * min(max_rows / max(df.count(), 1), 1.0)
    return df.filter(is_candidate).orderBy(key_hash).limit(max_rows)


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``.

    ``edges`` has columns ``a`` and ``b``. ``nodes`` is read twice, so it should be materialized.
    """
    roots = connected_components(edges)
    node_roots = roots.union(roots.select("root", "root").distinct())
    members = stage(node_roots.join(nodes.select("node", "first_id"), "node"))
    components = stage(
        members.groupBy("root").agg(
            F.min("first_id").alias("component_id"), count("*").alias("members")
        )
    )
    labelled = skew_join_with_counts(
        members, components, ["root"], "members", col("node")
    )
    return nodes.join(
        labelled.select("node", "component_id"), "node", "left"
    ).withColumn("component_id", coalesce("component_id", "first_id"))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Give the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, filename)
