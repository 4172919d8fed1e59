"""Balance work across tasks for tables with skewed keys or too few input splits."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from trayline.operators.partitioning import by_hash, by_range, fits_one_task
from trayline.session import task_slots
from trayline.sources.scratch import create_local_dataframe, materialize

# Maximum number of hot keys this module collects or broadcasts.
MAX_BROADCAST_KEYS = 10_000
SMALL_DIMENSION_ROWS = 100_000
# A table of at most SMALL_DIMENSION_ROWS times this many bytes is treated as small without a count.
_MIN_BYTES_PER_ROW = 10
# Keys with at most this many rows cause no meaningful skew.
_NEGLIGIBLE_SKEW_ROWS = 32
# Hash buckets per ``limit`` rows, chosen so that few buckets exceed the limit by chance.
_BUCKETS_PER_LIMIT = 4
# Rows with more duplicates than this are aggregated before the shuffle.
_MAX_SHUFFLED_COPIES = 100_000
# Maximum number of keys in one task's hash aggregate.
MAX_COUNTERS = 2_000_000


def split_hot_keys(
    df: DataFrame, key: Sequence[str], limit: int, row_count: int = 0
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key and hot-key rows. A hot key has more than ``limit`` rows.

    Each regular key is then known to fit in one task, and the caller can distribute the hot keys
    with a separate plan. The second result is None if there are no hot keys. Detection costs one
    pre-aggregated pass over the key columns, which must not be null. If ``row_count`` is given, a
    large table is counted by hash bucket first to avoid keeping a counter per key. If that still
    needs too many counters, the keys are shuffled into partitions of bounded size.
    """
    key = list(key)
    hot_keys = _find_hot_keys(df.select(*key), limit, row_count)
    collected_keys = hot_keys.take(MAX_BROADCAST_KEYS + 1)
    if not collected_keys:
        return df, None
    if len(collected_keys) <= MAX_BROADCAST_KEYS:
        hot_keys = broadcast(
            create_local_dataframe(df.sparkSession, collected_keys, hot_keys.schema)
        )
    else:
        hot_keys = materialize(hot_keys)
    return df.join(hot_keys, key, "left_anti"), df.join(hot_keys, key, "left_semi")


def distinct_rows(df: DataFrame, ranged: bool = False) -> DataFrame:
    """Deduplicate in partitions of bounded size, assuming most rows have few duplicates.

    With ``ranged``, rows are range-partitioned by all columns, in column order.
    """
    row_count = df.count()
    repartition = by_range if ranged else by_hash
    if fits_one_task(row_count):
        return (by_range(df, row_count, *df.columns) if ranged else df).distinct()
    regular_df, hot_df = split_hot_keys(df, df.columns, _MAX_SHUFFLED_COPIES, row_count)
    regular_df = repartition(regular_df, row_count, *df.columns).distinct()
    return regular_df if hot_df is None else regular_df.unionByName(hot_df.distinct())


def fits_hash_aggregate(key_count: int) -> bool:
    """Return whether this many keys fit in a single task's hash aggregate."""
    return key_count <= MAX_COUNTERS


def aggregate_high_cardinality(
    df: DataFrame, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which groups by ``key``, to a materialized table in bounded partitions.

    Map-side aggregation keeps state for every key a task sees, so it is used only for hot keys.
    The remaining rows are first shuffled into partitions sized by row count.
    """
    row_count = df.count()
    if fits_hash_aggregate(row_count):
        return aggregate(df)
    regular_df, hot_df = split_hot_keys(df, key, _MAX_SHUFFLED_COPIES, row_count)
    aggregated = aggregate(by_hash(regular_df, row_count, *key))
    return aggregated if hot_df is None else aggregated.unionByName(aggregate(hot_df))


def is_small(df: DataFrame) -> bool:
    """Return whether a table is safe to broadcast, checking its byte size and then its row count."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_tiny = size_bytes <= _MIN_BYTES_PER_ROW * SMALL_DIMENSION_ROWS
    return is_tiny or df.count() <= SMALL_DIMENSION_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if safe, regardless of the session threshold."""
    return broadcast(df) if is_small(df) else df


def join_dimension(
    fact: DataFrame, dimension: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``fact`` to a materialized dimension that is unique on ``key``.

    A small dimension is broadcast. In a large one, a few keys typically dominate the fact table
    and the rest form a long tail. The dimension rows for the most frequent keys are therefore
    broadcast, and only the remaining fact rows, which have no hot keys, are shuffled.
    """
    key = list(key)
    if is_small(dimension):
        return fact.join(broadcast(dimension), key, how)
    hot_keys = (
        fact.groupBy(*key).count().orderBy(desc("count")).limit(MAX_BROADCAST_KEYS)
    )
    hot_dimension = broadcast(materialize(dimension.join(hot_keys, key, "left_semi")))
    regular_fact = fact.join(hot_dimension, key, "left_anti")
    return fact.join(hot_dimension, key).unionByName(
        regular_fact.join(dimension, key, how)
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], limit: int, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join to a large table, handling keys with over ``limit`` rows separately.

    The few ``lookup`` rows for those hot keys are materialized first and joined as a dimension.
    """
    key = list(key)
    regular_df, hot_df = split_hot_keys(df, key, limit)
    joined = regular_df.join(lookup, key, how)
    if hot_df is None:
        return joined
    hot_lookup = materialize(
        lookup.join(hot_df.select(*key).distinct(), key, "left_semi")
    )
    return joined.unionByName(join_dimension(hot_df, hot_lookup, key, how))


def range_partitioned_join(
    df: DataFrame, lookup: DataFrame, key: str, order_col: str, limit: int
) -> DataFrame:
    """Inner-join to a materialized table that is unique on ``key``, using range partitioning.

    Both sides share one range shuffle, so the result can be numbered without repartitioning. Keys
    with over ``limit`` rows are joined first, then split across partitions by ``order_col``.
    """
    value_cols = [name for name in lookup.columns if name != key]
    packed_lookup = lookup.select(key, struct(*value_cols).alias("_partner"))
    flagged = df.filter(col(key).isNotNull()).withColumn("_is_row", lit(True))
    regular_df, hot_df = split_hot_keys(flagged, [key], limit)
    combined = regular_df.unionByName(packed_lookup, allowMissingColumns=True)
    partition_cols = [key]
    if hot_df is not None:
        hot_joined = skew_join(hot_df, packed_lookup, [key], limit)
        combined = combined.unionByName(
            hot_joined.withColumn("_cut", col(order_col)), allowMissingColumns=True
        )
        partition_cols.append("_cut")
    lookup_values = first("_partner", ignorenulls=True).over(
        Window.partitionBy(*partition_cols)
    )
    joined = by_range(
        combined, df.count() + lookup.count(), *partition_cols
    ).withColumn("_partner", lookup_values)
    return joined.filter("_is_row AND _partner IS NOT NULL").select(
        *df.columns, "_partner.*"
    )


def skew_join_with_counts(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    count_col: str,
    salt_by: Column,
) -> DataFrame:
    """Left-join to a materialized table whose ``count_col`` holds each key's row count in ``df``.

    The most frequent keys are resolved by a broadcast join. Their rows need no match in the shuffle
    join, so they are salted with ``salt_by`` to distribute them evenly. ``df`` is computed only once.
    """
    key = list(key)
    value_cols = [name for name in lookup.columns if name not in key]
    frequent = lookup.filter(col(count_col) > _NEGLIGIBLE_SKEW_ROWS)
    most_frequent = frequent.orderBy(desc(count_col), *key).limit(MAX_BROADCAST_KEYS)
    hot_lookup = broadcast(
        most_frequent.select(*key, struct(*value_cols).alias("_popular"))
    )
    salt = when(col("_popular").isNull(), 0).otherwise(F.hash(salt_by))
    salted = df.join(hot_lookup, key, "left").withColumn("_salt", salt)
    fallback_lookup = lookup.select(
        *key, lit(0).alias("_salt"), struct(*value_cols).alias("_rest")
    )
    lookup_values = coalesce("_popular", "_rest")
    return salted.join(fallback_lookup, [*key, "_salt"], "left").select(
        *df.columns, *(lookup_values[name].alias(name) for name in value_cols)
    )


def repartition_small_scan(scan: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan across all task slots if it has fewer splits than slots.

    Intended for rows that cost much more to process than to shuffle. A large scan is unchanged.
    """
    slots = task_slots(scan.sparkSession)
    return (
        scan
        if scan.rdd.getNumPartitions() >= slots
        else scan.repartition(slots, unique_column)
    )


def _find_hot_keys(keys: DataFrame, limit: int, row_count: int) -> DataFrame:
    """Return the keys with over ``limit`` rows. Hash buckets within the limit can be skipped."""
    if fits_one_task(row_count):
        return _keys_over_limit(keys, limit)
    bucket_count = row_count * _BUCKETS_PER_LIMIT // limit + 1
    if not fits_one_task(bucket_count):
        return _keys_over_limit_repartitioned(keys, limit, row_count)
    hashed = keys.withColumn(
        "_bucket", pmod(xxhash64(*keys.columns), lit(bucket_count))
    )
    hot_buckets = materialize(
        hashed.groupBy("_bucket").count().filter(col("count") > limit)
    )
    candidate_row_count = hot_buckets.agg(F.sum("count")).first()[0]
    if not candidate_row_count:
        return keys.limit(0)
    if not is_small(hot_buckets):
        return _keys_over_limit_repartitioned(keys, limit, row_count)
    candidates = hashed.join(broadcast(hot_buckets), "_bucket", "left_semi").drop(
        "_bucket"
    )
    if fits_one_task(candidate_row_count):
        return _keys_over_limit(candidates, limit)
    return _keys_over_limit_repartitioned(candidates, limit, candidate_row_count)


def _keys_over_limit(keys: DataFrame, limit: int) -> DataFrame:
    return (
        keys.groupBy(*keys.columns)
        .count()
        .filter(col("count") > limit)
        .select(*keys.columns)
    )


def _keys_over_limit_repartitioned(
    keys: DataFrame, limit: int, row_count: int
) -> DataFrame:
    """Apply ``_keys_over_limit`` after repartitioning, pre-aggregating only the hottest keys."""
    if limit >= _MAX_SHUFFLED_COPIES:
        return _keys_over_limit(keys, limit)
    regular_df, hot_df = split_hot_keys(
        keys, keys.columns, _MAX_SHUFFLED_COPIES, row_count
    )
    over_limit = _keys_over_limit(by_hash(regular_df, row_count, *keys.columns), limit)
    return over_limit if hot_df is None else over_limit.unionByName(hot_df.distinct())
