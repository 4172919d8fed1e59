"""Row numbers and running totals, without sending a whole table or group through one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
)

from trayline.operators.frames import sort_order
from trayline.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33
# Parquet v2 delta-encodes integers, which is very compact for sorted rows.
_SORTED_WRITE_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}


def assign_surrogate_key(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    start: int = 1,
    ranged: bool = False,
) -> DataFrame:
    """Prepend a column ``id_col`` that numbers the rows from ``start`` in the given order.

    ``order_by`` should uniquely identify each row. This makes the IDs deterministic and lets Spark
    split a skewed leading value across partitions. Set ``ranged`` to skip the shuffle when ``df``
    is already range-partitioned in that order.
    """
    order_by = sort_order(order_by)
    partitioned = df if ranged else df.repartitionByRange(*order_by)
    return number_sorted_rows(
        partitioned.sortWithinPartitions(*order_by), id_col, start
    )


def number_sorted_rows(sorted_df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Number rows that are already range-partitioned and sorted within their partitions.

    Each partition numbers its own rows. The rows are materialized before offsets are computed,
    because range boundaries are sampled and could change on re-evaluation. Only one count per
    partition is collected.
    """
    indexed = sorted_df.withColumn("_place", monotonically_increasing_id())
    staged = materialize(indexed, **_SORTED_WRITE_OPTIONS)
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    local_index = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)

    row_num = (
        _partition_offsets(staged.groupBy(partition_id).count(), start)[partition_id]
        + local_index
    )
    return staged.select(row_num.alias(id_col), *sorted_df.columns)


def with_row_offset(
    groups: DataFrame, order_by: str, size_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``size_col`` over preceding groups by the unique ``order_by``.

    Adding this offset to a row's index within its group numbers the rows without shuffling them.
    """
    partitioned = groups.repartitionByRange(order_by).withColumn(
        "_part", spark_partition_id()
    )
    staged = materialize(partitioned)
    partition_offset = _partition_offsets(staged.groupBy("_part").sum(size_col), 0)[
        col("_part")
    ]
    local_offset = F.sum(size_col).over(
        Window.partitionBy("_part").orderBy(order_by)
    ) - col(size_col)
    return staged.withColumn(output_col, partition_offset + local_offset).drop("_part")


def with_preceding_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column | str], Column],
    **values: Column,
) -> DataFrame:
    """Add each of ``values`` aggregated over the preceding rows of its ``by`` group; null if none.

    ``agg_func`` must be able to merge its own partial results, as ``sum`` and ``max`` can.
    ``order_by`` should be unique within each group. Unlike a plain window, this range-partitions
    large groups and prepends a seed row to each range with the aggregate of all preceding ranges.
    """
    range_key = struct(struct(*by).alias("group"), spark_partition_id().alias("part"))
    staged = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", range_key)
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)

    totals = staged.groupBy("_range").agg(
        *(agg_func(v).alias(name) for name, v in values.items())
    )
    prior_ranges = preceding.partitionBy("_range.group").orderBy("_range.part")
    seed_values = struct(
        *(agg_func(name).over(prior_ranges).alias(name) for name in values)
    )
    seed_rows = totals.select("_range", seed_values.alias("_carried"))

    is_data = col("_carried").isNull()
    prior_rows = preceding.partitionBy("_range").orderBy(is_data, *order_by)
    running_aggs = {
        name: agg_func(when(is_data, value).otherwise(col("_carried")[name])).over(
            prior_rows
        )
        for name, value in values.items()
    }
    seeded = staged.unionByName(seed_rows, allowMissingColumns=True)
    return seeded.withColumns(running_aggs).filter(is_data).drop("_range", "_carried")


def max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum value of an ID column, or 0 for an empty table."""
    return df.agg(F.max(id_col)).first()[0] or 0


def _partition_offsets(partition_sizes: DataFrame, start: int) -> Column:
    sizes = dict(partition_sizes.collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    return split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
