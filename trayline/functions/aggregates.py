"""Deterministic aggregates whose results do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from trayline.functions.money import AMOUNT_TOTAL_TYPE


def total(amount: Column | str, data_type: str = AMOUNT_TOTAL_TYPE) -> Column:
    """Sum ``amount``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0)).cast(data_type)


def group_mode(value: Column | str) -> Column:
    """Return the most frequent non-null value in a group, breaking ties by smallest value."""
    return F.mode(value, deterministic=True)


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return the first non-null value by ``order_by``, which must be unique within the group."""
    return min_by(value, when(value.isNotNull(), order_by))


def weighted_mode(entries: Column, value_field: str, weight_field: str) -> Column:
    """Return the non-null string value with the highest total weight in an array of structs.

    A single pass over the sorted entries sums the weight of each value, so ties go to the smallest
    value. That pass is slow and is skipped when all non-null values are equal. Weights must be
    positive.
    """

    def build_state(
        last: Column, run_weight: Column, mode: Column, max_weight: Column
    ) -> Column:
        return struct(
            last.alias("last"),
            run_weight.alias("run"),
            mode.alias("winner"),
            max_weight.alias("most"),
        )

    def update_state(acc: Column, entry: Column) -> Column:
        run_weight = (
            when(entry[value_field] == acc["last"], acc["run"]).otherwise(0)
            + entry[weight_field]
        )
        mode = when(run_weight > acc["most"], entry[value_field]).otherwise(
            acc["winner"]
        )
        return build_state(
            entry[value_field], run_weight, mode, greatest(run_weight, acc["most"])
        )

    non_null_entries = transform(
        F.filter(entries, lambda entry: entry[value_field].isNotNull()),
        lambda entry: struct(
            entry[value_field].alias(value_field),
            entry[weight_field].alias(weight_field),
        ),
    )
    null = lit(None).cast("string")
    zero = lit(0).cast("bigint")
    result = aggregate(
        sort_array(non_null_entries), build_state(null, zero, null, zero), update_state
    )
    smallest = array_min(entries[value_field])
    largest = array_max(entries[value_field])
    single_entry_case = when(size(entries) == 1, entries[0][value_field])
    return single_entry_case.when(smallest.eqNullSafe(largest), smallest).otherwise(
        result["winner"]
    )
