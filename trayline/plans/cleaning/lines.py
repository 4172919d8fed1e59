"""Deduplicate and parse raw POS rows into one numbered line per sale.

POS terminals emit duplicates that differ in accents, day part, group or amount, and entire
deliveries can be resent. Rows with the same line key are treated as duplicates of one sale.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    min_by,
    row_number,
    struct,
)

from trayline.functions.aggregates import weighted_mode
from trayline.functions.text import (
    fold_accents,
    parse_yes_flag,
    split_category,
    split_item_name,
)
from trayline.functions.times import DEFAULT_TIME_FORMATS, combine_timestamp
from trayline.operators.numbering import number_sorted_rows
from trayline.operators.partitioning import by_range
from trayline.operators.skew import split_hot_keys

SALE_KEY = (
    "check_id",
    "item_name",
    "sale_date",
    "sale_time_exact",
    "is_beverage_on_check",
    "cost_center",
)
SALE_KEY_BY_DATE = ("sale_date", *(name for name in SALE_KEY if name != "sale_date"))
LINE_KEY = (*SALE_KEY, "category_key")
DEDUPED_COLUMNS = (
    *LINE_KEY,
    "gross_revenue",
    "category",
    "day_part",
    "item_group",
    "copies",
)
CLEAN_COLUMNS = (
    "check_id",
    "item_name",
    "item_group",
    "category",
    "sub_category",
    "cost_center",
    "day_part",
    "sold_at",
    "has_beverage",
    "gross_revenue",
)

# Sentinel key for rows with a null category, so that the load does not drop them.
MISSING_CATEGORY_KEY = "nan"

# Even catering checks stay below this row count. Larger checks are handled separately as hot keys.
HOT_CHECK_ROW_THRESHOLD = 512

# Columns that may differ between duplicates. Conflicts resolve to the most frequent value.
_VOTE_COLUMNS = ("category", "day_part")
_VOTES_TYPE = "array<struct<category string, day_part string, copies bigint>>"


def has_sale_key() -> Column:
    """Return a predicate for raw rows with no nulls in the sale key. The load drops other rows."""
    return reduce(and_, (col(name).isNotNull() for name in SALE_KEY))


def parse_sale_timestamp(time_formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> Column:
    """Parse the sale timestamp of a raw or deduplicated row; null if the time of day is invalid."""
    return combine_timestamp(col("sale_date"), col("sale_time_exact"), time_formats)


def extract_keyed_sales(raw: DataFrame) -> DataFrame:
    """Keep the raw rows with a complete sale key and split ``item_group`` out of ``item_name``."""
    group, name = split_item_name(col("item_name"))
    return raw.filter(has_sale_key()).withColumns(
        {"item_group": group, "item_name": name}
    )


def with_category_key(df: DataFrame) -> DataFrame:
    """Add ``category_key``, the accent-folded category that completes the line key."""
    key = coalesce(fold_accents(col("category")), lit(MISSING_CATEGORY_KEY))
    return df.withColumn("category_key", key)


def preaggregate_sales(
    raw: DataFrame, row_count: int = 0, **extra_aggregates: Column
) -> DataFrame:
    """Return keyed sales with a ``copies`` count, pre-aggregating hot keys to remove skew.

    About 90% of lines have no duplicate, so aggregating every row before the shuffle would be
    expensive for little gain. Only the lines of hot checks are aggregated, each into one row whose
    ``votes`` count its variants. ``extra_aggregates`` maps each additional column to keep to its
    aggregate. Passing the ``row_count`` of ``raw`` makes hot key detection cheaper.
    """
    aggregates_by_column = {
        "item_group": min_by("item_group", "src_row"),
        "src_row": F.min("src_row"),
        "gross_revenue": F.max("gross_revenue"),
        "copies": F.sum("copies"),
        **extra_aggregates,
    }

    def init_aggregation_state(df: DataFrame) -> DataFrame:
        sales = extract_keyed_sales(df).withColumn("copies", lit(1).cast("bigint"))
        return sales.select(
            *SALE_KEY,
            *_VOTE_COLUMNS,
            *aggregates_by_column,
            lit(None).cast(_VOTES_TYPE).alias("votes"),
        )

    rows_with_check_id = raw.filter("check_id IS NOT NULL")
    regular_rows, hot_rows = split_hot_keys(
        rows_with_check_id, ["check_id"], HOT_CHECK_ROW_THRESHOLD, row_count
    )
    if hot_rows is None:
        return init_aggregation_state(regular_rows)
    aggregates = [
        aggregate.alias(name) for name, aggregate in aggregates_by_column.items()
    ]
    variants = (
        init_aggregation_state(hot_rows)
        .groupBy(*SALE_KEY, *_VOTE_COLUMNS)
        .agg(*aggregates)
    )
    grouped_by_line = with_category_key(variants).groupBy(*LINE_KEY)
    preaggregated = grouped_by_line.agg(
        *aggregates,
        *(F.min(name).alias(name) for name in _VOTE_COLUMNS),
        collect_list(struct(*_VOTE_COLUMNS, "copies")).alias("votes"),
    )
    return init_aggregation_state(regular_rows).unionByName(
        preaggregated.drop("category_key")
    )


def merge_duplicates(preaggregated: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Keep the first row per line key, with the maximum amount and the most frequent variants.

    ``votes`` records the frequency of each category and day part. A window needs only one sort
    here, whereas a collecting aggregate needs two and serializes its buffers in between.
    """
    ordered_window = Window.partitionBy(*LINE_KEY).orderBy("src_row")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates_by_column = {
        "gross_revenue": F.max("gross_revenue"),
        "copies": F.sum("copies"),
        "votes": collect_list(
            coalesce("votes", array(struct(*_VOTE_COLUMNS, "copies")))
        ),
        **extra_aggregates,
    }
    columns = {
        name: aggregate.over(unbounded_window)
        for name, aggregate in aggregates_by_column.items()
    }
    return (
        with_category_key(preaggregated)
        .withColumns({**columns, "_copy": row_number().over(ordered_window)})
        .filter("_copy = 1")
        .withColumn("votes", flatten("votes"))
        .withColumns(
            {
                name: weighted_mode(col("votes"), name, "copies")
                for name in _VOTE_COLUMNS
            }
        )
        .drop("_copy")
    )


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate by line key and count the raw rows merged into each line."""
    preaggregated = preaggregate_sales(raw).repartition(*SALE_KEY)
    return merge_duplicates(preaggregated).select(*DEDUPED_COLUMNS)


def parse_lines(
    deduped: DataFrame, time_formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> DataFrame:
    """Split the category; parse the time into ``sold_at`` and the flag into ``has_beverage``."""
    category, sub_category = split_category(col("category"))
    return deduped.withColumns(
        {
            "category": category,
            "sub_category": sub_category,
            "sold_at": parse_sale_timestamp(time_formats),
            "has_beverage": parse_yes_flag(col("is_beverage_on_check")),
        }
    )


def clean_lines(
    raw: DataFrame, time_formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> DataFrame:
    """Return deduplicated, typed lines, numbered from 1 in line key order.

    Deduplication and numbering share one range shuffle. The result is materialized, so repeated
    reads do not recompute either step.
    """
    row_count = raw.count()
    preaggregated = by_range(preaggregate_sales(raw, row_count), row_count, *SALE_KEY)
    lines = parse_lines(
        merge_duplicates(preaggregated).sortWithinPartitions(*LINE_KEY), time_formats
    )
    return number_sorted_rows(lines.select(*CLEAN_COLUMNS), "line_item_id")
