"""Build the four flat tables. Nothing is deduplicated, rejected or trimmed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trayline.functions.aggregates import total
from trayline.functions.text import parse_yes_flag, split_category_leaf, split_item_name
from trayline.functions.times import combine_timestamp
from trayline.operators.numbering import assign_surrogate_key
from trayline.plans.star.facts import summarize_checks
from trayline.session import run_concurrently
from trayline.sources.scratch import scratch_scope
from trayline.sources.store import TableStore

# For each flat table, the column whose sum serves as its control total.
FLAT_CONTROLS = {
    "flat_line_items": "gross_revenue",
    "flat_transactions": "total_amount",
    "item_price_catalog": "price",
    "category_catalog": None,
}


def flat_line_items(raw: DataFrame) -> DataFrame:
    """Return every raw row with split names and a parsed timestamp, numbered in source order."""
    numbered = assign_surrogate_key(
        raw.drop("exported_at"), ["src_row"], "line_item_id"
    )
    return _split_fields(numbered).select(
        (col("line_item_id") - 1).alias("row_index"),
        "line_item_id",
        "check_id",
        "item_name",
        "item_group",
        "category",
        "sub_category",
        "cost_center",
        "day_part",
        "sold_at",
        "is_beverage_on_check",
        "gross_revenue",
    )


def flat_transactions(raw: DataFrame) -> DataFrame:
    """Aggregate rows per check, including duplicates, and index by ``check_id`` in string order."""
    first_value_columns = ("sold_at", "cost_center", "day_part", "is_beverage_on_check")
    checks = summarize_checks(_split_fields(raw), "src_row", first_value_columns)
    return _with_row_index(checks, ["check_id"], ranged=True).select(
        "row_index",
        "check_id",
        "sold_at",
        "total_amount",
        "num_items",
        "cost_center",
        "day_part",
        "top_group",
        "is_beverage_on_check",
    )


def item_price_catalog(raw: DataFrame) -> DataFrame:
    """Return the distinct combinations of item, category, line total and site, indexed by name."""
    prices = _split_fields(raw).withColumnRenamed("gross_revenue", "price")
    columns = [
        "item_name",
        "item_group",
        "category",
        "sub_category",
        "price",
        "cost_center",
    ]
    return _with_row_index(prices.select(*columns).distinct(), columns)


def category_catalog(raw: DataFrame) -> DataFrame:
    """Return the distinct pairs of top-level and leaf category per cost center."""
    return _distinct_categories(_split_fields(raw))


def load_flat_model(raw: DataFrame, store: TableStore) -> None:
    """Overwrite the four flat tables in ``store`` in a single commit."""
    with scratch_scope(), store.commit() as commit:

        def write_catalogs() -> None:
            prices = commit.replace("item_price_catalog", item_price_catalog(raw))
            commit.replace("category_catalog", _distinct_categories(prices))

        run_concurrently(
            store.spark,
            lambda: commit.replace("flat_line_items", flat_line_items(raw)),
            lambda: commit.replace("flat_transactions", flat_transactions(raw)),
            write_catalogs,
        )


def flat_summary(store: TableStore) -> DataFrame:
    """Return the row count, maximum index and control total of each stored flat table."""
    summaries = (
        store.read_table(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.max("row_index").alias("max_index"),
            total(measure or lit(0)).alias("control_total"),
        )
        for name, measure in FLAT_CONTROLS.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _split_fields(raw: DataFrame) -> DataFrame:
    item_group, item_name = split_item_name(col("item_name"))
    category, sub_category = split_category_leaf(col("category"))
    sold_at = combine_timestamp(
        col("sale_date"), col("sale_time_exact"), ["24h_whole_seconds"]
    )
    return raw.withColumns(
        {
            "check_id": col("check_id").cast("string"),
            "item_name": item_name,
            "item_group": item_group,
            "category": category,
            "sub_category": sub_category,
            "sold_at": sold_at,
            "is_beverage_on_check": parse_yes_flag(col("is_beverage_on_check")),
        }
    )


def _distinct_categories(df: DataFrame) -> DataFrame:
    columns = ["category", "sub_category", "cost_center"]
    return _with_row_index(df.select(*columns).distinct(), columns)


def _with_row_index(df: DataFrame, order: list[str], ranged: bool = False) -> DataFrame:
    return assign_surrogate_key(df, order, "row_index", start=0, ranged=ranged)
