"""Build baskets and summarize their contents.

A basket consists of a transaction's lines that have a known item, including refunds and free items.
Items are matched by name, so the same product counts as one item across outlets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from trayline.functions.aggregates import total
from trayline.functions.money import AMOUNT_TOTAL_TYPE
from trayline.operators.baskets import MAX_COLLECTED_LINES, Baskets
from trayline.operators.pairs import most_frequent_pairs
from trayline.operators.ranking import top_k
from trayline.operators.skew import distinct_rows, join_dimension, skew_join
from trayline.sources.scratch import materialize


def join_item_names(lines: DataFrame, items: DataFrame, *attributes: str) -> DataFrame:
    """Inner-join lines to the item dimension, adding the item name and any extra ``attributes``."""
    sales = lines.select("line_item_id", "transaction_id", "item_id", "gross_revenue")
    return join_dimension(
        sales, items.select("item_id", "item_name", *attributes), ["item_id"]
    )


def to_baskets(
    named_lines: DataFrame, *measures: str, by: Sequence[str] = (), label_rows: int = 0
) -> Baskets:
    """Group named lines into baskets, one per transaction and ``by`` group."""
    key = [*by, "transaction_id"]
    return Baskets.from_lines(
        named_lines, key, "item_name", measures, label_rows=label_rows
    )


def basket_count(named_lines: DataFrame) -> DataFrame:
    """Return the number of baskets as a single-row, single-column DataFrame."""
    baskets = distinct_rows(named_lines.select("transaction_id"))
    return baskets.agg(count("transaction_id").alias("basket_count"))


def build_baskets(named_lines: DataFrame) -> DataFrame:
    """Collect each basket's item names into an array in line order, keeping duplicates.

    Each output row necessarily holds an entire basket. The analyses do not depend on this result.
    """
    sorted_lines = sort_array(collect_list(struct("line_item_id", "item_name")))
    baskets = named_lines.groupBy("transaction_id").agg(
        sorted_lines["item_name"].alias("item_names")
    )
    line_count = size("item_names").cast("bigint")
    return baskets.withColumns(
        {
            "line_count": line_count,
            "distinct_names": size(array_distinct("item_names")).cast("bigint"),
            "basket_kind": when(line_count == 1, "solo").otherwise("multi"),
        }
    )


def split_baskets(
    named_lines: DataFrame, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the multi-line baskets, and the single-line baskets with their ``item_id``."""
    basket_sizes = named_lines.groupBy(*by, "transaction_id").agg(
        count("*").alias("line_count"), F.min("item_id").alias("item_id")
    )
    return basket_sizes.filter("line_count > 1").drop("item_id"), basket_sizes.filter(
        "line_count = 1"
    )


def multi_basket_lines(named_lines: DataFrame) -> DataFrame:
    """Return the lines that belong to multi-line baskets."""
    multi_baskets, _ = split_baskets(named_lines)
    multi_baskets = materialize(multi_baskets.select("transaction_id"))
    return skew_join(
        named_lines, multi_baskets, ["transaction_id"], MAX_COLLECTED_LINES
    )


def basket_item_revenue(named_lines: DataFrame) -> DataFrame:
    """Return revenue per item name in each multi-line basket, even if all lines share a name."""
    baskets = to_baskets(
        named_lines.withColumn("lines", lit(1)), "gross_revenue", "lines"
    )
    line_count = F.sum("lines").over(Window.partitionBy("transaction_id"))
    basket_items = baskets.usual.withColumn("lines", line_count).filter("lines > 1")
    if baskets.crowded is not None:
        basket_items = basket_items.unionByName(baskets.crowded)
    revenue = col("gross_revenue").cast(AMOUNT_TOTAL_TYPE).alias("revenue")
    return basket_items.select(
        "transaction_id", col("item").alias("item_name"), revenue
    )


def item_frequency_in_multi(named_lines: DataFrame) -> DataFrame:
    """Return each item's basket count, first transaction and revenue in multi-line baskets."""
    return aggregate_by_item_name(basket_item_revenue(named_lines))


def aggregate_by_item_name(basket_items: DataFrame) -> DataFrame:
    """Aggregate rows with the ``basket_item_revenue`` schema to one row per item name."""
    return basket_items.groupBy("item_name").agg(
        count("*").alias("frequency"),
        F.min("transaction_id").alias("first_transaction_id"),
        total("revenue").alias("total_revenue"),
    )


def top_items_in_multi(named_lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by multi-line basket count, breaking ties by first transaction."""
    tiebreakers = ["first_transaction_id", "item_name"]
    ranked = top_k(
        item_frequency_in_multi(named_lines), "frequency", tiebreakers, k, "item_rank"
    )
    return ranked.select("item_rank", "item_name", "frequency")


def top_pairs(named_lines: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` item pairs by basket count, breaking ties by first transaction."""
    ranked = most_frequent_pairs(to_baskets(named_lines, by=by), k, by)
    return ranked.withColumnRenamed("first_basket", "first_transaction_id")


def day_part_top_pairs(
    named_lines: DataFrame, checks: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent pairs per selling site and day part, with their revenue."""
    basket_labels = checks.select(
        "transaction_id",
        col("transaction_cost_center").alias("cost_center"),
        "day_part",
    )
    baskets = to_baskets(named_lines, "gross_revenue", label_rows=basket_labels.count())
    baskets = baskets.with_gathered().labelled(basket_labels)
    return (
        most_frequent_pairs(baskets, k, by=baskets.labels)
        .withColumn("total_revenue", col("gross_revenue").cast(AMOUNT_TOTAL_TYPE))
        .drop("first_basket", "gross_revenue")
    )
