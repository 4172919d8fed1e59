"""Ranked pair and item revenue reports for the dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, max_by

from trayline.functions.money import AMOUNT_TOTAL_TYPE
from trayline.operators.frames import filter_positive, sorted_report
from trayline.operators.numbering import assign_surrogate_key
from trayline.operators.pairs import pair_frequency
from trayline.operators.skew import join_dimension
from trayline.plans.baskets.contents import to_baskets
from trayline.sources.scratch import materialize
from trayline.sources.store import Commit

PAIR_EXPORT = "cost_center_pairs"
ITEM_EXPORT = "item_revenue"


def item_cost_center(items: DataFrame) -> DataFrame:
    """Map each item name to the cost center of its highest item ID, even if also sold elsewhere."""
    cost_center = max_by("item_cost_center", "item_id").alias("cost_center")
    return items.groupBy("item_name").agg(cost_center)


def pair_revenue(named_lines: DataFrame) -> DataFrame:
    """Return all pairs with positive revenue, ranked by descending frequency.

    A line contributes to every pair it is part of, so revenue is not additive across pairs.
    """
    order = [
        desc("frequency"),
        desc("total_revenue"),
        "first_basket",
        "item_a",
        "item_b",
    ]
    return assign_surrogate_key(
        _positive_revenue_pairs(named_lines), order, "report_rank"
    ).drop("first_basket")


def lines_with_cost_center(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Join each line to its item name and the ``cost_center`` mapped to that name."""
    item_lookup = items.select("item_id", "item_name").join(
        item_cost_center(items), "item_name"
    )
    sales = lines.select("transaction_id", "item_id", "gross_revenue")
    return join_dimension(sales, materialize(item_lookup), ["item_id"])


def same_cost_center_pairs(cost_center_lines: DataFrame) -> DataFrame:
    """Return the pairs with positive revenue whose items belong to the same cost center.

    Baskets are split by cost center first, so cross-center pairs are never generated.
    """
    return _positive_revenue_pairs(cost_center_lines, by=["cost_center"])


def pair_revenue_by_cost_center(pairs: DataFrame) -> DataFrame:
    """Format the result of ``same_cost_center_pairs`` as a report ranked by descending revenue."""
    order = [desc("total_revenue"), "first_basket", "item_a", "item_b"]
    ranked = assign_surrogate_key(pairs, order, "report_rank").drop("first_basket")
    return ranked.withColumnsRenamed({"item_a": "item1", "item_b": "item2"})


def item_revenue_in_multi(item_counts: DataFrame, items: DataFrame) -> DataFrame:
    """Rank the positive-revenue items from ``item_frequency_in_multi`` by descending revenue."""
    positive_revenue_items = filter_positive(item_counts, "total_revenue").join(
        item_cost_center(items), "item_name"
    )
    order = [desc("total_revenue"), "first_transaction_id", "item_name"]
    return assign_surrogate_key(positive_revenue_items, order, "report_rank").select(
        "report_rank", "item_name", "cost_center", "frequency", "total_revenue"
    )


def export_cost_center_pairs(commit: Commit, pairs: DataFrame) -> None:
    """Overwrite the CSV export of pairs per cost center."""
    commit.export(
        PAIR_EXPORT, sorted_report(pair_revenue_by_cost_center(pairs), ["report_rank"])
    )


def export_item_revenue(
    commit: Commit, item_counts: DataFrame, items: DataFrame
) -> None:
    """Overwrite the CSV export of item revenue."""
    report = item_revenue_in_multi(item_counts, items)
    commit.export(ITEM_EXPORT, sorted_report(report, ["report_rank"]))


def filter_positive_revenue(pair_counts: DataFrame) -> DataFrame:
    """Keep the pairs with positive revenue, returning ``gross_revenue`` as ``total_revenue``."""
    pairs = pair_counts.withColumn(
        "total_revenue", col("gross_revenue").cast(AMOUNT_TOTAL_TYPE)
    )
    return filter_positive(pairs.drop("gross_revenue"), "total_revenue")


def _positive_revenue_pairs(
    named_lines: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return filter_positive_revenue(
        pair_frequency(to_baskets(named_lines, "gross_revenue", by=by), by)
    )
