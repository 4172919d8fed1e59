"""Basket analysis queries over a data directory. All but the last read the archived star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.operators import pairs
from trayline.plans.baskets import associations, combos, contents, network, revenue
from trayline.sources.inputs import Inputs
from trayline.sources.store import open_store


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each check's item names and classify the basket as solo or multi-line.

    One row per transaction that has a known item. Names are in line order and include duplicates.
    """
    return contents.build_baskets(_read_named_lines(spark, data_dir))


def multi_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of multi-line baskets, with item names, that underlie the pair reports."""
    return contents.multi_basket_lines(_read_named_lines(spark, data_dir))


def item_frequency_in_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each item appears in multi-line baskets, regardless of revenue."""
    return contents.item_frequency_in_multi(_read_named_lines(spark, data_dir))


def basket_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per item and multi-line basket, for report drill-downs."""
    return contents.basket_item_revenue(_read_named_lines(spark, data_dir))


def pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of every co-occurring item pair, regardless of revenue."""
    counts = pairs.pair_frequency(
        contents.to_baskets(_read_named_lines(spark, data_dir))
    )
    return counts.withColumnRenamed("first_basket", "first_transaction_id")


def top_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` item pairs most often bought together.

    One ranked row per pair. Each basket counts once regardless of item quantity, and ties are
    broken by first occurrence.
    """
    return contents.top_pairs(_read_named_lines(spark, data_dir), k)


def top_items_in_multi(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent items in multi-line baskets.

    One row per item name, ranked by the number of multi-line baskets that contain it. These items
    are good combo candidates.
    """
    return contents.top_items_in_multi(_read_named_lines(spark, data_dir), k)


def day_part_top_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top item pairs for each site and day part.

    Up to ``k`` ranked rows per selling site and day part, with the revenue of both items. Ranking
    by day part keeps lunch sales from driving breakfast offers.
    """
    checks = Inputs(spark, data_dir).booked_checks
    return contents.day_part_top_pairs(_read_named_lines(spark, data_dir), checks, k)


def relevant_solo_baskets(
    spark: SparkSession, data_dir: str, pair_count: int = 10
) -> DataFrame:
    """Return the solo baskets that were eligible for one of the top combos."""
    return combos.relevant_solo_baskets(
        *_read_named_lines_and_items(spark, data_dir), pair_count
    )


def solo_counts(spark: SparkSession, data_dir: str, pair_count: int = 10) -> DataFrame:
    """Count the solo sales of each item in a top pair, as the baseline for a combo offer.

    One row per such item name that appears as the only known line of at least one basket.
    """
    named_lines, _ = _read_named_lines_and_items(spark, data_dir)
    return combos.solo_counts(named_lines, pair_count)


def combo_lift(spark: SparkSession, data_dir: str, **assumptions: float) -> DataFrame:
    """Estimate the profit lift from converting solo buyers to combos of the most frequent pairs.

    One ranked row per pair, with the inputs to its lift. ``assumptions`` may override any field of
    ``Offer``; by default, half of the solo buyers add the other item at full price.
    """
    return combos.combo_lift(
        *_read_named_lines_and_items(spark, data_dir), combos.Offer(**assumptions)
    )


def combo_lift_total(
    spark: SparkSession, data_dir: str, **assumptions: float
) -> DataFrame:
    """Return the total profit lift across all top combos, or 0 if there are no pairs."""
    return combos.combo_lift_total(combo_lift(spark, data_dir, **assumptions))


def site_combo_lift(
    spark: SparkSession, data_dir: str, **assumptions: float
) -> DataFrame:
    """Estimate the combo profit lift separately for each cost center.

    One row per cost center and top pair, using only that center's baskets, prices and margins.
    ``site_lift`` is the total for the center.
    """
    return combos.site_combo_lift(
        *_read_lines_and_items(spark, data_dir), combos.Offer(**assumptions)
    )


def scenario_lift(
    spark: SparkSession, data_dir: str, **assumptions: object
) -> DataFrame:
    """Estimate the lift of 50 discounted combos at low, medium and high conversion rates.

    One row per scenario and pair. ``assumptions`` may override any field of ``Scenarios``: the pair
    counts, conversion rates, discount and volume uplift.
    """
    return combos.scenario_lift(
        *_read_named_lines_and_items(spark, data_dir), combos.Scenarios(**assumptions)
    )


def scenario_lift_totals(
    spark: SparkSession, data_dir: str, **assumptions: object
) -> DataFrame:
    """Return the total profit lift across all discounted combos for each scenario."""
    lift = scenario_lift(spark, data_dir, **assumptions)
    return combos.scenario_lift_totals(lift, combos.Scenarios(**assumptions))


def pair_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs with positive revenue, ranked by frequency.

    One row per pair, with no minimum count. Revenue covers both items in the baskets they share,
    so it is not additive across pairs.
    """
    return revenue.pair_revenue(_read_named_lines(spark, data_dir))


def cost_center_pair_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export pair revenue within each cost center as CSV for the dashboards, and read it back.

    One row per pair with positive revenue, highest revenue first. Each item name maps to the cost
    center of its highest item ID, regardless of where it was sold. The latest export is always at
    ``<output>/exports/cost_center_pairs``.
    """
    cost_center_lines = revenue.lines_with_cost_center(
        *_read_lines_and_items(spark, data_dir)
    )
    store = open_store(spark, output)
    with store.commit() as commit:
        revenue.export_cost_center_pairs(
            commit, revenue.same_cost_center_pairs(cost_center_lines)
        )
    return store.read_table(revenue.PAIR_EXPORT)


def item_revenue_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export item revenue in multi-line baskets as CSV for the dashboards, and read it back.

    One row per item name with positive revenue, highest revenue first. The latest export is always
    at ``<output>/exports/item_revenue``.
    """
    (named_lines, items), store = _read_named_lines_and_items(
        spark, data_dir
    ), open_store(spark, output)
    with store.commit() as commit:
        revenue.export_item_revenue(
            commit, contents.item_frequency_in_multi(named_lines), items
        )
    return store.read_table(revenue.ITEM_EXPORT)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for every co-purchase, and rank each item's add-ons.

    One row per pair and direction. A lift above 1 distinguishes associated items from items that
    co-occur only because both are popular.
    """
    return associations.association_rules(_read_named_lines(spark, data_dir))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs that appear in at least 1 in 500 baskets, without counting rare pairs.

    One row per pair. Use this when ``pair_frequency`` is too expensive. Callers should treat the
    counts as approximate, although the current implementation is exact.
    """
    return associations.heavy_pairs(*_read_lines_and_items(spark, data_dir))


def frequent_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets as candidates for meal offers beyond pairs.

    One row per set of two to four item names that appears in at least five baskets and at least
    1 in 2,000 baskets, with the revenue of those items in those baskets.
    """
    return associations.frequent_combos(_read_named_lines(spark, data_dir))


def item_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's centrality in the co-purchase graph.

    One row per item name that co-occurs with another. Scores are PageRank over shared baskets and
    sum to 1. Removing a high-scoring item from the menu puts other sales at risk.
    """
    return network.item_centrality(_read_named_lines(spark, data_dir))


def item_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items that sell together, to guide placement on menu boards and shelves.

    One row per item name in any basket. An item with no strong edge forms a singleton cluster.
    """
    return network.item_clusters(_read_named_lines(spark, data_dir))


def core_menu_cover(spark: SparkSession, data_dir: str, picks: int = 10) -> DataFrame:
    """Return a small set of items chosen to maximize basket coverage, in selection order.

    One row per selected item, with the baskets it newly covers. This shows how short a menu can be
    while still offering something to most customers.
    """
    return network.core_menu_cover(_read_named_lines(spark, data_dir), picks)


def _read_lines_and_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.booked_lines, inputs.booked_items


def _read_named_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return contents.join_item_names(*_read_lines_and_items(spark, data_dir))


def _read_named_lines_and_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines, items = _read_lines_and_items(spark, data_dir)
    return contents.join_item_names(lines, items), items
