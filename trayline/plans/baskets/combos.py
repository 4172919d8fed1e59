"""Estimate the profit from offering the most frequent pairs as combos.

A combo targets customers who buy one of its two items alone. A fraction of them, the conversion
rate, is assumed to add the other item, with each conversion earning that item's unit profit.

``named_lines`` is the output of ``join_item_names`` and ``items`` is the item dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from trayline.functions.aggregates import total
from trayline.functions.money import ratio
from trayline.operators.pairs import most_frequent_pairs_and_singles
from trayline.plans.baskets.contents import (
    to_baskets,
    join_item_names,
    split_baskets,
    top_pairs,
)
from trayline.sources.scratch import materialize

# Fraction of solo buyers assumed to convert to the combo, by scenario.
CONVERSION_RATES = {"Low": 0.3, "Base": 0.5, "High": 0.8}


@dataclass(frozen=True)
class Offer:
    """Assumptions for a basic combo offer. ``discount_factor`` scales profit, not price."""

    pair_count: int = 10
    discount_factor: float = 1.0
    conversion_rate: float = 0.5


@dataclass(frozen=True)
class Scenarios:
    """Assumptions for a discounted combo offer.

    Solo buyers are counted only for items in the top ``solo_pair_count`` pairs; set it to
    ``pair_count`` to count them for every pair. ``discount_factor`` scales profit, not price.
    """

    pair_count: int = 50
    solo_pair_count: int = 10
    conversion_rates: Mapping[str, float] = field(default_factory=CONVERSION_RATES.copy)
    discount_factor: float = 0.85
    volume_uplift: float = 1.2


def item_unit_profit(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean price times mean margin per item name, weighting all listings equally."""
    mean_price, mean_margin = (
        ratio(F.sum(name), count(name)) for name in ("price", "margin")
    )
    return items.groupBy(*by, "item_name").agg(
        (mean_price * mean_margin).alias("unit_profit")
    )


def top_pair_items(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct item names in the ranked pairs, each with its ``best_rank``."""
    pair_items = pairs.withColumn("item_name", explode(array("item_a", "item_b")))
    return pair_items.groupBy(*by, "item_name").agg(
        F.min("pair_rank").alias("best_rank")
    )


def top_pairs_and_solo_sales(
    named_lines: DataFrame, k: int, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the ranked top pairs and the ``single_frequency`` of each item ever bought alone.

    Both results share one shuffle of the lines by basket.
    """
    baskets = to_baskets(named_lines.withColumn("lines", lit(1)), "lines", by=by)
    pairs, singles = most_frequent_pairs_and_singles(baskets, "lines", k, by)
    return pairs, singles.toDF(*by, "item_name", "single_frequency")


def solo_counts(named_lines: DataFrame, pair_count: int = 10) -> DataFrame:
    """Count how often each item in the most frequent pairs is bought alone."""
    pairs, solo_sales = top_pairs_and_solo_sales(named_lines, pair_count)
    return _filter_to_pair_items(solo_sales, pairs)


def relevant_solo_baskets(
    named_lines: DataFrame, items: DataFrame, pair_count: int = 10
) -> DataFrame:
    """Return the single-line baskets whose item is in one of the most frequent pairs."""
    _, solo_baskets = split_baskets(named_lines)
    pairs = top_pairs(named_lines, pair_count)
    pair_items = materialize(
        _filter_to_pair_items(items.select("item_id", "item_name"), pairs)
    )
    return solo_baskets.join(pair_items, "item_id").select(
        "transaction_id", "item_name"
    )


def combo_lift(
    named_lines: DataFrame, items: DataFrame, offer: Offer = Offer()
) -> DataFrame:
    """Estimate the incremental profit of each top pair, with the total as ``overall_lift``.

    ``lift_a`` comes from the solo buyers of ``item_a`` and ``lift_b`` from those of ``item_b``. An
    item's solo buyers are counted again for every pair it appears in.
    """
    pair = struct(
        "pair_rank",
        "item_a",
        "item_b",
        "frequency",
        "solo_a",
        "solo_b",
        "unit_profit_a",
        "unit_profit_b",
        "lift_a",
        "lift_b",
        "total_lift",
    )
    pairs = sort_array(collect_list(pair)).alias("pairs")
    aggregated = _offer_lift(named_lines, items, offer).agg(pairs, _overall_lift())
    return aggregated.select(inline("pairs"), "overall_lift")


def combo_lift_total(lift: DataFrame) -> DataFrame:
    """Return a single row with the total lift of all combos, or 0 if there are none."""
    return lift.agg(_overall_lift())


def site_combo_lift(
    lines: DataFrame, items: DataFrame, offer: Offer = Offer()
) -> DataFrame:
    """Compute ``combo_lift`` per cost center, considering only that center's items."""
    site_items = items.withColumnRenamed("item_cost_center", "cost_center")
    named_lines = join_item_names(lines, site_items, "cost_center")
    return _offer_lift(named_lines, site_items, offer, by=["cost_center"]).select(
        "cost_center",
        "pair_rank",
        "item_a",
        "item_b",
        "frequency",
        "solo_a",
        "solo_b",
        "total_lift",
        F.sum("total_lift").over(Window.partitionBy("cost_center")).alias("site_lift"),
    )


def scenario_lift(
    named_lines: DataFrame, items: DataFrame, scenarios: Scenarios = Scenarios()
) -> DataFrame:
    """Estimate incremental profit per discounted combo and scenario, with each scenario's total."""
    pairs, solo_sales = top_pairs_and_solo_sales(named_lines, scenarios.pair_count)
    return lift_by_scenario(pairs, solo_sales, items, scenarios)


def lift_by_scenario(
    pairs: DataFrame, solo_sales: DataFrame, items: DataFrame, scenarios: Scenarios
) -> DataFrame:
    """Compute ``scenario_lift`` from the output of ``top_pairs_and_solo_sales``."""
    pairs = attach_pair_inputs(
        pairs, solo_sales, items, scenarios.solo_pair_count, scenarios.discount_factor
    )
    rates = [
        struct(lit(name).alias("scenario"), lit(float(rate)).alias("conversion_rate"))
        for name, rate in scenarios.conversion_rates.items()
    ]
    pair_scenarios = pairs.select("*", inline(array(*rates)))
    return _with_lift(
        pair_scenarios, col("conversion_rate") * scenarios.volume_uplift
    ).select(
        "scenario",
        "pair_rank",
        "item_a",
        "item_b",
        "conversion_rate",
        "solo_a",
        "solo_b",
        "total_lift",
        F.sum("total_lift").over(Window.partitionBy("scenario")).alias("overall_lift"),
    )


def scenario_lift_totals(
    lift: DataFrame, scenarios: Scenarios = Scenarios()
) -> DataFrame:
    """Return one row per scenario with its overall lift, or 0 if there are no pairs."""

    def build_scenario_total(name: str) -> Column:
        overall_lift = total(when(col("scenario") == name, col("total_lift")), "double")
        return struct(lit(name).alias("scenario"), overall_lift.alias("overall_lift"))

    totals = array(*map(build_scenario_total, scenarios.conversion_rates))
    return lift.agg(totals.alias("totals")).select(inline("totals"))


def attach_pair_inputs(
    ranked_pairs: DataFrame,
    solo_sales: DataFrame,
    items: DataFrame,
    solo_pair_count: int,
    discount_factor: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each item's solo basket count and discounted unit profit to the ranked pairs.

    Pairs are exploded to one row per item and then regrouped, so that every input is read once.
    """
    join_keys = [*by, "item_name"]
    pair_items = (
        ranked_pairs.withColumn("item_name", explode(array("item_a", "item_b")))
        .withColumn(
            "best_rank", F.min("pair_rank").over(Window.partitionBy(*join_keys))
        )
        .join(item_unit_profit(items, by), join_keys)
        .join(solo_sales, join_keys, "left")
    )
    solo_count = when(col("best_rank") <= solo_pair_count, col("single_frequency"))
    inputs = {
        "solo": zeroifnull(solo_count),
        "unit_profit": col("unit_profit") * discount_factor,
    }
    pivot_exprs = (
        F.max(when(col("item_name") == col(f"item_{side}"), value)).alias(
            f"{name}_{side}"
        )
        for side in "ab"
        for name, value in inputs.items()
    )
    return pair_items.groupBy(*ranked_pairs.columns).agg(*pivot_exprs)


def _filter_to_pair_items(df: DataFrame, ranked_pairs: DataFrame) -> DataFrame:
    # Safe to broadcast: there are at most two item names per pair.
    item_names = broadcast(top_pair_items(ranked_pairs))
    return df.join(item_names, "item_name", "left_semi")


def _offer_lift(
    named_lines: DataFrame, items: DataFrame, offer: Offer, by: Sequence[str] = ()
) -> DataFrame:
    ranked_pairs, solo_sales = top_pairs_and_solo_sales(
        named_lines, offer.pair_count, by
    )
    pairs = attach_pair_inputs(
        ranked_pairs, solo_sales, items, offer.pair_count, offer.discount_factor, by
    )
    return _with_lift(pairs, lit(offer.conversion_rate))


def _overall_lift() -> Column:
    return total("total_lift", "double").alias("overall_lift")


def _with_lift(pairs: DataFrame, uptake_rate: Column) -> DataFrame:
    lift_a = col("solo_a") * col("unit_profit_b") * uptake_rate
    lift_b = col("solo_b") * col("unit_profit_a") * uptake_rate
    return pairs.withColumns(
        {"lift_a": lift_a, "lift_b": lift_b, "total_lift": lift_a + lift_b}
    )
