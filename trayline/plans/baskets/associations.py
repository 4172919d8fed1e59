"""Association rules, frequent pairs and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, size, zeroifnull

from trayline.functions.money import AMOUNT_TOTAL_TYPE
from trayline.operators.graph import symmetrize_edges
from trayline.operators.itemsets import frequent_itemsets
from trayline.operators.numbering import with_preceding_aggregates
from trayline.operators.pairs import pair_frequency
from trayline.plans.baskets.contents import basket_count, to_baskets, join_item_names
from trayline.session import run_concurrently
from trayline.sources.scratch import materialize


def association_rules(named_lines: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for each co-occurring item pair, in both directions.

    ``add_on_rank`` ranks each antecedent's rules by descending confidence.
    """
    baskets = to_baskets(named_lines)
    item_counts = baskets.item_counts()
    rules = (
        symmetrize_edges(pair_frequency(baskets), "item_a", "item_b")
        .join(item_counts.toDF("item_b", "with_consequent"), "item_b")
        .join(item_counts.toDF("item_a", "with_antecedent"), "item_a")
        .withColumn("all_baskets", basket_count(named_lines).scalar())
    )
    confidence = col("frequency") / col("with_antecedent")
    sort_cols = [desc("frequency"), "item_b"]
    return with_preceding_aggregates(
        rules, ["item_a"], sort_cols, F.sum, ahead=lit(1)
    ).select(
        col("item_a").alias("antecedent"),
        col("item_b").alias("consequent"),
        "frequency",
        (col("frequency") / col("all_baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (col("with_consequent") / col("all_baskets"))).alias("lift"),
        (zeroifnull("ahead") + 1).alias("add_on_rank"),
    )


def heavy_pairs(
    lines: DataFrame, items: DataFrame, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return the pairs found in at least ``min_support`` of all baskets, pruning infrequent items.

    An item name with fewer lines than that cannot be in such a pair, so it is dropped before the
    shuffle. The number of remaining names is at most the mean basket size divided by
    ``min_support``, regardless of data volume, so each task aggregates its pairs in memory. The
    counts are exact.
    """
    total_baskets = basket_count(join_item_names(lines, items)).first()[0]
    min_frequency = math.ceil(total_baskets * min_support)
    line_counts = (
        lines.groupBy("item_id")
        .count()
        .join(items.select("item_id", "item_name"), "item_id")
    )
    is_frequent = F.sum("count").over(Window.partitionBy("item_name")) >= min_frequency
    frequent_items = materialize(
        line_counts.withColumn("is_common", is_frequent).filter("is_common")
    )
    frequent_lines = join_item_names(lines, frequent_items)
    pairs = pair_frequency(to_baskets(frequent_lines)).filter(
        col("frequency") >= min_frequency
    )
    return pairs.select(
        "item_a",
        "item_b",
        col("frequency").alias("approx_frequency"),
        lit(total_baskets).cast("bigint").alias("basket_count"),
    )


def frequent_combos(
    named_lines: DataFrame,
    min_support: Fraction = Fraction(1, 2000),
    min_baskets: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Return the itemsets of size 2 to ``max_size`` that meet both thresholds, with revenue."""
    total_baskets, baskets = run_concurrently(
        named_lines.sparkSession,
        lambda: basket_count(named_lines).first()[0],
        lambda: to_baskets(named_lines, "gross_revenue"),
    )
    min_frequency = max(min_baskets, math.ceil(total_baskets * min_support))
    return frequent_itemsets(baskets, min_frequency, max_size).select(
        col("items").alias("item_names"),
        size("items").alias("combo_size"),
        "frequency",
        col("total").cast(AMOUNT_TOTAL_TYPE).alias("total_revenue"),
    )
