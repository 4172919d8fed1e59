"""ABC classification and assortment gap analysis for each site's menu."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from trayline.functions.aggregates import total
from trayline.functions.money import ESTIMATE_TOTAL_TYPE, ratio
from trayline.operators.frames import filter_positive
from trayline.operators.numbering import assign_surrogate_key, with_preceding_aggregates
from trayline.operators.ranking import top_k
from trayline.operators.skew import join_dimension
from trayline.plans.baskets.contents import join_item_names
from trayline.session import run_concurrently
from trayline.sources.scratch import materialize

# An item gets the first class whose threshold exceeds the higher-ranked items' share of site profit.
ABC_SHARES = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def menu_abc(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Rank each site's items by profit and assign classes A to C, or D if profit is not positive."""
    sales = lines.groupBy("item_id").agg(
        count("*").alias("lines"), total("gross_revenue").alias("sales")
    )
    menu = materialize(
        items.join(sales, "item_id", "left")
        .groupBy(col("item_cost_center").alias("cost_center"), "item_name")
        .agg(
            total("lines", "bigint").alias("line_count"),
            total("sales").alias("revenue"),
            total(col("sales") * col("margin"), ESTIMATE_TOTAL_TYPE).alias(
                "est_profit"
            ),
        )
    )
    profit = col("est_profit")
    total_positive_profit = total(when(profit > 0, profit), ESTIMATE_TOTAL_TYPE).alias(
        "all_earned"
    )
    site_totals = materialize(menu.groupBy("cost_center").agg(total_positive_profit))
    order = [profit.desc(), "item_name"]
    ranked = with_preceding_aggregates(
        menu, ["cost_center"], order, F.sum, ahead=lit(1), earned=profit
    )
    preceding_profit = zeroifnull("earned").cast(ESTIMATE_TOTAL_TYPE)
    abc_class = when(profit <= 0, "D")
    for class_name, threshold in ABC_SHARES.items():
        abc_class = abc_class.when(
            preceding_profit < col("all_earned") * threshold, class_name
        )
    return join_dimension(ranked, site_totals, ["cost_center"]).select(
        *menu.columns,
        (zeroifnull("ahead") + 1).alias("profit_rank"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def menu_expansion_gaps(lines: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items each site does not sell, by expected revenue given its traffic.

    The ranking by revenue per check is the same for every site. A site that sells ``n`` items
    therefore only needs the top ``n + k`` of that global ranking, which avoids a full cross join.
    """
    site_items = items.withColumnRenamed("item_cost_center", "cost_center")
    paid_lines = join_item_names(
        filter_positive(lines, "gross_revenue"), site_items, "cost_center"
    )
    site_item_sales = paid_lines.groupBy("cost_center", "item_name").agg(
        F.sum("gross_revenue").alias("sales")
    )
    site_traffic = paid_lines.groupBy("cost_center").agg(
        count_distinct("transaction_id").alias("traffic")
    )
    site_item_sales, site_traffic = run_concurrently(
        lines.sparkSession,
        lambda: materialize(site_item_sales),
        lambda: materialize(site_traffic),
    )

    item_stats = (
        site_item_sales.join(site_traffic, "cost_center")
        .groupBy("item_name")
        .agg(
            count("*").alias("selling_centers"),
            total("sales").alias("revenue_elsewhere"),
            # Divide integer cents by integer check counts so equal rates compare equal as doubles.
            ratio(total("sales") * 100, F.sum("traffic")).alias("cents_per_check"),
        )
    )
    ranking = assign_surrogate_key(
        item_stats, [desc("cents_per_check"), "item_name"], "place"
    )
    candidates = (
        site_traffic.join(site_item_sales.groupBy("cost_center").count(), "cost_center")
        .withColumn("place", explode(sequence(lit(1), col("count") + k)))
        .join(ranking, "place")
    )
    gaps = candidates.join(site_item_sales, ["cost_center", "item_name"], "left_anti")
    return top_k(
        gaps, "cents_per_check", ["item_name"], k, "gap_rank", by=["cost_center"]
    ).select(
        "cost_center",
        "gap_rank",
        "item_name",
        "selling_centers",
        "revenue_elsewhere",
        (col("cents_per_check") * col("traffic") / 100).alias("expected_revenue"),
    )
