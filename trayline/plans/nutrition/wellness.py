"""Pricing and sales analysis of healthy and unhealthy items.

Sites aim to price healthy food lower. ``graded`` is the item dimension with ``nutri_score``;
lines are always aggregated per item before being joined to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, when

from trayline.functions.aggregates import total
from trayline.functions.grades import HEALTHY_GRADES, UNHEALTHY_GRADES
from trayline.functions.money import (
    AMOUNT_TOTAL_TYPE,
    ESTIMATE_TYPE,
    ESTIMATE_TOTAL_TYPE,
    ratio,
)
from trayline.functions.times import month_start
from trayline.operators.frames import filter_positive
from trayline.operators.numbering import with_preceding_aggregates
from trayline.plans.sites.checks import join_checks, timed_checks


def healthy_price_gap(lines: DataFrame, graded: DataFrame) -> DataFrame:
    """Compute sales-weighted prices of healthy and unhealthy items per site and category."""
    counts, prices = [], []
    for label, grades in (("healthy", HEALTHY_GRADES), ("unhealthy", UNHEALTHY_GRADES)):
        weight = when(col("nutri_score").isin(*grades), col("line_count"))
        counts.append(total(weight, "bigint").alias(f"{label}_lines"))
        prices.append(
            ratio(F.sum(weight * col("price")), F.sum(weight)).alias(f"{label}_price")
        )
    return (
        _with_paid_line_count(graded, lines)
        .groupBy(col("item_cost_center").alias("cost_center"), "category")
        .agg(*counts, *prices)
        .withColumn("price_ratio", ratio("healthy_price", "unhealthy_price"))
    )


def nutrition_mix(lines: DataFrame, graded: DataFrame, checks: DataFrame) -> DataFrame:
    """Aggregate sales, profit and fallback (grade C) line counts per site, month and grade."""
    item_sales = (
        join_checks(lines, timed_checks(checks))
        .groupBy(
            "cost_center", month_start(col("sold_at")).alias("sale_month"), "item_id"
        )
        .agg(
            count("*").alias("lines"),
            F.sum("gross_revenue").cast(AMOUNT_TOTAL_TYPE).alias("sales"),
        )
    )
    mix = (
        item_sales.join(graded, "item_id")
        .groupBy("cost_center", "sale_month", "nutri_score")
        .agg(
            F.sum("lines").alias("line_count"),
            total(when(col("is_fallback"), col("lines")), "bigint").alias(
                "fallback_lines"
            ),
            total("sales").alias("revenue"),
            total(col("sales") * col("margin"), ESTIMATE_TOTAL_TYPE).alias(
                "est_profit"
            ),
        )
    )
    month_lines = F.sum("line_count").over(
        Window.partitionBy("cost_center", "sale_month")
    )
    return mix.withColumn("line_share", ratio("line_count", month_lines))


def healthier_swaps(lines: DataFrame, graded: DataFrame) -> DataFrame:
    """Find the best-selling healthy substitute for each unhealthy item sold.

    A swap has the same site and category, a different name, and an equal or lower price. To avoid a
    self-join, running maxima in ascending price order track the top candidate and a runner-up with
    a different name. The runner-up is the best candidate so far outranked by one with another name.
    """
    items = _with_paid_line_count(graded, lines)
    candidate = when(
        col("nutri_score").isin(*HEALTHY_GRADES),
        struct(
            "line_count", -col("item_id"), "item_id", "item_name", "price", "margin"
        ),
    )
    # Healthy items sort first on price ties, so they qualify as swaps for equally priced items.
    partition_by = ["item_cost_center", "category"]
    order_by = ["price", "nutri_score", "item_id"]
    leader = col("leader")
    outranked = when(
        candidate["item_name"] != leader["item_name"], least(candidate, leader)
    )
    ranked = with_preceding_aggregates(
        items, partition_by, order_by, F.max, leader=candidate
    )
    ranked = with_preceding_aggregates(
        ranked, partition_by, order_by, F.max, runner_up=outranked
    )

    swap = when(leader["item_name"] != col("item_name"), leader).otherwise(
        col("runner_up")
    )
    profit_change = swap["price"] * swap["margin"] - col("price") * col("margin")
    return ranked.filter(col("nutri_score").isin(*UNHEALTHY_GRADES)).select(
        "item_id",
        "item_name",
        "nutri_score",
        "price",
        "line_count",
        swap["item_id"].alias("swap_item_id"),
        swap["item_name"].alias("swap_name"),
        swap["price"].alias("swap_price"),
        profit_change.cast(ESTIMATE_TYPE).alias("profit_change"),
    )


def _with_paid_line_count(items: DataFrame, lines: DataFrame) -> DataFrame:
    paid_lines = filter_positive(lines, "gross_revenue")
    return items.join(
        paid_lines.groupBy("item_id").agg(count("*").alias("line_count")), "item_id"
    )
