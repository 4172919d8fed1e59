"""Price elasticity of demand, estimated from past price increases and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, regr_sxx, regr_sxy, regr_syy

from trayline.functions.money import ratio
from trayline.functions.times import month_start
from trayline.operators.frames import filter_positive
from trayline.operators.ranking import modal_value
from trayline.operators.skew import join_dimension
from trayline.plans.sites.checks import join_checks, timed_checks
from trayline.sources.scratch import materialize


def price_elasticity(
    lines: DataFrame, items: DataFrame, checks: DataFrame
) -> DataFrame:
    """Estimate elasticity per category by regressing items' monthly log sales share on log price.

    Using an item's share of its site's lines controls for site traffic, and item fixed effects
    control for popularity. The slope then has a closed form in the within-item sums of squares.
    """
    stats = price_regression_stats(lines, items, checks)
    return stats.withColumn("elasticity", ratio("sxy", "sxx")).drop("sxx", "sxy", "syy")


def price_regression_stats(
    lines: DataFrame, items: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return per-category sums of squares and cross-products of log price (x) and log share (y)."""
    paid_lines = join_checks(
        filter_positive(lines, "gross_revenue"), timed_checks(checks)
    )
    with_month = paid_lines.withColumn("month", month_start(col("sale_date")))
    item_months = modal_value(
        with_month, ["item_id", "month"], "gross_revenue", "month_price"
    ).join(
        items.select("item_id", "item_cost_center", "category", "sub_category"),
        "item_id",
    )
    item_months = materialize(item_months)
    site_month_key = ["item_cost_center", "month"]
    traffic = materialize(
        item_months.groupBy(*site_month_key).agg(F.sum("row_count").alias("site_lines"))
    )
    repriced_items = (
        join_dimension(item_months, traffic, site_month_key)
        .withColumns(
            {"x": log("month_price"), "y": log(ratio("row_count", "site_lines"))}
        )
        .groupBy("category", "sub_category", "item_id")
        .agg(
            count("*").alias("cells"),
            regr_sxy("y", "x").alias("sxy"),
            regr_sxx("y", "x").alias("sxx"),
            regr_syy("y", "x").alias("syy"),
            (F.min("month_price") < F.max("month_price")).alias("repriced"),
        )
        .filter("repriced")
    )
    return repriced_items.groupBy("category", "sub_category").agg(
        count("*").alias("item_count"),
        F.sum("cells").alias("cell_count"),
        *(F.sum(name).alias(name) for name in ("sxx", "sxy", "syy")),
    )
