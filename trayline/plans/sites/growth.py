"""Decompose each site's year-over-year revenue change into price, volume, mix and range effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lit,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)

from trayline.functions.aggregates import total
from trayline.functions.money import AMOUNT_TOTAL_TYPE, infer_quantity
from trayline.functions.times import month_start
from trayline.operators.frames import filter_positive
from trayline.operators.skew import join_dimension
from trayline.plans.sites.checks import join_checks, timed_checks

_SITE_MONTH_KEY = ("cost_center", "sale_month")


def growth_drivers(lines: DataFrame, items: DataFrame, checks: DataFrame) -> DataFrame:
    """Compute four additive revenue effects per site and month with sales in both years.

    Items with units in both months are like-for-like. Valuing their units at prior-year prices, per
    item and then pooled, separates price from mix and mix from volume. The remainder is range.
    """
    units = col("units")
    prior_units = col("prior_units")
    sales = col("sales")
    prior_sales = col("prior_sales")

    def sum_like_for_like(amount: Column, data_type: str = AMOUNT_TOTAL_TYPE) -> Column:
        return total(when((units > 0) & (prior_units > 0), amount), data_type)

    current = sum_like_for_like(sales)
    prior = sum_like_for_like(prior_sales)
    repriced = sum_like_for_like(
        _revenue_at_prior_prices(units, prior_sales, prior_units)
    )
    pooled = _revenue_at_prior_prices(
        sum_like_for_like(units, "long"), prior, sum_like_for_like(prior_units, "long")
    )
    metrics = {
        "revenue": total("sales"),
        "prior_revenue": total("prior_sales"),
        "price_effect": current - repriced,
        "mix_effect": repriced - pooled,
        "volume_effect": pooled - prior,
        "range_effect": (total("sales") - current) - (total("prior_sales") - prior),
    }
    return (
        _monthly_item_sales(lines, items, checks)
        .groupBy(*_SITE_MONTH_KEY)
        .agg(
            *(
                metric.cast(AMOUNT_TOTAL_TYPE).alias(name)
                for name, metric in metrics.items()
            )
        )
        .filter("revenue > 0 AND prior_revenue > 0")
    )


def _monthly_item_sales(
    lines: DataFrame, items: DataFrame, checks: DataFrame
) -> DataFrame:
    """Aggregate current and prior-year paid ``sales`` and ``units`` per site, month and item."""
    paid_lines = filter_positive(lines, "gross_revenue")
    priced_lines = join_dimension(
        paid_lines, items.select("item_id", "price"), ["item_id"]
    )
    units = infer_quantity(col("gross_revenue"), col("price"))
    monthly_sales = (
        join_checks(priced_lines, timed_checks(checks))
        .groupBy("cost_center", month_start(col("sale_date")).alias("month"), "item_id")
        .agg(F.sum("gross_revenue").alias("sales"), F.sum(units).alias("units"))
        .withColumn("lag", explode(lit([0, 12])))
        .withColumn("sale_month", add_months("month", "lag"))
    )
    return monthly_sales.groupBy(*_SITE_MONTH_KEY, "item_id").agg(
        *(
            F.max(when(col("lag") == lag, col(name))).alias(prefix + name)
            for lag, prefix in ((0, ""), (12, "prior_"))
            for name in ("sales", "units")
        )
    )


def _revenue_at_prior_prices(
    units: Column, prior_sales: Column, prior_units: Column
) -> Column:
    """Value units at prior prices, rounded half up to cents; integer math avoids double rounding."""
    cents = (prior_sales * 100).cast("decimal(22,0)") * units
    numerator = 2 * cents + prior_units
    denominator = 2 * prior_units
    rounded = try_divide(numerator - try_mod(numerator, denominator), denominator)
    return zeroifnull(rounded / 100).cast(AMOUNT_TOTAL_TYPE)
