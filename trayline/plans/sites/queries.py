"""Site queries over the archived star schema in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.sites import growth, mix, trade
from trayline.sources.inputs import Inputs


def site_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sites by revenue, average check and items per check.

    One row per site, over all its checks, with its revenue share and rank.
    """
    inputs = Inputs(spark, data_dir)
    return trade.site_comparison(inputs.booked_checks, inputs.booked_lines)


def site_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's month-over-month and year-over-year revenue growth.

    One row per site and month with a check. Growth is null if the baseline month is missing or its
    revenue is not positive.
    """
    inputs = Inputs(spark, data_dir)
    return trade.site_monthly_growth(inputs.booked_checks, inputs.booked_lines)


def growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each site's year-over-year revenue change into price, mix, volume and range.

    One row per site and month with paid sales in both years. The range effect covers items that
    were added or discontinued. The four effects sum exactly to the change.
    """
    inputs = Inputs(spark, data_dir)
    return growth.growth_drivers(
        inputs.booked_lines, inputs.booked_items, inputs.booked_checks
    )


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's traffic by weekday and hour, for planning staffing and opening times.

    One row per site, weekday and hour with a check. Averages are over the days the site was open,
    and ``is_peak`` marks each weekday's busiest hour.
    """
    inputs = Inputs(spark, data_dir)
    return trade.hourly_traffic(inputs.booked_checks, inputs.booked_lines)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily revenue with 7-day and 28-day moving averages.

    One row per site and date from its first check to its last, with gaps zero-filled so that charts
    show closures. An average is null until its window is full.
    """
    inputs = Inputs(spark, data_dir)
    return trade.daily_revenue_trend(inputs.booked_checks, inputs.booked_lines)


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and upper percentiles of check totals.

    One row per site and day part. Unlike the mean, the percentiles are robust to outliers such as
    catering orders.
    """
    inputs = Inputs(spark, data_dir)
    return trade.check_quantiles(inputs.booked_checks, inputs.booked_lines)


def day_part_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's sales by day part and category.

    One row per site, day part and category, with its share of lines and revenue, for inventory
    planning.
    """
    inputs = Inputs(spark, data_dir)
    return mix.day_part_product_mix(
        inputs.booked_lines, inputs.booked_items, inputs.booked_checks
    )


def category_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly seasonal index relative to its annual average.

    One row per category and month of the year, over all years and sites. A ``seasonal_index`` of
    1.2 means revenue per trading day is 20% above average.
    """
    inputs = Inputs(spark, data_dir)
    return mix.category_seasonality(
        inputs.booked_lines, inputs.booked_items, inputs.booked_checks
    )


def profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, estimated cost and profit from sub-category to grand total.

    ``depth`` is 0 for the grand total, 1 for a site, 2 for a category within it and 3 for a
    sub-category. Every depth sums to the same totals.
    """
    inputs = Inputs(spark, data_dir)
    return mix.profit_rollup(inputs.booked_lines, inputs.booked_items)


def beverage_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each food item's beverage attach rate with its site's overall rate.

    One row per site and item name. Beverages have the highest margin, so rows flagged
    ``below_site`` are the best candidates for a promotion.
    """
    inputs = Inputs(spark, data_dir)
    return mix.beverage_attach_rate(
        inputs.booked_lines, inputs.booked_items, inputs.booked_checks
    )
