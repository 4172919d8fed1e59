"""Sales, traffic and growth metrics per site.

All window functions run over rows pre-aggregated by site and period, so partition size depends on
the number of sites and periods rather than on sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    hour,
    lead,
    lit,
    month,
    percentile_approx,
    row_number,
    sequence,
    when,
    year,
)

from trayline.functions.aggregates import total
from trayline.functions.money import AMOUNT_TOTAL_TYPE, ratio
from trayline.functions.times import iso_weekday, month_start
from trayline.operators.numbering import assign_surrogate_key
from trayline.plans.sites.checks import site_checks, aggregate_sales_by, with_totals


def site_comparison(checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each site's revenue, average check, lines per check, revenue share and rank."""
    site_totals = (
        with_totals(site_checks(checks), lines)
        .groupBy("cost_center")
        .agg(
            count("*").alias("check_count"),
            F.sum("check_lines").alias("line_count"),
            total("check_total").alias("revenue"),
        )
    )
    ranked = assign_surrogate_key(
        site_totals, [desc("revenue"), "cost_center"], "place"
    )
    return ranked.withColumns(
        {
            "check_average": ratio("revenue", "check_count"),
            "items_per_check": ratio("line_count", "check_count"),
            "revenue_share": ratio("revenue", ranked.agg(F.sum("revenue")).scalar()),
            "revenue_rank": F.min("place")
            .over(Window.partitionBy("revenue"))
            .cast("int"),
        }
    ).drop("place")


def site_monthly_growth(checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each site's month-over-month and year-over-year revenue growth."""
    monthly = aggregate_sales_by(
        checks, lines, month_start(col("sold_at")).alias("sale_month")
    )
    month_index = year("sale_month") * 12 + month("sale_month")
    month_window = Window.partitionBy("cost_center").orderBy(month_index)

    def growth_rate(lag_months: int) -> Column:
        baseline = F.max("revenue").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return when(baseline > 0, ratio(col("revenue") - baseline, baseline))

    return monthly.withColumns(
        {"month_growth": growth_rate(1), "year_growth": growth_rate(12)}
    )


def hourly_traffic(checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Count checks per site, weekday and hour, averaged over the days the site was open."""
    hourly = aggregate_sales_by(
        checks, lines, "sale_date", hour("sold_at").alias("hour_of_day")
    )
    opening_hour = F.min("hour_of_day").over(
        Window.partitionBy("cost_center", "sale_date")
    )
    traffic = (
        hourly.withColumn("opens_day", col("hour_of_day") == opening_hour)
        .groupBy(
            "cost_center",
            iso_weekday(col("sale_date")).alias("iso_weekday"),
            "hour_of_day",
        )
        .agg(
            F.sum("check_count").alias("check_count"),
            total("revenue").alias("revenue"),
            count_if("opens_day").alias("days_opened"),
        )
    )
    weekday_window = Window.partitionBy("cost_center", "iso_weekday")
    open_days = F.sum("days_opened").over(weekday_window)
    rank_window = weekday_window.orderBy(desc("check_count"), "hour_of_day")
    return traffic.withColumns(
        {
            "open_days": open_days,
            "checks_per_day": ratio("check_count", open_days),
            "is_peak": row_number().over(rank_window) == 1,
        }
    ).drop("days_opened")


def daily_revenue_trend(checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each site's gap-filled daily revenue with 7-day and 28-day moving averages."""
    window = Window.partitionBy("cost_center").orderBy("sale_date")
    # Fill date gaps by exploding each trading day into one row per day until the next one.
    gap_days = coalesce(
        datediff(lead("sale_date").over(window), "sale_date") - 1, lit(0)
    )
    has_sales = col("offset") == 0
    daily = (
        aggregate_sales_by(checks, lines, "sale_date")
        .withColumn("idle_days", gap_days)
        .withColumn("offset", explode(sequence(lit(0), "idle_days")))
        .select(
            "cost_center",
            date_add("sale_date", "offset").alias("sale_date"),
            when(has_sales, col("check_count")).otherwise(0).alias("check_count"),
            when(has_sales, col("revenue"))
            .otherwise(0)
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("revenue"),
        )
    )

    def moving_average(num_days: int) -> Column:
        revenue = F.sum("revenue").over(window.rowsBetween(1 - num_days, 0))
        return when(
            row_number().over(window) >= num_days, ratio(revenue, lit(num_days))
        )

    return daily.withColumns(
        {"average_7": moving_average(7), "average_28": moving_average(28)}
    )


def check_quantiles(
    checks: DataFrame, lines: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Approximate the median, 90th and 99th percentile of check totals per site and day part.

    Uses mergeable sketches with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = percentile_approx("check_total", [0.5, 0.9, 0.99], accuracy)
    return (
        with_totals(site_checks(checks), lines)
        .groupBy("cost_center", "day_part")
        .agg(
            count("*").alias("check_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
        )
    )
