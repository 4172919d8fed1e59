"""Product mix and profitability by site, category, day part and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    grouping_id,
    inline,
    month,
    struct,
    when,
)

from trayline.functions.aggregates import total
from trayline.functions.menu import is_beverage
from trayline.functions.money import (
    AMOUNT_TOTAL_TYPE,
    ESTIMATE_TOTAL_TYPE,
    infer_quantity,
    ratio,
)
from trayline.plans.baskets.contents import to_baskets, join_item_names
from trayline.plans.sites.checks import site_checks, timed_checks
from trayline.sources.scratch import materialize

_CATEGORY_COLUMNS = ("category", "sub_category")


def day_part_product_mix(
    lines: DataFrame, items: DataFrame, checks: DataFrame
) -> DataFrame:
    """Aggregate lines, checks and revenue per category, with shares per site and day part."""
    mix = (
        _categories_per_check(lines, items)
        .join(site_checks(checks), "transaction_id")
        .groupBy("cost_center", "day_part", *_CATEGORY_COLUMNS)
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("check_count"),
            total("sales").alias("revenue"),
        )
    )
    day_part_window = Window.partitionBy("cost_center", "day_part")
    return mix.withColumns(
        {
            "line_share": ratio(
                "line_count", F.sum("line_count").over(day_part_window)
            ),
            "revenue_share": ratio("revenue", F.sum("revenue").over(day_part_window)),
        }
    )


def category_seasonality(
    lines: DataFrame, items: DataFrame, checks: DataFrame
) -> DataFrame:
    """Compare each category's revenue per trading day in each month with its annual average."""
    daily = materialize(
        _categories_per_check(lines, items)
        .join(timed_checks(checks), "transaction_id")
        .groupBy(*_CATEGORY_COLUMNS, "sale_date")
        .agg(F.sum("sales").alias("sales"))
    ).withColumn("month_of_year", month("sale_date"))
    months = daily.groupBy("month_of_year").agg(
        count_distinct("sale_date").alias("trading_days")
    )
    # The collected array has at most 12 entries, one per month.
    calendar = months.agg(
        collect_list(struct("month_of_year", "trading_days"))
    ).scalar()

    by_month = [
        total(when(col("month_of_year") == m, col("sales"))) for m in range(1, 13)
    ]
    category_sales = daily.groupBy(*_CATEGORY_COLUMNS).agg(
        array(*by_month).alias("by_month"), total("sales").alias("all_sales")
    )
    total_days = F.sum("trading_days").over(Window.partitionBy(*_CATEGORY_COLUMNS))
    revenue = element_at("by_month", col("month_of_year"))
    daily_revenue = ratio(revenue, "trading_days")
    return (
        category_sales.withColumn("calendar", calendar)
        .select("*", inline("calendar"))
        .select(
            *_CATEGORY_COLUMNS,
            "month_of_year",
            "trading_days",
            revenue.alias("revenue"),
            daily_revenue.alias("daily_revenue"),
            ratio(daily_revenue, ratio("all_sales", total_days)).alias(
                "seasonal_index"
            ),
        )
    )


def profit_rollup(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up units, revenue, cost and profit by site, category and sub-category.

    Lines are pre-aggregated by item and amount, so the decimal arithmetic runs once per group
    rather than once per line.
    """
    levels = ("cost_center", *_CATEGORY_COLUMNS)
    sales = (col("gross_revenue") * col("count")).cast(AMOUNT_TOTAL_TYPE)
    profit = sales * col("margin")
    units = infer_quantity(col("gross_revenue"), col("price")) * col("count")
    depth = (len(levels) - bit_count(grouping_id())).cast("int")
    return (
        lines.groupBy("item_id", "gross_revenue")
        .count()
        .join(items.withColumnRenamed("item_cost_center", "cost_center"), "item_id")
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.sum("count").alias("line_count"),
            F.sum(units).alias("units"),
            total(sales).alias("revenue"),
            total(sales - profit, ESTIMATE_TOTAL_TYPE).alias("est_cost"),
            total(profit, ESTIMATE_TOTAL_TYPE).alias("est_profit"),
        )
        .select(
            "depth", *levels, "line_count", "units", "revenue", "est_cost", "est_profit"
        )
    )


def beverage_attach_rate(
    lines: DataFrame, items: DataFrame, checks: DataFrame
) -> DataFrame:
    """Compute the share of checks with the POS beverage flag set, per site and food item."""
    flags = site_checks(checks).select("transaction_id", "cost_center", "has_beverage")
    food_lines = join_item_names(lines, items.filter(~is_beverage()))
    baskets = to_baskets(food_lines, label_rows=flags.count()).labelled(flags)
    check_count = count("*")
    with_beverage = count_if("has_beverage")
    item_rates = (
        baskets.members()
        .groupBy("cost_center", col("item").alias("item_name"))
        .agg(
            check_count.alias("check_count"),
            with_beverage.alias("with_beverage"),
            ratio(with_beverage, check_count).alias("attach_rate"),
        )
    )
    site_rates = (
        baskets.transform(lambda df: df.select(*flags.columns).distinct())
        .members()
        .groupBy("cost_center")
        .agg(ratio(with_beverage, check_count).alias("site_rate"))
    )
    is_below_site_rate = col("attach_rate") < col("site_rate")
    return item_rates.join(site_rates, "cost_center").withColumn(
        "below_site", is_below_site_rate
    )


def _categories_per_check(lines: DataFrame, items: DataFrame) -> DataFrame:
    return (
        join_item_names(lines, items, *_CATEGORY_COLUMNS)
        .groupBy("transaction_id", *_CATEGORY_COLUMNS)
        .agg(count("*").alias("lines"), F.sum("gross_revenue").alias("sales"))
    )
