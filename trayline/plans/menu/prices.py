"""Price comparisons across sites and over time, inferred from deduplicated sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, struct

from trayline.functions.money import ratio
from trayline.functions.times import month_start
from trayline.operators.frames import filter_positive
from trayline.operators.ranking import modal_value

_ITEM_SITE_KEY = ("item_name", "cost_center")


def cross_site_prices(deduped_lines: DataFrame) -> DataFrame:
    """Return the min and max modal price, with their sites, for items sold at multiple sites."""
    paid_lines = filter_positive(deduped_lines, "gross_revenue")
    return (
        modal_value(paid_lines, _ITEM_SITE_KEY, "gross_revenue", "price")
        .groupBy("item_name")
        .agg(
            count("*").alias("centers"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.min(struct("price", "cost_center"))["cost_center"].alias(
                "cheapest_center"
            ),
            F.min(struct(-col("price"), "cost_center"))["cost_center"].alias(
                "dearest_center"
            ),
        )
        .filter("centers > 1")
        .withColumn("spread", ratio(col("max_price") - col("min_price"), "min_price"))
    )


def item_price_history(deduped_lines: DataFrame) -> DataFrame:
    """Return price validity periods per item and site. Months without sales do not end a period."""
    paid_lines = filter_positive(deduped_lines, "gross_revenue")
    with_month = paid_lines.withColumn("valid_from", month_start(col("sale_date")))
    monthly_prices = modal_value(
        with_month, [*_ITEM_SITE_KEY, "valid_from"], "gross_revenue", "price"
    )

    window = Window.partitionBy(*_ITEM_SITE_KEY).orderBy("valid_from")
    price_changed = ~col("price").eqNullSafe(lag("price").over(window))
    periods = (
        monthly_prices.withColumn("changed", price_changed)
        .withColumn("period", count_if("changed").over(window))
        .groupBy(*_ITEM_SITE_KEY, "period", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("row_count").alias("line_count"),
        )
    )
    valid_to = lead("valid_from").over(window).alias("valid_to")
    return periods.select(
        *_ITEM_SITE_KEY, "valid_from", valid_to, "price", "line_count"
    )
