"""Recost the archive with the current category margins, using only the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from trayline.functions.aggregates import total
from trayline.functions.money import ESTIMATE_TOTAL_TYPE
from trayline.functions.times import month_start
from trayline.operators.frames import fill_defaults
from trayline.operators.skew import join_dimension
from trayline.plans.sites.checks import site_checks
from trayline.plans.star.dimensions import attach_category_margin
from trayline.plans.star.facts import with_estimates
from trayline.sources import schemas
from trayline.sources.scratch import scratch_scope
from trayline.sources.store import TableStore

RECOSTED_ITEMS = "recosted_items"
RECOSTED_LINES = "recosted_lines"


def recost_archive(
    store: TableStore, lines: DataFrame, items: DataFrame, categories: DataFrame
) -> None:
    """Write all items with updated margins and all recosted line items in a single commit.

    IDs and prices are unchanged. Both tables retain the original margin as ``booked_margin``.
    """
    joined = attach_category_margin(
        items.withColumnRenamed("margin", "booked_margin"), categories
    )
    restated = fill_defaults(joined, {"margin": 0}).select(
        *items.columns, "booked_margin"
    )
    with scratch_scope(), store.commit() as commit:
        item_pricing = commit.replace(RECOSTED_ITEMS, restated)
        item_pricing = item_pricing.select(
            "item_id", "price", "margin", "booked_margin"
        )
        recosted = with_estimates(
            join_dimension(lines, item_pricing, ["item_id"], "left")
        )
        recosted = fill_defaults(recosted, {"booked_margin": 0})
        commit.replace(
            RECOSTED_LINES,
            recosted.select(*schemas.FACT_LINE_ITEMS.names, "booked_margin"),
        )


def profit_change(recosted_lines: DataFrame, checks: DataFrame) -> DataFrame:
    """Compare restated cost and profit with booked profit, by selling site and month.

    Lines are pre-aggregated per check before the join, so large checks do not cause skew.
    """
    line_metrics = {
        "line_count": lit(1),
        "changed_lines": (col("margin") != col("booked_margin")).cast("int"),
        "revenue": col("gross_revenue"),
        "old_profit": col("gross_revenue") * col("booked_margin"),
    }
    estimate_columns = ("est_cost", "est_profit", "old_profit")
    agg_exprs = [
        *(F.sum(name).alias(name) for name in ("line_count", "changed_lines")),
        total("revenue").alias("revenue"),
        *(total(name, ESTIMATE_TOTAL_TYPE).alias(name) for name in estimate_columns),
    ]
    profit_delta = (col("est_profit") - col("old_profit")).cast(ESTIMATE_TOTAL_TYPE)
    return (
        recosted_lines.withColumns(line_metrics)
        .groupBy("transaction_id")
        .agg(*agg_exprs)
        .join(site_checks(checks), "transaction_id", "left")
        .groupBy("cost_center", month_start(col("sold_at")).alias("sale_month"))
        .agg(*agg_exprs)
        .withColumn("profit_change", profit_delta)
    )
