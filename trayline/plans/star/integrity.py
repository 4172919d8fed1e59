"""Referential integrity and consistency checks for the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from trayline.functions.aggregates import total
from trayline.functions.menu import is_beverage
from trayline.operators.skew import join_dimension


def star_integrity(lines: DataFrame, items: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the number of rows checked and violations found for each rule.

    Lines are aggregated to one row per check and site before being joined to checks.
    """
    item_attributes = items.select(
        "item_id", "item_cost_center", is_beverage().alias("drink")
    )
    enriched = join_dimension(lines, item_attributes, ["item_id"], "left")
    line_groups = (
        enriched.groupBy("transaction_id", "item_cost_center")
        .count()
        .join(checks, "transaction_id", "left")
    )
    line_violations = _count_violations(
        line_groups,
        {
            "line_without_item": col("item_cost_center").isNull(),
            "line_without_check": col("check_id").isNull(),
            "site_mismatch": col("item_cost_center") != col("transaction_cost_center"),
        },
        weight=col("count"),
    )

    drink_counts = enriched.groupBy("transaction_id").agg(
        count_if("drink").alias("drinks")
    )
    check_violations = _count_violations(
        checks.join(drink_counts, "transaction_id", "left"),
        {
            "check_without_lines": col("drinks").isNull(),
            "check_without_time": col("sold_at").isNull(),
            "beverage_flag_mismatch": col("has_beverage")
            != (coalesce("drinks", lit(0)) > 0),
        },
        weight=lit(1),
    )

    item_violations = _count_violations(
        items.join(lines.groupBy("item_id").count(), "item_id", "left"),
        {
            "item_without_margin": col("margin") == 0,
            "item_never_sold": col("count").isNull(),
        },
        weight=lit(1),
    )
    return line_violations.unionByName(check_violations).unionByName(item_violations)


def _count_violations(
    df: DataFrame, rules: Mapping[str, Column], weight: Column
) -> DataFrame:
    counts = df.agg(
        total(weight, "bigint").alias("rows_checked"),
        *(
            total(when(violated, weight), "bigint").alias(rule)
            for rule, violated in rules.items()
        ),
    )
    by_rule = counts.unpivot("rows_checked", list(rules), "rule_name", "violations")
    return by_rule.select("rule_name", "rows_checked", "violations")
