"""The category and item dimensions.

POS exports contain only line totals. An item's unit price is inferred as the mode of its line
totals, and its cost is derived from its category's margin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, min_by, struct, when

from trayline.functions.aggregates import total
from trayline.functions.money import DEFAULT_MARGINS, Margins, item_cost, map_margin
from trayline.functions.text import fold_accents
from trayline.operators.frames import conform_schema, fill_defaults, filter_positive
from trayline.operators.numbering import assign_surrogate_key
from trayline.operators.ranking import modal_value
from trayline.plans.nutrition.log import attach_grades
from trayline.sources import schemas

ITEM_KEY = ("item_name", "item_group", "category", "sub_category", "item_cost_center")
CATEGORY_KEY = ("cat_level1", "cat_level2", "cat_cost_center")


def dim_categories(sheet: DataFrame, margins: Margins = DEFAULT_MARGINS) -> DataFrame:
    """Build the category dimension by mapping each sheet row's margin group to a margin."""
    with_margin = sheet.withColumn("margin", map_margin(col("margin_group"), margins))
    return conform_schema(with_margin, schemas.DIM_CATEGORIES)


def duplicate_category_keys(categories: DataFrame) -> DataFrame:
    """Return duplicate category keys, the id used for each, and whether their margins differ."""
    return (
        categories.dropna(subset=list(CATEGORY_KEY))
        .groupBy(*CATEGORY_KEY)
        .agg(
            count("*").alias("listings"),
            F.min("category_id").alias("used_category_id"),
            (count_distinct(struct("margin")) > 1).alias("margins_differ"),
        )
        .filter("listings > 1")
    )


def priced_sales(lines: DataFrame) -> DataFrame:
    """Return cleaned lines usable for price inference: positive revenue and a non-null category."""
    paid_lines = filter_positive(lines, "gross_revenue").filter("category IS NOT NULL")
    return paid_lines.withColumnRenamed("cost_center", "item_cost_center")


def modal_price(lines: DataFrame) -> DataFrame:
    """Return the most frequent line total per item key, breaking ties by the lowest amount."""
    return modal_value(priced_sales(lines), ITEM_KEY, "gross_revenue", "price").drop(
        "row_count"
    )


def numbered_items(lines: DataFrame) -> DataFrame:
    """Assign surrogate keys to priced items, starting at 1 in item key order."""
    return assign_surrogate_key(modal_price(lines), ITEM_KEY, "item_id")


def attach_category_margin(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the key, id and margin of each item's category, or nulls if the sheet has no match.

    Categories are deduplicated by lowest id, so duplicate sheet rows cannot fan out the join.
    """
    deduped_categories = categories.groupBy(*CATEGORY_KEY).agg(
        F.min("category_id").alias("category_id"),
        min_by("margin", "category_id").alias("margin"),
    )
    join_key = ("category", "sub_category", "item_cost_center")
    join_conditions = [
        col(left) == col(right) for left, right in zip(join_key, CATEGORY_KEY)
    ]
    return items.join(deduped_categories, join_conditions, "left")


def costed_items(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Return numbered items with margin and unit cost, defaulting missing sheet values to 0."""
    items = attach_category_margin(numbered_items(lines), categories)
    costed = items.withColumn("est_cost", item_cost(col("price"), col("margin")))
    sheet_columns = (*CATEGORY_KEY, "category_id", "margin", "est_cost")
    return fill_defaults(costed, dict.fromkeys(sheet_columns, 0))


def dim_items(costed: DataFrame, grade_replies: DataFrame) -> DataFrame:
    """Build the item dimension from costed items and the grader's response log."""
    return conform_schema(attach_grades(costed, grade_replies), schemas.DIM_ITEMS)


def margin_gaps(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Report sales with no margin per category and site, with the reason the lookup failed."""
    category_sales = lines.groupBy(
        "category", "sub_category", col("cost_center").alias("item_cost_center")
    ).agg(count("*").alias("line_count"), total("gross_revenue").alias("revenue"))
    gaps = attach_category_margin(category_sales, categories).filter("margin IS NULL")

    def normalize_key(level1: str, level2: str, cost_center: str) -> dict[str, Column]:
        return {
            "_level1": fold_accents(col(level1)),
            "_level2": fold_accents(col(level2)),
            "cost_center": col(cost_center),
        }

    join_key = normalize_key(*CATEGORY_KEY)
    normalized = (
        categories.withColumns(join_key)
        .groupBy(*join_key)
        .agg(lit(True).alias("_near"))
    )
    reason = (
        when(col("category").isNull(), "no_category")
        .when(col("category_id").isNotNull(), "no_margin_group")
        .when(col("_near"), "accent_mismatch")
        .otherwise("unlisted")
    )
    return (
        gaps.withColumns(normalize_key("category", "sub_category", "item_cost_center"))
        .join(normalized, list(join_key), "left")
        .withColumn("reason", reason)
        .select(
            "category", "sub_category", "cost_center", "reason", "line_count", "revenue"
        )
    )
