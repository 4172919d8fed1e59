"""Flat model queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.flat import model
from trayline.sources.inputs import Inputs
from trayline.sources.store import open_store


def flat_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw line, including duplicates, cleaned and numbered in source order.

    One row per raw row, for inspecting the data before any load rules apply. Text is not trimmed,
    and only times in HH:mm:ss format are parsed.
    """
    return model.flat_line_items(Inputs(spark, data_dir).pos_lines)


def flat_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each check from its raw lines, before deduplication.

    One row per check ID. Compare with ``fact_transactions`` to see how much duplicates inflate a
    check.
    """
    return model.flat_transactions(Inputs(spark, data_dir).pos_lines)


def item_price_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each item's sale amounts, to help identify promotions, multi-unit sales and errors.

    One row per distinct item, category, amount and site, including zeros, refunds and nulls.
    """
    return model.item_price_catalog(Inputs(spark, data_dir).pos_lines)


def category_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories that each site uses, as a starting point for the margin sheet.

    One row per site, top-level category and leaf category, with the source spelling preserved.
    """
    return model.category_catalog(Inputs(spark, data_dir).pos_lines)


def flat_model_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the four flat tables and return the row count and control total of each.

    One row per table. No rows are dropped, so the stored lines match the input's row count and
    revenue.
    """
    store = open_store(spark, output)
    model.load_flat_model(Inputs(spark, data_dir).pos_lines, store)
    return model.flat_summary(store)
