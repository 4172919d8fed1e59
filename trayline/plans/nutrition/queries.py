"""Nutrition queries over a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.grades import FALLBACK_GRADE
from trayline.plans.cleaning.lines import dedupe_lines, parse_lines
from trayline.plans.nutrition import log, price_plan, wellness
from trayline.plans.nutrition.graders import (
    URL_SETTING,
    Grader,
    HostedModelGrader,
    keyword_grader,
)
from trayline.plans.star.dimensions import numbered_items, priced_sales
from trayline.sources.inputs import Inputs
from trayline.sources.store import open_store


def validate_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged response, returning its grade or the fallback C with a reason.

    One row per request. Only a single letter from A to E is valid, ignoring case and padding.
    """
    return log.validate_grades(Inputs(spark, data_dir).grade_replies)


def logged_item_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's current grade from the log and the agreement among its responses.

    One row per requested item. The grade comes from the latest valid response; a low
    ``agreeing_calls`` count indicates that it should be reviewed.
    """
    return log.logged_item_grades(Inputs(spark, data_dir).grade_replies)


def regrade_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold items without a valid grade, so that only those are resubmitted.

    One row per item, showing whether it was never requested or never received a valid response,
    along with its revenue for prioritization.
    """
    sales = priced_sales(_landed_lines(spark, data_dir))
    return log.regrade_backlog(sales, Inputs(spark, data_dir).grade_replies)


def healthy_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of healthy and unhealthy items per site and category.

    Prices are weighted by sales; A and B count as healthy, D and E as unhealthy. The target is a
    ``price_ratio`` below 1.
    """
    inputs = Inputs(spark, data_dir)
    return wellness.healthy_price_gap(inputs.booked_lines, _graded_items(inputs))


def nutrition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's monthly sales by nutrition grade.

    One row per site, month and grade, for tracking shifts towards healthier food and their effect
    on profit.
    """
    inputs = Inputs(spark, data_dir)
    return wellness.nutrition_mix(
        inputs.booked_lines, _graded_items(inputs), inputs.booked_checks
    )


def healthier_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a popular healthy alternative to each unhealthy item, at the same price or less.

    One row per sold item of grade D or E, with the change in profit if a customer switched. The
    swap is null where the site has no such item in that category.
    """
    inputs = Inputs(spark, data_dir)
    return wellness.healthier_swaps(inputs.booked_lines, _graded_items(inputs))


def wellness_price_plan(
    spark: SparkSession, data_dir: str, **limits: object
) -> DataFrame:
    """Recommend prices that discount healthy items while increasing each site's profit.

    One row per sold item, with its measured and applied elasticities and its current, expected and
    pessimistic profit.
    ``limits`` may override any field of ``PriceLimits``.
    """
    inputs = Inputs(spark, data_dir)
    return price_plan.wellness_price_plan(
        inputs.booked_lines,
        _graded_items(inputs),
        inputs.booked_checks,
        price_plan.PriceLimits(**limits),
    )


def _landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(dedupe_lines(Inputs(spark, data_dir).pos_lines))


def _items_to_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_items(_landed_lines(spark, data_dir)).select(
        "item_id", *log.GRADE_KEY
    )


def _graded_items(inputs: Inputs) -> DataFrame:
    return log.attach_grades(inputs.booked_items, inputs.grade_replies)
