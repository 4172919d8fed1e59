"""Model queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.baskets.contents import join_item_names
from trayline.plans.models import (
    add_ons,
    elasticity,
    forecast,
    local_grader,
    propensity,
    segments,
)
from trayline.plans.nutrition.queries import regrade_backlog
from trayline.sources.inputs import Inputs
from trayline.sources.scratch import materialize
from trayline.sources.store import open_store


def grade_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a local nutrition grader, and return its predictions with the logged grades.

    One row per item with a valid reply. Rows marked ``held_out`` are excluded from training, so
    they show how the model performs on unseen items.
    """
    store = open_store(spark, output)
    items = materialize(
        local_grader.labelled_items(Inputs(spark, data_dir).grade_replies)
    )
    model = local_grader.train_grader(items.filter("NOT held_out"))
    store.write_tables({local_grader.MODEL_TABLE: model})
    return local_grader.predict_grades(
        items, store.read_table(local_grader.MODEL_TABLE)
    )


def predicted_backlog_grades(
    spark: SparkSession, data_dir: str, model_store: str | None = None
) -> DataFrame:
    """Predict a grade locally for each sold item that the hosted model has not graded.

    Loads the model saved by ``grade_model`` from ``model_store`` if given; otherwise trains one on
    the full log.
    """
    if model_store:
        model = open_store(spark, model_store).read_table(local_grader.MODEL_TABLE)
    else:
        examples = local_grader.labelled_items(Inputs(spark, data_dir).grade_replies)
        model = local_grader.train_grader(materialize(examples))
    backlog = regrade_backlog(spark, data_dir).drop("reason", "calls")
    return local_grader.predict_grades(backlog, model)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a four-week forecast of each site's daily revenue.

    One row per site and day of the last four weeks, which are held out. The forecast should be
    closer to ``actual`` than the naive ``baseline``, which repeats the week before the holdout.
    """
    inputs = Inputs(spark, data_dir)
    return forecast.revenue_forecast(inputs.booked_checks, inputs.booked_lines)


def revenue_outlook(
    spark: SparkSession, data_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Forecast each site's daily revenue for the ``horizon_days`` after the latest sale date."""
    inputs = Inputs(spark, data_dir)
    return forecast.revenue_outlook(
        inputs.booked_checks, inputs.booked_lines, horizon_days
    )


def beverage_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recent food order's probability of including a beverage, to target promotions.

    One row per order in the last 90 days, scored by a model trained on earlier orders. The POS
    ``has_beverage`` flag is included for evaluation.
    """
    inputs = Inputs(spark, data_dir)
    return propensity.beverage_propensity(
        inputs.booked_lines, inputs.booked_items, inputs.booked_checks
    )


def basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster baskets into six segments by category mix.

    One row per basket, with its line count per category. Segment IDs are arbitrary; average the
    counts per segment to interpret them.
    """
    inputs = Inputs(spark, data_dir)
    return segments.basket_segments(inputs.booked_lines, inputs.booked_items)


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suggested add-ons for each recent basket, along with the one actually bought.

    One row per basket in the last 90 days with two or more distinct items. The cheapest item is
    held out, and a good model ranks it among its five suggestions.
    """
    inputs = Inputs(spark, data_dir)
    named_lines = join_item_names(inputs.booked_lines, inputs.booked_items)
    return add_ons.basket_completion(named_lines, inputs.booked_checks)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity from past price changes.

    One row per category. An elasticity of -0.5 means that a 1% price cut increased sales by 0.5%.
    Use it to validate the uplift assumed for discounts.
    """
    inputs = Inputs(spark, data_dir)
    return elasticity.price_elasticity(
        inputs.booked_lines, inputs.booked_items, inputs.booked_checks
    )
