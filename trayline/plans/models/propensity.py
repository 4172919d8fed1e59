"""Propensity model for whether a food or snack order includes a beverage."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    hour,
    lit,
    month,
    sort_array,
)

from trayline.functions.menu import is_beverage
from trayline.functions.text import normalize_name
from trayline.operators.skew import join_dimension
from trayline.plans.models.logistic import fit_logistic, hash_feature
from trayline.plans.sites.checks import in_latest_days, timed_checks
from trayline.sources.scratch import materialize


def beverage_propensity(
    lines: DataFrame,
    items: DataFrame,
    checks: DataFrame,
    test_days: int = 90,
    l2_penalty: float = 5.0,
) -> DataFrame:
    """Predict beverage probability per order in the last ``test_days``, training on earlier orders.

    The model is a logistic regression on site, hour, month, day part and food categories. Beverage
    lines are excluded from the features. ``l2_penalty`` is relative to the summed loss, so its
    effect decreases as the training set grows.
    """
    is_test = in_latest_days(checks, test_days)
    orders = materialize(
        _build_order_features(lines, items, checks).withColumn("is_test", is_test)
    )
    test_df = orders.filter("is_test")

    # Group identical examples into one weighted row so training cost does not scale with sales.
    label = col("has_beverage").cast("double").alias("label")
    train_df = materialize(
        orders.filter("NOT is_test").groupBy("traits", label).count()
    )
    total_weight = train_df.agg(F.sum("count")).first()[0]
    if not total_weight:
        return test_df.select(
            "transaction_id", "has_beverage", lit(0.5).alias("probability")
        )

    vectorizer, model = fit_logistic(
        train_df, l2_penalty / total_weight, family="binomial", weightCol="count"
    )
    return model.transform(vectorizer.transform(test_df)).select(
        "transaction_id",
        "has_beverage",
        vector_to_array("probability")[1].alias("probability"),
    )


def _build_order_features(
    lines: DataFrame, items: DataFrame, checks: DataFrame
) -> DataFrame:
    """Build the ``traits`` feature array for each timestamped check with a non-beverage item."""
    category_feature = _encode_feature(
        "kind", col("category"), normalize_name(col("sub_category"))
    )
    foods = items.filter(~is_beverage()).select(
        "item_id", category_feature.alias("kind")
    )
    order_categories = join_dimension(lines, foods, ["item_id"]).groupBy(
        "transaction_id"
    )
    order_categories = order_categories.agg(
        sort_array(collect_set("kind")).alias("kinds")
    )
    context_features = array(
        _encode_feature("site", col("cost_center")),
        _encode_feature("hour", hour("sold_at")),
        _encode_feature("month", month("sale_date")),
        _encode_feature("day part", col("day_part")),
    )
    return (
        timed_checks(checks)
        .join(order_categories, "transaction_id")
        .withColumn("traits", concat(context_features, "kinds"))
        .select("transaction_id", "has_beverage", "sale_date", "traits")
    )


def _encode_feature(name: str, *values: Column) -> Column:
    """Hash a named feature into a fixed set of buckets, bounding the feature count per check."""
    return hash_feature(lit(name), *values)
