"""Recommend prices that discount healthy items while increasing each site's profit.

Demand is modeled with a constant price elasticity per category. Estimates from historical price
changes are often noisy, so each is shrunk towards the pooled estimate, with more shrinkage for
noisier ones. Elasticities are capped at 0 so that no plan assumes higher prices increase demand.

Unhealthy items are raised towards their profit-maximizing price. Part of each site's gain funds the
largest affordable uniform discount on its healthy items.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from trayline.functions.aggregates import total
from trayline.functions.grades import HEALTHY_GRADES, UNHEALTHY_GRADES
from trayline.functions.money import AMOUNT_TYPE, ratio
from trayline.operators.frames import filter_positive
from trayline.plans.models.elasticity import price_regression_stats
from trayline.sources.scratch import materialize


@dataclass(frozen=True)
class PriceLimits:
    """Price change limits and the share of the profit gain reinvested in discounts.

    ``elasticity_spread`` is the prior standard deviation of the true category elasticities around
    the pooled elasticity. ``default_elasticity`` is the fallback when the data has no price
    changes.
    """

    max_rise_percent: int = 10
    max_cut_percent: int = 15
    reinvested_share: float = 0.8
    elasticity_spread: float = 0.3
    default_elasticity: float = -1.0


def wellness_price_plan(
    lines: DataFrame,
    graded: DataFrame,
    checks: DataFrame,
    limits: PriceLimits = PriceLimits(),
) -> DataFrame:
    """Recommend a price for each sold item and project its historical sales at that price.

    ``pessimistic_profit`` shifts the elasticity by two standard errors in the less profitable
    direction.
    """
    items = materialize(_estimate_demand(lines, graded, checks, limits))
    is_healthy = col("nutri_score").isin(*HEALTHY_GRADES)
    is_unhealthy = col("nutri_score").isin(*UNHEALTHY_GRADES)
    price = col("price")
    raised = col("raised_price")
    discounted = (price * (100 - col("cut_percent")) / 100).cast(AMOUNT_TYPE)

    gain = total(
        when(is_unhealthy, _projected_profit(raised) - _projected_profit(price)),
        "double",
    )
    cost = total(
        when(is_healthy, _projected_profit(price) - _projected_profit(discounted)),
        "double",
    )
    candidate_discounts = explode(sequence(lit(0), lit(limits.max_cut_percent)))
    max_discounts = (
        items.withColumn("cut_percent", candidate_discounts)
        .groupBy("cost_center", "cut_percent")
        .agg((cost <= gain * limits.reinvested_share).alias("affordable"))
        .filter("affordable OR cut_percent = 0")
        .groupBy("cost_center")
        .agg(F.max("cut_percent").alias("cut_percent"))
    )

    recommended = col("recommended_price")
    ci_bounds = [least(col("elasticity") + z * col("error"), lit(0.0)) for z in (-2, 2)]
    return (
        items.join(max_discounts, "cost_center")
        .withColumn(
            "recommended_price",
            when(is_healthy, discounted).when(is_unhealthy, raised).otherwise(price),
        )
        .select(
            "cost_center",
            "item_id",
            "item_name",
            "category",
            "nutri_score",
            "measured_elasticity",
            "elasticity",
            "price",
            "recommended_price",
            "units",
            _projected_units(recommended).alias("expected_units"),
            _projected_profit(price).alias("profit"),
            _projected_profit(recommended).alias("expected_profit"),
            least(
                *(_projected_profit(recommended, bound) for bound in ci_bounds)
            ).alias("pessimistic_profit"),
        )
    )


def _estimate_demand(
    lines: DataFrame, graded: DataFrame, checks: DataFrame, limits: PriceLimits
) -> DataFrame:
    """Estimate net units, unit cost, elasticity and the optimal capped price rise per sold item."""
    sales = lines.groupBy("item_id").agg(F.sum("gross_revenue").alias("sales"))
    # A margin of 0 means unknown; impute it with the category average.
    avg_margins = filter_positive(graded, "margin").groupBy("category")
    avg_margins = avg_margins.agg(avg("margin").alias("usual_margin"))
    margin = coalesce(nullif("margin", lit(0)), "usual_margin", lit(0)).cast("double")

    regression_stats = materialize(price_regression_stats(lines, graded, checks))
    items = (
        graded.join(sales, "item_id")
        .join(avg_margins, "category", "left")
        .join(regression_stats, ["category", "sub_category"], "left")
        .select(
            col("item_cost_center").alias("cost_center"),
            "item_id",
            "item_name",
            "category",
            "nutri_score",
            "price",
            greatest(ratio("sales", "price"), lit(0.0)).alias("units"),
            (col("price") * (1 - margin)).alias("unit_cost"),
            *_estimate_elasticities(regression_stats, limits),
        )
    )

    price = col("price")
    elasticity = col("elasticity")
    max_price = floor(price * (100 + limits.max_rise_percent) / 100, 2)
    optimal_price = when(
        elasticity < -1, col("unit_cost") * elasticity / (1 + elasticity)
    )
    clamped_price = _clamp(
        floor(optimal_price.try_cast("decimal(30,6)"), 2), price, max_price
    )
    return items.withColumn("raised_price", clamped_price.cast(AMOUNT_TYPE))


def _estimate_elasticities(
    regression_stats: DataFrame, limits: PriceLimits
) -> list[Column]:
    """Return a category's measured elasticity, its shrinkage estimate and that estimate's error."""
    residual_ss = F.sum(col("syy") - col("sxy") * ratio("sxy", "sxx"))
    residual_dof = F.sum(col("cell_count") - col("item_count") - 1)
    pooled, residual_var = regression_stats.agg(
        ratio(F.sum("sxy"), F.sum("sxx")),
        greatest(ratio(residual_ss, residual_dof), lit(0.0)),
    ).first()
    pooled = limits.default_elasticity if pooled is None else pooled
    weight = zeroifnull(
        ratio("sxx", col("sxx") + residual_var / limits.elasticity_spread**2)
    )
    measured = ratio("sxy", "sxx")
    shrunk = weight * zeroifnull(measured) + (1 - weight) * pooled
    return [
        measured.alias("measured_elasticity"),
        least(shrunk, lit(0.0)).alias("elasticity"),
        (limits.elasticity_spread * sqrt(1 - weight)).alias("error"),
    ]


def _clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to the bounds, treating null as positive infinity."""
    return greatest(low, least(value, high))


def _projected_units(price: Column, elasticity: Column | str = "elasticity") -> Column:
    return col("units") * F.pow(coalesce(ratio(price, "price"), lit(1.0)), elasticity)


def _projected_profit(price: Column, elasticity: Column | str = "elasticity") -> Column:
    return _projected_units(price, elasticity) * (price - col("unit_cost"))
