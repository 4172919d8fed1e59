"""Daily revenue forecast per site using day-of-week seasonality, and its backtest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from trayline.functions.aggregates import total
from trayline.functions.money import ratio
from trayline.operators.frames import fill_defaults
from trayline.plans.sites.checks import latest_sale_date, aggregate_sales_by
from trayline.sources.scratch import materialize

# Exponential decay half-lives for a site's revenue level and its day-of-week seasonality.
LEVEL_HALF_LIFE_WEEKS = 4
PATTERN_HALF_LIFE_WEEKS = 52

_DAYS_PER_WEEK = 7


def revenue_forecast(
    checks: DataFrame, lines: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Backtest the last ``horizon_days``, returning actual, baseline and forecast revenue per site.

    The seasonal naive baseline repeats the week before the holdout period. The forecast also uses
    only data from before that period.
    """
    start_date = date_sub(latest_sale_date(checks), horizon_days - 1)
    daily_sales = materialize(aggregate_sales_by(checks, lines, "sale_date"))
    actuals = daily_sales.select(
        "cost_center", "sale_date", col("revenue").alias("actual")
    )
    forecasts = forecast_days(daily_sales, start_date, horizon_days)
    backtest = fill_defaults(
        forecasts.join(actuals, ["cost_center", "sale_date"], "left"), {"actual": 0}
    )
    return backtest.select("cost_center", "sale_date", "actual", "baseline", "forecast")


def revenue_outlook(
    checks: DataFrame, lines: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast each site's revenue for the ``horizon_days`` after the latest check."""
    start_date = date_add(latest_sale_date(checks), 1)
    daily_sales = aggregate_sales_by(checks, lines, "sale_date")
    return forecast_days(daily_sales, start_date, horizon_days).drop("baseline")


def forecast_days(
    daily_sales: DataFrame, start_date: Column, horizon_days: int
) -> DataFrame:
    """Compute each site's forecast and baseline from ``start_date``, using only earlier sales.

    A day's forecast is the site's weekly level times that weekday's share of weekly revenue. The
    level tracks recent weeks closely, while the shares need a longer half-life to be stable. Weeks
    in which a site was closed are excluded from both.
    """
    days_before = datediff(start_date, "sale_date")
    history = daily_sales.filter(days_before > 0).withColumns(
        {
            "age": floor((days_before - 1) / _DAYS_PER_WEEK),
            "weekday": pmod(-days_before, lit(_DAYS_PER_WEEK)),
        }
    )
    weekday_totals = [
        total(when(col("weekday") == day, col("revenue")))
        for day in range(_DAYS_PER_WEEK)
    ]
    weekly_sales = history.groupBy("cost_center", "age").agg(
        total("revenue").alias("week"), array(*weekday_totals).alias("days")
    )
    latest_week_age = F.min("age").over(Window.partitionBy("cost_center"))
    weekly_sales = weekly_sales.withColumn("lag", col("age") - latest_week_age)

    def ewma(value: Column, half_life: int) -> Column:
        weight = F.pow(lit(0.5), col("lag") / half_life)
        return ratio(F.sum(weight * value), F.sum(weight))

    level = ewma(col("week"), LEVEL_HALF_LIFE_WEEKS)
    scale = ratio(level, ewma(col("week"), PATTERN_HALF_LIFE_WEEKS))
    weekday_means = [
        ewma(col("days")[day], PATTERN_HALF_LIFE_WEEKS) for day in range(_DAYS_PER_WEEK)
    ]
    site_profiles = weekly_sales.groupBy("cost_center").agg(
        scale.alias("scale"),
        array(*weekday_means).alias("usual_days"),
        F.max(when(col("age") == 0, col("days"))).alias("last_days"),
    )
    weekday = col("ahead") % _DAYS_PER_WEEK
    day_offset = explode(sequence(lit(0), lit(horizon_days - 1)))
    forecasts = site_profiles.withColumn("ahead", day_offset).select(
        "cost_center",
        date_add(start_date, "ahead").alias("sale_date"),
        col("last_days")[weekday].alias("baseline"),
        greatest(col("usual_days")[weekday] * col("scale"), lit(0.0)).alias("forecast"),
    )
    return fill_defaults(forecasts, {"baseline": 0})
