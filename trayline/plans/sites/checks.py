"""Views of the check fact table shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit

from trayline.functions.aggregates import total
from trayline.operators.frames import fill_defaults
from trayline.operators.skew import skew_join
from trayline.plans.cleaning.lines import HOT_CHECK_ROW_THRESHOLD


def site_checks(checks: DataFrame) -> DataFrame:
    """Return checks with the selling site column renamed to ``cost_center``."""
    return checks.withColumnRenamed("transaction_cost_center", "cost_center")


def timed_checks(checks: DataFrame) -> DataFrame:
    """Return checks that have a timestamp, with ``cost_center`` and ``sale_date`` columns."""
    timestamped = site_checks(checks).filter("sold_at IS NOT NULL")
    return timestamped.withColumn("sale_date", col("sold_at").cast("date"))


def join_checks(lines: DataFrame, checks: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to their checks, handling skew so that no single check overloads a task."""
    return skew_join(lines, checks, ["transaction_id"], HOT_CHECK_ROW_THRESHOLD, how)


def with_totals(checks: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each check's ``check_total`` and ``check_lines``, both 0 for a check without lines.

    Lines are pre-aggregated so that very large checks do not skew the join.
    """
    totals = lines.groupBy("transaction_id").agg(
        total("gross_revenue").alias("check_total"), count("*").alias("check_lines")
    )
    joined = checks.join(totals, "transaction_id", "left")
    return fill_defaults(joined, {"check_total": 0, "check_lines": 0})


def aggregate_sales_by(
    checks: DataFrame, lines: DataFrame, *periods: Column | str
) -> DataFrame:
    """Aggregate ``check_count`` and ``revenue`` per site and period, skipping null timestamps."""
    return (
        with_totals(timed_checks(checks), lines)
        .groupBy("cost_center", *periods)
        .agg(count("*").alias("check_count"), total("check_total").alias("revenue"))
    )


def latest_sale_date(checks: DataFrame) -> Column:
    """Return the latest check date as a literal, or null if no check has a timestamp."""
    latest = checks.agg(F.max("sold_at").cast("date").cast("string")).first()[0]
    return lit(latest).cast("date")


def in_latest_days(checks: DataFrame, days: int) -> Column:
    """Test whether ``sale_date`` is within the ``days`` calendar days ending on the latest check."""
    return col("sale_date") > date_sub(latest_sale_date(checks), days)
