"""Column expressions for prices, margins and profit. Amounts are decimals, so sums are exact."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, try_divide, when

AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_TOTAL_TYPE = "decimal(28,2)"
MARGIN_TYPE = "decimal(5,4)"
ESTIMATE_TYPE = "decimal(24,6)"
ESTIMATE_TOTAL_TYPE = "decimal(34,6)"

Margins = Mapping[str, Decimal | float]

# Profit as a share of revenue, by margin group.
DEFAULT_MARGINS: Margins = {"Beverage": 0.6, "Food": 0.4, "Snacks": 0.3}


def map_margin(margin_group: Column, margins: Margins = DEFAULT_MARGINS) -> Column:
    """Look up a group's margin by exact match. Return null for an unknown group."""
    margin = lit(None).cast(MARGIN_TYPE)
    for group, rate in margins.items():
        margin = when(
            margin_group == group, lit(str(rate)).cast(MARGIN_TYPE)
        ).otherwise(margin)
    return margin


def item_cost(amount: Column, margin: Column) -> Column:
    """Estimate the cost from a price or revenue amount and its profit margin."""
    return (amount * (1 - margin)).cast(ESTIMATE_TYPE)


def line_profit(revenue: Column, margin: Column) -> tuple[Column, Column]:
    """Return the estimated cost and profit, which sum to the revenue."""
    return item_cost(revenue, margin), (revenue * margin).cast(ESTIMATE_TYPE)


def infer_quantity(revenue: Column, price: Column) -> Column:
    """Infer units sold as revenue / price, rounded half to even.

    The result is negative for refunds, and 0 if the price is null or zero.
    """
    # Decimal division is slow, so skip it when the revenue equals the unit price.
    is_one_unit = (revenue == price) & (price != 0)
    units = when(is_one_unit, 1).otherwise(
        bround(try_divide(revenue, price)).cast("bigint")
    )
    return coalesce(units, lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    operands = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(*(col.cast("double") for col in operands))
