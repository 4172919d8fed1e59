"""Top-level menu categories that get special handling in analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

BEVERAGE = "Beverage"
FOOD = "Food"
SNACKS = "Snacks"


def is_beverage(category_col: str = "category") -> Column:
    """Return whether the given category column marks the item as a beverage."""
    return col(category_col) == BEVERAGE
