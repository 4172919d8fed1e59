"""Greedy maximum coverage: select a small set of items that covers the most baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sort_array,
)

from trayline.operators.baskets import Baskets
from trayline.sources.scratch import materialize


def greedy_cover(baskets: Baskets, max_items: int) -> dict[str, int]:
    """Return up to ``max_items`` items in selection order, with counts of newly covered baskets.

    Each iteration selects the item in the most uncovered baskets, breaking ties by smallest item.
    The lines are shuffled once into distinct weighted itemsets. Each iteration then scans those
    itemsets and collects a single row.
    """
    items = sort_array(collect_list("item")).alias("items")
    item_sets = materialize(
        baskets.usual.groupBy(*baskets.key).agg(items).groupBy("items").count()
    )
    oversized = None if baskets.crowded is None else materialize(baskets.crowded)

    def get_uncovered(selected_items: list[str]) -> DataFrame:
        uncovered_sets = item_sets.filter(~arrays_overlap("items", lit(selected_items)))
        members = uncovered_sets.select(explode("items").alias("item"), "count")
        if oversized is None:
            return members
        covered = oversized.filter(col("item").isin(selected_items))
        uncovered_members = oversized.join(covered, list(baskets.key), "left_anti")
        return members.unionByName(
            uncovered_members.select("item", lit(1).alias("count"))
        )

    gains: dict[str, int] = {}
    while len(gains) < max_items:
        candidates = (
            get_uncovered(list(gains)).groupBy("item").agg(F.sum("count").alias("gain"))
        )
        best = candidates.orderBy(desc("gain"), "item").first()
        if best is None:
            break
        gains[best.item] = best.gain
    return gains
