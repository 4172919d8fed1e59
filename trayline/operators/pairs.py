"""Count item pair co-occurrences across baskets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, zeroifnull

from trayline.operators.baskets import Baskets
from trayline.operators.partitioning import fits_one_task
from trayline.operators.ranking import top_k
from trayline.operators.skew import (
    aggregate_high_cardinality,
    broadcast_if_small,
    fits_hash_aggregate,
    is_small,
)
from trayline.sources.scratch import materialize


def pair_frequency(baskets: Baskets, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``by`` group and item pair, with ``item_a`` sorted before ``item_b``.

    ``frequency`` is the number of baskets containing both items, and ``first_basket`` is the
    minimum of their last key column. Each measure is summed over both items in those baskets.
    """
    return _count_pairs(baskets, by)


def most_frequent_pairs(baskets: Baskets, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most frequent pairs per group with their ``pair_rank``.

    Ties are broken by earliest basket. The result is exact without fully expanding oversized
    baskets: the regular baskets give a lower bound on the top ``k`` frequencies, so items in fewer
    baskets than that can be pruned. For large inputs, the regular baskets are pruned in the same
    way, using a bound from the top-selling items.
    """
    regular = replace(baskets, crowded=None)
    candidates = _find_candidate_items(baskets, k, by)
    if candidates is not None:
        flagged = regular.with_measures(candidates, [*by, "item"])
        regular = replace(
            regular, usual=flagged.usual.filter("_contends"), gathered=None
        )
    counts = _count_pairs(regular, by, candidates)
    return _select_top_pairs(
        counts if baskets.crowded is None else materialize(counts), baskets, k, by
    )


def most_frequent_pairs_and_singles(
    baskets: Baskets, lines: str, k: int, by: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return ``most_frequent_pairs`` without measures, and each item's solo ``frequency``.

    Both results share one shuffle by basket. ``lines`` names the measure holding an item's line
    count.
    """
    candidates = _find_candidate_items(baskets, k, by)
    if candidates is None:
        paired = baskets.pairing_singles(lines)
    else:
        flagged = baskets.with_measures(candidates, [*by, "item"])
        paired = flagged.pairing_singles(lines, "_contends")
    counts = _count_pairs(replace(paired, crowded=None, measures=()), by, candidates)
    if baskets.crowded is not None:
        counts = materialize(counts)
    is_single = col("item_a").eqNullSafe(col("item_b"))
    singles = counts.filter(is_single).select(
        *by, col("item_a").alias("item"), "frequency"
    )
    return (
        _select_top_pairs(
            counts.filter(~is_single), replace(baskets, measures=()), k, by
        ),
        singles,
    )


def as_pair_counts(
    pairs: DataFrame, baskets: Baskets, by: Sequence[str] = ()
) -> DataFrame:
    """Convert ``Baskets.basket_pairs`` rows to pair counts of 1, ready for aggregation."""
    return pairs.select(
        *by,
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        lit(1).alias("frequency"),
        col(baskets.key[-1]).alias("first_basket"),
        *((col("a")[name] + col("b")[name]).alias(name) for name in baskets.measures),
    )


def add_up_pairs(
    counts: DataFrame, measures: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial pair counts computed over disjoint sets of baskets."""
    return counts.groupBy(*by, "item_a", "item_b").agg(
        F.sum("frequency").alias("frequency"),
        F.min("first_basket").alias("first_basket"),
        *(F.sum(name).alias(name) for name in measures),
    )


def _count_pairs(
    baskets: Baskets, by: Sequence[str], candidates: DataFrame | None = None
) -> DataFrame:
    """Count pairs with map-side aggregation, unless their cardinality may be too high for a task.

    ``candidates`` lists the items being paired in each group, if only a subset is. In that case
    the small result is materialized to avoid re-sorting the lines each time it is used.
    """
    counts = as_pair_counts(baskets.basket_pairs(), baskets, by)
    merge_counts = partial(add_up_pairs, measures=baskets.measures, by=by)
    if not _has_few_pairs(baskets, by, candidates):
        return aggregate_high_cardinality(
            materialize(counts), [*by, "item_a", "item_b"], merge_counts
        )
    return (
        merge_counts(counts)
        if candidates is None
        else materialize(merge_counts(counts))
    )


def _has_few_pairs(
    baskets: Baskets, by: Sequence[str], candidates: DataFrame | None
) -> bool:
    """Return whether all possible pairs fit in one task's hash aggregate.

    Assumed to be true when ``baskets.lines`` is unavailable.
    """
    if baskets.lines is None or fits_hash_aggregate(
        baskets.line_count * baskets.limit // 2
    ):
        return True
    group_cols = [name for name in by if name in baskets.key]
    menu_sizes = (
        (
            _count_lines_per_item(baskets, group_cols)
            if candidates is None
            else candidates
        )
        .groupBy(*group_cols)
        .count()
    )
    return fits_hash_aggregate(
        menu_sizes.agg(expr("sum(count * (count + 1) DIV 2)")).first()[0] or 0
    )


def _find_candidate_items(
    baskets: Baskets, k: int, by: Sequence[str]
) -> DataFrame | None:
    """Return the items per group that could be in a top pair, or None to skip pruning.

    Pairs of a few top-selling items are counted first, over all regular baskets. The ``k``-th
    highest count is a lower bound on the top ``k`` frequencies, so items with fewer lines can be
    pruned. The bound scales with sales volume, so more sales do not produce more candidates.
    """
    if baskets.lines is None or baskets.labels or fits_one_task(baskets.line_count):
        return None
    line_counts = materialize(_count_lines_per_item(baskets, by))
    # This many items yield about 2 * k pairs.
    top_items = top_k(
        line_counts, "count", ["item"], math.isqrt(4 * max(k, 0)) + 1, "_rank", by
    )
    top_items = broadcast_if_small(materialize(top_items))
    top_item_rows = baskets.usual.join(top_items, [*by, "item"], "left_semi")
    top_item_baskets = Baskets(top_item_rows, None, baskets.limit, baskets.key)
    with_threshold = _with_frequency_threshold(
        line_counts, pair_frequency(top_item_baskets, by), k, by
    )
    candidates = materialize(
        with_threshold.filter("count >= _floor").select(*by, "item")
    )
    return (
        candidates.withColumn("_contends", lit(True)) if is_small(candidates) else None
    )


def _count_lines_per_item(baskets: Baskets, by: Sequence[str]) -> DataFrame:
    return baskets.lines.groupBy(*by, "item").count()


def _select_top_pairs(
    regular_counts: DataFrame, baskets: Baskets, k: int, by: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` pairs after adding counts from any oversized baskets."""
    if baskets.crowded is None:
        return _rank_pairs(regular_counts, k, by)

    with_threshold = _with_frequency_threshold(
        baskets.item_counts(by), regular_counts, k, by
    )
    infrequent_items = materialize(
        with_threshold.filter("baskets < _floor").select(*by, "item")
    )
    join_condition = [
        baskets.crowded[name].eqNullSafe(infrequent_items[name])
        for name in (*by, "item")
    ]
    pruned = replace(
        baskets,
        crowded=baskets.crowded.join(infrequent_items, join_condition, "left_anti"),
    )
    all_counts = regular_counts.unionByName(
        as_pair_counts(pruned.crowded_pairs(), baskets, by)
    )
    return _rank_pairs(add_up_pairs(all_counts, baskets.measures, by), k, by)


def _rank_pairs(counts: DataFrame, k: int, by: Sequence[str]) -> DataFrame:
    return top_k(
        counts, "frequency", ["first_basket", "item_a", "item_b"], k, "pair_rank", by
    )


def _with_frequency_threshold(
    items: DataFrame, counts: DataFrame, k: int, by: Sequence[str]
) -> DataFrame:
    """Add ``_floor``: the frequency of the group's ``k``-th pair, or 0 if it has fewer pairs."""
    thresholds = (
        _rank_pairs(counts, k, by)
        .filter(col("pair_rank") == k)
        .select(*by, "frequency")
    )
    if not by:
        return items.withColumn("_floor", zeroifnull(thresholds.scalar()))
    group_key = struct(*by).alias("_group")
    joined = items.select("*", group_key).join(
        thresholds.select(group_key, "frequency"), "_group", "left"
    )
    return joined.select(*items.columns, zeroifnull("frequency").alias("_floor"))
