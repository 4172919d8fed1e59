"""Mine frequent itemsets up to a given size, summing a measure over their baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from trayline.operators.baskets import Baskets
from trayline.operators.skew import (
    aggregate_high_cardinality,
    broadcast_if_small,
    fits_hash_aggregate,
)
from trayline.sources.scratch import materialize, release


def frequent_itemsets(baskets: Baskets, min_support: int, max_size: int) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items that occur in at least ``min_support`` baskets.

    Returns the sorted ``items``, their ``frequency`` and the ``total`` of the baskets' only measure.

    Itemsets grow one item at a time, as in the Eclat algorithm (Zaki, 2000). Within a basket, two
    frequent itemsets that share all but their last item form one candidate. The cost of a large
    basket therefore scales with its frequent itemsets, not with all its subsets. Items are encoded
    as integers until the final step, so candidates stay small regardless of item name length.
    """
    (measure,) = baskets.measures
    key = baskets.key
    freq_items = baskets.item_counts().filter(col("baskets") >= min_support)
    freq_items = materialize(
        freq_items.select("item", monotonically_increasing_id().alias("_code"))
    )
    pairs = (
        baskets.keep_items(freq_items)
        .with_measures(freq_items, ["item"])
        .basket_pairs()
    )
    encoded = {side: col(side).withField("item", col(side)["_code"]) for side in "ab"}
    pairs = pairs.withColumns({**encoded, "stem": array(), "stem_total": lit(0)})

    def aggregate_candidates(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("stem", "item").agg(
            count("*").alias("frequency"),
            F.sum(col("stem_total") + col(measure)).alias("total"),
        )

    levels, to_release = [], ()
    item_count = prefix_count = freq_items.count()
    for size in range(2, max_size + 1):
        candidates = materialize(
            pairs.select(
                *key,
                concat("stem", array("a.item")).alias("stem"),
                (col("stem_total") + col("a")[measure]).alias("stem_total"),
                "b.item",
                col("b")[measure].alias(measure),
            )
        )
        release(*to_release)
        to_release = (candidates,)
        if fits_hash_aggregate(prefix_count * item_count):
            counts = aggregate_candidates(candidates)
        else:
            counts = aggregate_high_cardinality(
                candidates, ["stem", "item"], aggregate_candidates
            )
        levels.append(materialize(counts.filter(col("frequency") >= min_support)))
        if size < max_size:
            freq_itemsets = broadcast_if_small(levels[-1])
            prefix_count = levels[-1].count()
            frequent = candidates.join(freq_itemsets, ["stem", "item"], "left_semi")
            prefix_key = [*key, "stem", "stem_total"]
            grouped = Baskets.from_lines(
                frequent, prefix_key, "item", [measure], baskets.limit
            )
            pairs = grouped.basket_pairs()

    release(*to_release)
    return _decode_itemsets(reduce(DataFrame.unionByName, levels), freq_items)


def _decode_itemsets(itemsets: DataFrame, item_codes: DataFrame) -> DataFrame:
    encoded = itemsets.select(
        concat("stem", array("item")).alias("_codes"), "frequency", "total"
    )
    return (
        encoded.withColumn("_code", explode("_codes"))
        .join(broadcast_if_small(item_codes), "_code")
        .groupBy(*encoded.columns)
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "frequency", "total")
    )
