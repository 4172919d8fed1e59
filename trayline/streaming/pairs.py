"""Count item pairs incrementally, including for baskets that span multiple micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from trayline.operators.skew import distinct_rows
from trayline.plans.baskets.contents import to_baskets, join_item_names
from trayline.sources.scratch import materialize
from trayline.sources.store import (
    Commit,
    partition_by_id_range,
    materialize_distinct_keys,
)
from trayline.streaming.runner import accumulate, commit_each_batch

BASKET_ITEMS = "basket_items"
PAIR_COUNTS = "pair_counts"

_PAIR_PARTITION_EXPR = "pmod(hash(item_a), 16)"


def start_pair_counts_stream(
    lines: DataFrame, items: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``pair_counts``: the basket count and lowest transaction ID per pair of item names.

    ``basket_items`` stores the items in each basket. A micro-batch reads only the affected baskets
    and pairs each basket's new item names with each other and with its existing ones.
    """

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        batch_items = join_item_names(batch, items).select(
            "transaction_id", "item_name"
        )
        incoming = distinct_rows(batch_items, ranged=True)
        incoming = commit.append(
            BASKET_ITEMS, incoming, partition_by_id_range("transaction_id"), ranged=True
        )
        basket_items = incoming.withColumn("earlier", lit(0))
        if BASKET_ITEMS in commit.store:
            basket_keys = materialize_distinct_keys(incoming, "transaction_id")
            existing = materialize(
                commit.store.lookup(BASKET_ITEMS, basket_keys, sized=True)
            )
            basket_items = basket_items.unionByName(
                existing.withColumn("earlier", lit(1))
            )
        baskets = to_baskets(basket_items, "earlier")
        is_new = col("earlier") == 0
        pairs_of_new_items = baskets.transform(
            lambda df: df.filter(is_new)
        ).basket_pairs()
        new_pairs = pairs_of_new_items.unionByName(baskets.pairs_across(is_new)).select(
            col("a.item").alias("item_a"),
            col("b.item").alias("item_b"),
            lit(1).alias("frequency"),
            col("transaction_id").alias("first_transaction_id"),
        )
        aggregations = {
            "frequency": F.sum("frequency"),
            "first_transaction_id": F.min("first_transaction_id"),
        }
        accumulate(
            commit,
            PAIR_COUNTS,
            new_pairs,
            ["item_a", "item_b"],
            aggregations,
            _PAIR_PARTITION_EXPR,
        )

    return commit_each_batch(lines, output, write_batch, interval)
