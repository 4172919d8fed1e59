"""Analyze the menu as a co-occurrence graph, with edges between items that share a basket."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from trayline.operators.cover import greedy_cover
from trayline.operators.graph import symmetrize_edges, connected_components, page_rank
from trayline.operators.pairs import pair_frequency
from trayline.plans.baskets.contents import basket_count, to_baskets
from trayline.session import run_concurrently
from trayline.sources.scratch import create_local_dataframe, materialize

_COVER_SCHEMA = """
    pick_number int, item_name string, new_baskets bigint, reached_baskets bigint,
    reached_share double
"""


def item_centrality(named_lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank for each co-occurring item, weighting edges by shared basket count."""
    edges = pair_frequency(to_baskets(named_lines)).select(
        "item_a", "item_b", "frequency"
    )
    return page_rank(edges.toDF("a", "b", "weight"), damping).withColumnRenamed(
        "node", "item_name"
    )


def item_clusters(
    named_lines: DataFrame,
    min_frequency: int = 2,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Cluster items into connected components of the co-occurrence graph.

    Two items are linked if they share at least ``min_frequency`` baskets and their basket sets have
    a Jaccard similarity of at least ``min_jaccard``. A cluster is named after its smallest item name.
    """
    baskets = to_baskets(named_lines)
    item_counts = materialize(baskets.item_counts())
    pairs = pair_frequency(
        baskets.keep_items(item_counts.filter(col("baskets") >= min_frequency))
    )
    union_size = col("with_a") + col("with_b") - col("frequency")
    edges = materialize(
        pairs.filter(col("frequency") >= min_frequency)
        .join(item_counts.toDF("item_a", "with_a"), "item_a")
        .join(item_counts.toDF("item_b", "with_b"), "item_b")
        .filter(
            col("frequency") * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select(col("item_a").alias("a"), col("item_b").alias("b"))
    )
    non_root_nodes = connected_components(edges).toDF("item_name", "root")
    degrees = symmetrize_edges(edges).groupBy("a").count().toDF("item_name", "links")
    non_root_counts = (
        non_root_nodes.groupBy("root").count().toDF("cluster_name", "followers")
    )
    return (
        item_counts.select(col("item").alias("item_name"))
        .join(degrees, "item_name", "left")
        .join(non_root_nodes, "item_name", "left")
        .withColumn("cluster_name", coalesce("root", "item_name"))
        .join(non_root_counts, "cluster_name", "left")
        .select(
            "item_name",
            "cluster_name",
            (coalesce("followers", lit(0)) + 1).alias("cluster_size"),
            coalesce("links", lit(0)).alias("links"),
        )
    )


def core_menu_cover(named_lines: DataFrame, max_items: int = 10) -> DataFrame:
    """Greedily select the items that together cover the most baskets, with cumulative coverage."""
    spark = named_lines.sparkSession
    gains, total_baskets = run_concurrently(
        spark,
        lambda: greedy_cover(to_baskets(named_lines), max_items),
        lambda: basket_count(named_lines).first()[0],
    )
    rows, covered_baskets = [], 0
    for pick_number, (name, gain) in enumerate(gains.items(), start=1):
        covered_baskets += gain
        rows.append(
            (pick_number, name, gain, covered_baskets, covered_baskets / total_baskets)
        )
    return create_local_dataframe(spark, rows, _COVER_SCHEMA)
