"""Join-based connected components and PageRank on undirected edge tables (``a``, ``b``)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from trayline.session import task_slots
from trayline.sources.scratch import materialize, release

# Broadcasting scores takes about 50 bytes per node.
MAX_BROADCAST_NODES = 1_000_000

_ARCS_PER_TASK = 5_000_000
_DEFAULT_MOMENTUM = 0.1
# PageRank materializes its scores and checks convergence after this many iterations.
_STEPS_PER_CHECK = 7


def symmetrize_edges(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return each edge in both directions, using a single pass over ``edges``."""
    arcs = array(struct(a, b), struct(col(b).alias(a), col(a).alias(b)))
    return edges.select(
        inline(arcs), *(name for name in edges.columns if name not in (a, b))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The number of
    iterations grows logarithmically with path length, and the edge count never increases.
    """
    links = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links = materialize(links.filter("node != root").distinct())
    while not _is_star_forest(links):
        large_star_links = materialize(_large_star(links))
        release(links)
        links = materialize(_small_star(large_star_links))
        release(large_star_links)
    return links


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute ``score``, ``partners`` (degree) and ``strength`` (total ``weight``) per ``node``.

    Converges once the relative change of every score under standard power iteration is at most
    ``tolerance``. Each iteration adds a momentum term, which is safe on an undirected graph and
    saves a third of the iterations, or two thirds if the graph mixes slowly.
    """
    arcs = symmetrize_edges(materialize(edges))
    nodes = materialize(
        arcs.groupBy(col("a").alias("node"))
        .agg(count("*").alias("partners"), F.sum("weight").alias("strength"))
        .withColumn("id", monotonically_increasing_id())
    )
    node_count, arc_count = (
        n or 1 for n in nodes.agg(count("*"), F.sum("partners")).first()
    )
    can_broadcast = node_count <= MAX_BROADCAST_NODES
    # Partition the arcs once. If the scores can be broadcast, iterations need no shuffle.
    task_count = max(task_slots(edges.sparkSession), arc_count // _ARCS_PER_TASK)
    transitions = (
        _transition_probabilities(arcs, nodes)
        .repartition(task_count, "target" if can_broadcast else "id")
        .persist()
    )

    def get_self_loop_value(column: str) -> Column:
        return F.max(when(col("id") == col("target"), col(column)))

    base_score = (1 - damping) / node_count + damping * F.sum(
        col("score") * col("share")
    )
    guaranteed_rate = damping / (1 + math.sqrt(1 - damping**2))
    scores = nodes.select("id").withColumns(
        dict.fromkeys(("score", "last"), lit(1 / node_count))
    )
    momentum, error = _DEFAULT_MOMENTUM, math.inf
    try:
        while error > tolerance:
            updates = [
                (
                    base_score + momentum * (base_score - get_self_loop_value("last"))
                ).alias("score"),
                get_self_loop_value("score").alias("last"),
                F.abs(1 - get_self_loop_value("score") / base_score).alias("error"),
            ]
            previous_scores = scores
            for _ in range(_STEPS_PER_CHECK):
                contribs = transitions.join(
                    broadcast(scores) if can_broadcast else scores, "id"
                )
                scores = (
                    contribs.groupBy("target")
                    .agg(*updates)
                    .withColumnRenamed("target", "id")
                )
            scores = materialize(scores)
            release(previous_scores)
            previous_error, error = error, scores.agg(F.max("error")).first()[0] or 0
            if error > previous_error * guaranteed_rate**_STEPS_PER_CHECK:
                momentum = guaranteed_rate**2
    finally:
        transitions.unpersist()
    return nodes.join(scores.select("id", "score"), "id").drop("id")


def _transition_probabilities(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability ``share`` from node ``id`` to ``target``.

    Each node gets a zero-weight self-loop, which exposes its previous score without an extra join.
    """
    sources = nodes.select(col("node").alias("a"), "id", "strength")
    targets = nodes.select(col("node").alias("b"), col("id").alias("target"))
    probability = (col("weight") / col("strength")).alias("share")
    transitions = (
        arcs.join(sources, "a").join(targets, "b").select("id", "target", probability)
    )
    return transitions.union(nodes.select("id", "id", lit(0.0)))


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    neighbors = symmetrize_edges(links, "node", "root").groupBy("node")
    nodes = neighbors.agg(F.min("root").alias("smallest"), count("*").alias("degree"))
    return nodes.filter("smallest < node AND degree > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = links.groupBy("node").agg(F.min("root").alias("smallest"))
    joined = links.join(min_neighbors.withColumnRenamed("node", "root"), "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    min_neighbors = links.groupBy("node").agg(F.min("root").alias("smallest"))
    child = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = links.join(min_neighbors, "node")
    return joined.select(child.alias("node"), col("smallest").alias("root")).distinct()
