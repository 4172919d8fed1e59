"""Segment baskets by category mix using k-means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log1p,
)

from trayline.functions.menu import BEVERAGE, FOOD, SNACKS
from trayline.plans.baskets.contents import join_item_names
from trayline.sources.scratch import materialize

_CATEGORY_BY_COLUMN = {
    "beverage_lines": BEVERAGE,
    "food_lines": FOOD,
    "snack_lines": SNACKS,
}
_COUNT_COLUMNS = (*_CATEGORY_BY_COLUMN, "other_lines")

Centroid = tuple[float, ...]


def basket_segments(
    lines: DataFrame, items: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Return each basket's line counts and ``segment``, using k-means on the log-scaled counts.

    A few hundred count vectors cover nearly all baskets, so k-means runs on the distinct vectors,
    weighted by basket count. Initialization uses the same weights, which keeps rare catering orders
    from getting their own segments, and is deterministic. Iterates until the centroids converge.
    """
    category = col("category")
    baskets = materialize(
        join_item_names(lines, items, "category")
        .groupBy("transaction_id")
        .agg(
            *(
                count_if(category == value).alias(name)
                for name, value in _CATEGORY_BY_COLUMN.items()
            ),
            count_if(~category.isin(*_CATEGORY_BY_COLUMN.values())).alias(
                "other_lines"
            ),
        )
    )
    points = materialize(baskets.groupBy(*_COUNT_COLUMNS).count())
    centroids = _init_centroids(points, num_segments)
    history = []
    while centroids not in history:
        history.append(centroids)
        centroids = _update_centroids(points, centroids)
    if centroids != history[-1]:
        raise ArithmeticError("The segments go round in a cycle instead of settling.")
    return baskets.withColumn("segment", _nearest_centroid(centroids))


def _init_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Pick the most frequent point, then repeatedly the one with the largest weighted error."""
    centroids: list[Centroid] = []
    while len(centroids) < k:
        error = col("count") * coalesce(
            array_min(_squared_distances(centroids)), lit(1)
        )
        next_centroid = (
            points.filter(error > 0)
            .orderBy(error.desc(), *_COUNT_COLUMNS)
            .select(*_feature_vector())
            .first()
        )
        if next_centroid is None:
            break
        centroids.append(tuple(next_centroid))
    return centroids


def _update_centroids(points: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Return each cluster's weighted mean, rounded so summation order can't prevent convergence."""
    means = (
        F.round(F.sum(feature * col("count")) / F.sum("count"), 9)
        for feature in _feature_vector()
    )
    centroid_rows = points.groupBy(_nearest_centroid(centroids)).agg(*means).collect()
    return [tuple(row[1:]) for row in sorted(centroid_rows)]


def _feature_vector() -> list[Column]:
    return [log1p(name) for name in _COUNT_COLUMNS]


def _squared_distances(centroids: list[Centroid]) -> Column:
    """Return the squared Euclidean distance from a row's feature vector to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow(log1p({name}) - {value!r}D, 2)"
            for name, value in zip(_COUNT_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return array(*map(expr, distance_exprs)).cast("array<double>")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
