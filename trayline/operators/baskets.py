"""Group lines into baskets and generate co-occurring item pairs, with bounded work per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trayline.operators.partitioning import by_hash
from trayline.operators.skew import broadcast_if_small, split_hot_keys
from trayline.session import task_slots
from trayline.sources.scratch import materialize

# A basket with more lines than this is never collected into a single row.
MAX_COLLECTED_LINES = 512

# About four million pairs per task.
_TILES_PER_TASK = 64


def is_single_line(line_count_col: str) -> Column:
    """Check whether a collected basket has one line, using the per-item line count measure."""
    return (size("members") == 1) & (col("members")[0][line_count_col] == 1)


@dataclass(frozen=True)
class Baskets:
    """Basket contents, with one row per basket and distinct item.

    Each row has the basket's ``key`` columns, any basket-level ``labels``, ``item``, and the item's
    ``measures``. ``usual`` holds baskets of at most ``limit`` lines, partitioned by basket.
    ``crowded`` holds any oversized baskets, distributed across the cluster. ``gathered``, when set,
    has one row per regular basket, with its items collected into ``members``.
    Until the baskets are materialized or transformed, ``lines`` holds the ``line_count`` source
    lines. These give an upper bound on item frequency without a shuffle by basket.
    """

    usual: DataFrame
    crowded: DataFrame | None
    limit: int
    key: tuple[str, ...]
    measures: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    gathered: DataFrame | None = None
    lines: DataFrame | None = None
    line_count: int = 0

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        key: Sequence[str],
        item_col: str,
        measures: Sequence[str] = (),
        limit: int = MAX_COLLECTED_LINES,
        label_rows: int = 0,
    ) -> Baskets:
        """Build one basket per ``key``, summing ``measures`` per basket and item.

        ``label_rows`` is the row count of a table to be passed to ``labelled``. The same tasks sort
        those rows, so they are included when choosing the number of partitions.
        """
        lines = lines.select(*key, col(item_col).alias("item"), *measures)
        line_count = lines.count()
        regular, oversized = split_hot_keys(lines, key, limit, line_count)
        regular = _aggregate_sorted_duplicates(
            by_hash(regular, line_count + label_rows, *key), key, measures
        )
        oversized = (
            None
            if oversized is None
            else _aggregate_duplicates(oversized, key, measures)
        )
        return cls(
            regular,
            oversized,
            limit,
            tuple(key),
            tuple(measures),
            lines=lines,
            line_count=line_count,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Baskets:
        """Apply a transformation, such as an item filter, to the rows of all baskets."""
        return replace(self._with_rows(func), lines=None)

    def stored(self) -> Baskets:
        """Materialize the baskets so that downstream queries avoid another shuffle by basket."""
        collected = materialize(self._gathered())
        regular = collected.select(*self._basket, inline("members"))
        oversized = None if self.crowded is None else materialize(self.crowded)
        return replace(
            self, usual=regular, crowded=oversized, gathered=collected, lines=None
        )

    def with_gathered(self) -> Baskets:
        """Collect items into arrays now, so labels joined later are not sorted with every item."""
        return replace(self, gathered=self._gathered())

    def pairing_singles(
        self, line_count_col: str, flag_col: str | None = None
    ) -> Baskets:
        """Pair the item of each single-line basket with itself, so that pair counts include it.

        If the boolean measure ``flag_col`` is given, larger baskets pair only the flagged items.
        """
        members = col("members")
        eligible = (
            members
            if flag_col is None
            else F.filter(members, lambda item: item[flag_col])
        )
        to_pair = when(
            is_single_line(line_count_col), concat(members, members)
        ).otherwise(eligible)
        return replace(self, gathered=self._gathered().withColumn("members", to_pair))

    def keep_items(self, items: DataFrame) -> Baskets:
        """Keep only items found in the ``item`` column of the materialized table ``items``."""
        allowed_items = broadcast_if_small(items.select("item"))
        return self._with_rows(lambda df: df.join(allowed_items, "item", "left_semi"))

    def with_measures(self, table: DataFrame, on: Sequence[str]) -> Baskets:
        """Left join a materialized table, unique by ``on``, adding its other columns as measures."""
        measure_cols = tuple(name for name in table.columns if name not in on)
        lookup = broadcast_if_small(table).withColumnsRenamed(
            {name: f"_{name}" for name in on}
        )
        join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in on]
        joined = self._with_rows(
            lambda df: df.join(lookup, join_condition, "left").select(
                *df.columns, *measure_cols
            )
        )
        return replace(joined, measures=self.measures + measure_cols)

    def labelled(self, labels: DataFrame) -> Baskets:
        """Join label columns from a table with one row per key, dropping unmatched baskets."""
        label_cols = tuple(name for name in labels.columns if name not in self.key)
        joined = self._with_rows(lambda df: df.join(labels, list(self.key)))
        collected = (
            None
            if self.gathered is None
            else self.gathered.join(labels, list(self.key))
        )
        return replace(joined, labels=self.labels + label_cols, gathered=collected)

    def members(self) -> DataFrame:
        """Return one row per basket and item."""
        return (
            self.usual if self.crowded is None else self.usual.unionByName(self.crowded)
        )

    def item_counts(self, by: Sequence[str] = ()) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return self.members().groupBy(*by, "item").agg(count("*").alias("baskets"))

    def basket_pairs(self) -> DataFrame:
        """Return one row per pair of distinct items in each basket.

        The structs ``a`` and ``b`` hold the item and its measures, with ``a.item < b.item``. Rows
        are generated lazily, so a downstream aggregation reduces them before the shuffle.
        """
        pairs = self.usual_pairs()
        return (
            pairs if self.crowded is None else pairs.unionByName(self.crowded_pairs())
        )

    def usual_pairs(self) -> DataFrame:
        """Generate item pairs for regular baskets, fewer than ``limit / 2`` per input line."""
        return self._pairs_within(self._gathered())

    def pairs_across(self, is_left: Column) -> DataFrame:
        """Generate only the pairs in which one item satisfies ``is_left`` and the other does not.

        In oversized baskets, both sides are hashed into blocks, and a tile is one block from each.
        """
        sides = [
            self._gather(is_left).alias("members"),
            self._gather(~is_left).alias("_partners"),
        ]
        pairs = self._pairs_between(self.usual.groupBy(*self._basket).agg(*sides))
        if self.crowded is None:
            return pairs
        members = materialize(self.crowded)
        axes = {"_row": is_left, "_column": ~is_left}
        block_counts = (
            ceil(count_if(on_axis) * 2 / self.limit).alias(axis)
            for axis, on_axis in axes.items()
        )
        sizes = materialize(
            members.groupBy(*self.key).agg(*block_counts).filter("_row * _column > 0")
        )
        replicated = members.join(sizes, list(self.key))
        for axis, on_axis in axes.items():
            all_blocks = sequence(lit(0), col(axis) - 1)
            blocks = when(on_axis, array(pmod(xxhash64("item"), axis))).otherwise(
                all_blocks
            )
            replicated = replicated.withColumn(axis, explode(blocks))
        tiles = self._tiles(
            replicated, list(axes), sizes.agg(expr("sum(_row * _column)"))
        )
        return pairs.unionByName(self._pairs_between(tiles.agg(*sides)))

    def crowded_pairs(self) -> DataFrame:
        """Generate item pairs for oversized baskets, split into tiles that run in parallel.

        A basket's items are hashed into blocks of about ``limit / 2``. A tile pairs two blocks, or
        one block with itself, so every pair belongs to exactly one tile.
        """
        members = materialize(self.crowded)
        block_count = ceil(count("*") * 2 / self.limit).alias("_blocks")
        sizes = materialize(members.groupBy(*self.key).agg(block_count))
        block, other = col("_block"), col("_other")
        replicated = (
            members.join(sizes, list(self.key))
            .withColumn("_block", pmod(xxhash64("item"), "_blocks"))
            .withColumn("_other", explode(sequence(lit(0), col("_blocks") - 1)))
            .withColumns({"_low": least(block, other), "_high": greatest(block, other)})
        )
        tile_count = sizes.agg(expr("sum(_blocks * (_blocks + 1) DIV 2)"))
        tiles = self._tiles(replicated, ["_low", "_high"], tile_count).agg(
            self._gather(block == col("_low")).alias("members"),
            self._gather(block != col("_low")).alias("_partners"),
        )
        same_block_pairs = self._pairs_within(tiles.filter("_low = _high"))
        return same_block_pairs.unionByName(self._pairs_between(tiles))

    @property
    def _basket(self) -> tuple[str, ...]:
        return self.key + self.labels

    def _with_rows(self, func: Callable[[DataFrame], DataFrame]) -> Baskets:
        oversized = None if self.crowded is None else func(self.crowded)
        return replace(self, usual=func(self.usual), crowded=oversized, gathered=None)

    def _gather(self, condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("item", *self.measures))))

    def _gathered(self) -> DataFrame:
        if self.gathered is not None:
            return self.gathered
        # A window sorts once; an aggregation would sort twice and serialize each basket in between.
        window = Window.partitionBy(*self._basket).orderBy("item")
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        members = (
            collect_list(struct("item", *self.measures))
            .over(full_frame)
            .alias("members")
        )
        row_num = row_number().over(window).alias("_place")
        return (
            self.usual.select(*self._basket, members, row_num)
            .filter("_place = 1")
            .drop("_place")
        )

    def _tiles(
        self, df: DataFrame, axes: list[str], tile_count: DataFrame
    ) -> GroupedData:
        # Tiles are small but compute-heavy, so base parallelism on tile count, not data size.
        task_count = max(
            task_slots(df.sparkSession), (tile_count.first()[0] or 0) // _TILES_PER_TASK
        )
        tile_key = [*self._basket, *axes]
        return df.repartition(task_count, *tile_key).groupBy(*tile_key)

    def _pairs_within(self, collected: DataFrame) -> DataFrame:
        exploded = collected.select("*", posexplode("members").alias("_position", "a"))
        following_items = F.slice("members", col("_position") + 2, size("members"))
        return exploded.select(*self._basket, "a", explode(following_items).alias("b"))

    def _pairs_between(self, collected: DataFrame) -> DataFrame:
        exploded = collected.withColumn("_x", explode("members"))
        pairs = exploded.withColumn("_y", explode("_partners"))
        ordered_pair = least("_x", "_y").alias("a"), greatest("_x", "_y").alias("b")
        return pairs.select(*self._basket, *ordered_pair)


def _aggregate_duplicates(
    lines: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per basket and item, combining duplicates before the shuffle."""
    sums = [F.sum(measure).alias(measure) for measure in measures]
    return lines.groupBy(*key, "item").agg(*sums) if sums else lines.distinct()


def _aggregate_sorted_duplicates(
    lines: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Like ``_aggregate_duplicates``, for lines partitioned by basket; buffers each line once.

    Downstream windows and joins by basket reuse the same sort. A hash aggregation would also keep
    nearly every line in two hash tables.
    """
    window = Window.partitionBy(*key, "item").orderBy("item")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = (F.sum(measure).over(full_frame).alias(measure) for measure in measures)
    row_num = row_number().over(window).alias("_place")
    return (
        lines.select(*key, "item", *sums, row_num).filter("_place = 1").drop("_place")
    )
