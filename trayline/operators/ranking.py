"""Top-k rows and most frequent values, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from trayline.operators.frames import sorted_report


def top_k(
    df: DataFrame,
    score_col: str,
    tiebreakers: Sequence[str],
    k: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` rows with the highest ``score_col``, overall or per ``by`` group.

    The rank is added as ``rank_col``, with ties broken by ``tiebreakers`` in ascending order. Spark
    applies the limit before the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    sort_cols = [-col(score_col), *map(col, tiebreakers)]
    value_cols = [column for column in df.columns if column not in by]
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_cols))
        return df.select(*by, row_number.alias(rank_col), *value_cols).filter(
            col(rank_col) <= k
        )
    entry = struct(*sort_cols, struct(*value_cols).alias("row"))
    top_entries = sorted_report(df, sort_cols, k).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    ranked = top_entries.select(posexplode("entries").alias("place", "entry"))
    return ranked.select((col("place") + 1).alias(rank_col), "entry.row.*")


def modal_value(
    df: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the mode of ``value_col`` per key as ``output_col``, with the key's ``row_count``.

    Ties resolve to the smallest value. Values are counted before they are compared, so hot keys are
    aggregated map-side and no task holds a full histogram in memory. ``value_col`` must not be null.
    """
    counts = df.groupBy(*key, value_col).count()
    return counts.groupBy(*key).agg(
        F.min(struct(-col("count"), value_col))[value_col].alias(output_col),
        F.sum("count").alias("row_count"),
    )
