"""Deduplicate incoming raw sales lines and maintain hourly revenue without double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from trayline.functions.aggregates import total
from trayline.functions.times import hour_start
from trayline.operators.partitioning import by_range
from trayline.plans.cleaning.lines import (
    LINE_KEY,
    SALE_KEY_BY_DATE,
    extract_keyed_sales,
    parse_sale_timestamp,
    preaggregate_sales,
    with_category_key,
)
from trayline.sources.scratch import materialize
from trayline.sources.store import Commit, partition_by_week, materialize_distinct_keys
from trayline.streaming.runner import accumulate, commit_each_batch

CURRENT_LINES = "current_lines"
LINE_AMOUNTS = "line_amounts"
HOURLY_REVENUE = "hourly_revenue"

_HOURLY_LINE_KEY = ("hour_start", *LINE_KEY)


def start_deduplicated_lines_stream(
    raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``current_lines``: the maximum amount, row count and first source row per line key.

    The table is the only state. Each micro-batch is merged with the stored lines of the affected
    checks, and only those checks are upserted.
    """

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        partial_aggregates = with_category_key(preaggregate_sales(batch)).select(
            *LINE_KEY, "gross_revenue", "copies", col("src_row").alias("first_src_row")
        )
        if CURRENT_LINES in commit.store:
            check_keys = materialize_distinct_keys(batch, "sale_date", "check_id")
            partial_aggregates = partial_aggregates.unionByName(
                commit.store.lookup(CURRENT_LINES, check_keys)
            )
        lines = (
            by_range(partial_aggregates, batch.count(), *SALE_KEY_BY_DATE)
            .groupBy(*LINE_KEY)
            .agg(
                F.max("gross_revenue").alias("gross_revenue"),
                F.sum("copies").alias("copies"),
                F.min("first_src_row").alias("first_src_row"),
            )
        )
        commit.upsert(
            CURRENT_LINES,
            lines,
            LINE_KEY,
            slices=partition_by_week("sale_date"),
            ranged=True,
        )

    return commit_each_batch(raw, output, write_batch, interval)


def start_hourly_revenue_stream(
    raw: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_revenue``: the deduplicated line count and revenue per site and hour.

    ``line_amounts`` stores the amounts seen for each line. A new line is counted in full, a
    duplicate with a higher amount adds the difference, and other duplicates are ignored.
    """
    sales = with_category_key(extract_keyed_sales(raw))
    sales_with_hour = sales.withColumn(
        "hour_start", hour_start(parse_sale_timestamp())
    ).dropna(subset="hour_start")

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        incoming = commit.append(
            LINE_AMOUNTS, _get_max_line_amounts(batch), partition_by_week("sale_date")
        )
        existing = incoming.limit(0)
        if LINE_AMOUNTS in commit.store:
            check_keys = materialize_distinct_keys(incoming, "sale_date", "check_id")
            existing = materialize(
                _get_max_line_amounts(commit.store.lookup(LINE_AMOUNTS, check_keys))
            )
        accumulate(
            commit,
            HOURLY_REVENUE,
            _compute_line_deltas(incoming, existing),
            key=["cost_center", "hour_start"],
            totals={"line_count": F.sum("line_count"), "revenue": total("revenue")},
        )

    return commit_each_batch(sales_with_hour, output, write_batch, interval)


def _get_max_line_amounts(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*_HOURLY_LINE_KEY).agg(
        F.max("gross_revenue").alias("gross_revenue")
    )


def _compute_line_deltas(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute each incoming line's count and revenue deltas relative to ``existing``."""
    previous = existing.select(
        *_HOURLY_LINE_KEY, struct("gross_revenue").alias("before")
    )
    old_amount = col("before.gross_revenue")
    new_amount = greatest("gross_revenue", old_amount)
    return (
        incoming.join(previous, list(_HOURLY_LINE_KEY), "left")
        .withColumn("line_count", col("before").isNull().cast("int"))
        .withColumn("revenue", zeroifnull(new_amount) - zeroifnull(old_amount))
        .filter("line_count != 0 OR revenue != 0")
    )
