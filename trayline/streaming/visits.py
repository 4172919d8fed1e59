"""Sessionize each check number's lines into visits using an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lag,
    lit,
    make_dt_interval,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from trayline.operators.partitioning import by_hash
from trayline.operators.skew import split_hot_keys
from trayline.plans.cleaning.lines import HOT_CHECK_ROW_THRESHOLD, parse_sale_timestamp
from trayline.sources.scratch import materialize
from trayline.sources.store import (
    Commit,
    partition_by_id_range,
    materialize_distinct_keys,
)
from trayline.streaming.runner import commit_each_batch

TIMED_ROWS, VISITS = "timed_rows", "visits"

_CHECK_KEY = ("check_id", "cost_center")
_VISIT_PARTITION_EXPR = partition_by_id_range("check_id")


def start_visits_stream(
    raw: DataFrame, output: str, gap_minutes: int = 30, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``visits``: sessions per check and site, split at gaps longer than ``gap_minutes``.

    A late row can extend a stored visit or merge two, so the visits a micro-batch could affect are
    retracted and recomputed. Older history is not read. Spark's session windows would require a
    watermark, which would drop late rows.
    """
    events = raw.select(
        *_CHECK_KEY, parse_sale_timestamp().alias("sold_at"), "item_name"
    )

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        store = commit.store
        rows = commit.append(TIMED_ROWS, batch, _VISIT_PARTITION_EXPR)
        affected_visits = None
        is_affected = col("ended_at") >= _get_min_timestamp(
            rows, "sold_at"
        ) - _make_minute_interval(gap_minutes)
        if VISITS in store:
            affected_visits = materialize(
                store.lookup(
                    VISITS, materialize_distinct_keys(rows, *_CHECK_KEY), is_affected
                )
            )
            in_recompute_range = col("sold_at") >= _get_min_timestamp(
                affected_visits, "started_at"
            )
            existing = store.lookup(
                TIMED_ROWS,
                materialize_distinct_keys(affected_visits, *_CHECK_KEY),
                in_recompute_range,
            )
            rows = rows.unionByName(existing)
        visits = sessionize_visits(rows, gap_minutes).filter(is_affected)
        commit.upsert(
            VISITS,
            visits,
            [*_CHECK_KEY, "started_at"],
            withdrawn=affected_visits,
            slices=_VISIT_PARTITION_EXPR,
        )

    return commit_each_batch(
        events.dropna(subset=[*_CHECK_KEY, "sold_at"]), output, write_batch, interval
    )


def sessionize_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return one row per visit with its start and end times, row count and distinct item count.

    To avoid sorting every row of a hot key, its rows are pre-aggregated by minute and then joined
    to their minute's visit number. This bounds the sort by the time range, and is safe because a
    visit boundary cannot fall between rows in the same minute.
    """
    regular_rows, hot_rows = split_hot_keys(events, _CHECK_KEY, HOT_CHECK_ROW_THRESHOLD)
    regular_rows = by_hash(regular_rows, events.count(), *_CHECK_KEY)
    visits = _aggregate_visits(
        _assign_visit_numbers(regular_rows, "sold_at", "sold_at", gap_minutes)
    )
    if hot_rows is None:
        return visits
    minute = struct(col("sold_at").cast("date"), hour("sold_at"), F.minute("sold_at"))
    hot_rows = hot_rows.withColumn("minute", minute)
    minute_spans = hot_rows.groupBy(*_CHECK_KEY, "minute").agg(
        F.min("sold_at").alias("first_at"), F.max("sold_at").alias("last_at")
    )
    visit_numbers = materialize(
        _assign_visit_numbers(minute_spans, "first_at", "last_at", gap_minutes)
    )
    return visits.unionByName(
        _aggregate_visits(hot_rows.join(visit_numbers, [*_CHECK_KEY, "minute"]))
    )


def _aggregate_visits(sessionized: DataFrame) -> DataFrame:
    return (
        sessionized.groupBy(*_CHECK_KEY, "visit")
        .agg(
            F.min("sold_at").alias("started_at"),
            F.max("sold_at").alias("ended_at"),
            count("*").alias("raw_rows"),
            count_distinct("item_name").alias("distinct_items"),
        )
        .drop("visit")
    )


def _assign_visit_numbers(
    spans: DataFrame, start_col: str, end_col: str, gap_minutes: int
) -> DataFrame:
    check_window = Window.partitionBy(*_CHECK_KEY).orderBy(start_col)
    session_expiry = lag(end_col).over(check_window) + _make_minute_interval(
        gap_minutes
    )
    flagged = spans.withColumn("after_pause", col(start_col) > session_expiry)
    visit_number = count_if("after_pause").over(check_window)
    return flagged.withColumn("visit", visit_number).drop("after_pause")


def _get_min_timestamp(df: DataFrame, timestamp_col: str) -> Column:
    return lit(df.agg(F.min(timestamp_col).cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )


def _make_minute_interval(minutes: int) -> Column:
    return make_dt_interval(mins=lit(minutes))
