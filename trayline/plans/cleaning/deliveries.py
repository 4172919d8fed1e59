"""Deduplicate nightly deliveries incrementally, without a full reload.

Each stored line tracks its first source row and the frequency of each value variant. This state is
enough to merge later duplicates exactly, so earlier deliveries are never reread and only the checks
affected by a delivery are written.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from trayline.operators.partitioning import by_range
from trayline.plans.cleaning.lines import (
    DEDUPED_COLUMNS,
    LINE_KEY,
    SALE_KEY_BY_DATE,
    merge_duplicates,
    preaggregate_sales,
)
from trayline.session import run_concurrently
from trayline.sources.scratch import materialize, scratch_scope
from trayline.sources.store import (
    TableStore,
    partition_by_week,
    materialize_distinct_keys,
)

LINES_TABLE = "deduplicated_lines"
MERGED_ROWS = "merged_rows"


def applied_deliveries(store: TableStore) -> list[str]:
    """Return the names of the deliveries merged so far, in merge order."""
    return store.notes.get("deliveries", [])


@scratch_scope()
def merge_delivery(store: TableStore, name: str, delivery: DataFrame) -> bool:
    """Upsert a delivery of raw lines unless ``name`` was already merged; return whether it was new.

    The lines and the delivery metadata are committed atomically, so an interrupted run neither
    loses nor duplicates data.
    """
    if name in applied_deliveries(store):
        return False
    with_export_range = delivery.withColumns(
        {column: col("exported_at") for column in _export_range_aggregates()}
    )
    preaggregated = preaggregate_sales(with_export_range, **_export_range_aggregates())
    if LINES_TABLE in store:
        existing_lines = store.lookup(
            LINES_TABLE, materialize_distinct_keys(delivery, "sale_date", "check_id")
        )
        preaggregated = preaggregated.unionByName(
            existing_lines.select(*preaggregated.columns)
        )
    old_watermark = _Watermark.of(store)
    new_watermark = old_watermark.plus(delivery)._asdict()
    # Range partitioning by date serves both the merge and the table's weekly partitions.
    by_date = by_range(
        preaggregated, new_watermark["rows"] - old_watermark.rows, *SALE_KEY_BY_DATE
    )
    merged = merge_duplicates(by_date, **_export_range_aggregates())
    weekly_partitioning = partition_by_week("sale_date")
    with store.commit(
        deliveries=[*applied_deliveries(store), name], merged=new_watermark
    ) as commit:
        run_concurrently(
            store.spark,
            lambda: commit.upsert(
                LINES_TABLE, merged, LINE_KEY, slices=weekly_partitioning, ranged=True
            ),
            lambda: commit.append(MERGED_ROWS, delivery.select("src_row")),
        )
    return True


def merged_lines(store: TableStore) -> DataFrame:
    """Return all deduplicated lines merged so far, with their first and last export timestamps."""
    return store.read_table(LINES_TABLE).select(
        *DEDUPED_COLUMNS, *_export_range_aggregates()
    )


def merge_backlog(store: TableStore, raw: DataFrame, delivery_count: int) -> None:
    """Merge the unprocessed raw lines, split into ``delivery_count`` ranges of ``exported_at``."""
    backlog = _find_unmerged_rows(store, raw)
    if LINES_TABLE not in store or not backlog.isEmpty():
        for range_label, delivery in _split_by_export(backlog, delivery_count):
            merge_delivery(store, f"{store.version + 1}: {range_label}", delivery)


class _Watermark(NamedTuple):
    """The maximum ``exported_at``, row count and row ID checksum of a set of rows."""

    latest: str = ""
    rows: int = 0
    checksum: int = 0

    @classmethod
    def of(cls, store: TableStore) -> _Watermark:
        return cls(**store.notes.get("merged", {}))

    def plus(self, raw: DataFrame) -> _Watermark:
        latest, row_count, checksum = raw.agg(
            F.max("exported_at").cast("string"),
            count("*"),
            bit_xor(xxhash64("src_row")),
        ).first()
        latest = max(self.latest, latest or "")
        return _Watermark(
            latest, self.rows + row_count, self.checksum ^ (checksum or 0)
        )


def _find_unmerged_rows(store: TableStore, raw: DataFrame) -> DataFrame:
    """Return the rows exported after the watermark, plus any late-arriving rows.

    The anti-join for late arrivals runs only if the older rows no longer match the stored watermark.
    """
    if LINES_TABLE not in store:
        return raw
    watermark = _Watermark.of(store)
    latest = lit(watermark.latest).try_cast("timestamp_ntz")
    is_newer = (col("exported_at") > latest).eqNullSafe(True)
    newer_rows = raw.filter(is_newer)
    older_rows = raw.filter(~is_newer)
    if _Watermark().plus(older_rows) == watermark:
        return newer_rows
    late_rows = older_rows.join(store.read_table(MERGED_ROWS), "src_row", "left_anti")
    return newer_rows.unionByName(materialize(late_rows))


def _split_by_export(
    raw: DataFrame, delivery_count: int
) -> Iterator[tuple[str, DataFrame]]:
    exported_at = col("exported_at")
    earliest, latest = raw.agg(F.min(exported_at), F.max(exported_at)).first()
    if earliest is None:
        yield "undated", raw
        return
    bounds = [
        earliest + (latest - earliest) * step / delivery_count
        for step in range(delivery_count + 1)
    ]
    for delivery_number, (start, end) in enumerate(pairwise(bounds), start=1):
        lower, upper = (
            lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
        )
        within_upper_bound = (
            exported_at <= upper
            if delivery_number == delivery_count
            else exported_at < upper
        )
        yield f"{start} to {end}", raw.filter(
            (exported_at >= lower) & within_upper_bound
        )


def _export_range_aggregates() -> dict[str, Column]:
    return {
        "first_exported_at": F.min("first_exported_at"),
        "last_exported_at": F.max("last_exported_at"),
    }
