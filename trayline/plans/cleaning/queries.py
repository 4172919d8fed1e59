"""Cleaning queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.plans.cleaning import deliveries, lines, quarantine
from trayline.sources.inputs import Inputs
from trayline.sources.store import open_store


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale, merging the duplicate and resent rows that would inflate revenue.

    Each sale keeps its maximum amount, its most frequent category and day part, and the group of
    its first row. Distinct sales with identical keys are indistinguishable and are also merged.
    """
    return lines.dedupe_lines(Inputs(spark, data_dir).pos_lines)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, parsed sales used to build the star schema.

    One numbered row per sale. The category is split into two levels, and the time and beverage flag
    are parsed. Sales with an unparseable time are kept with a null ``sold_at``.
    """
    return lines.clean_lines(Inputs(spark, data_dir).pos_lines)


def line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the raw rows as accepted or quarantined, and return the validation errors per row.

    The load silently drops rows with an incomplete key; this retains them for correction. An
    invalid time or flag, or a missing category or amount, is only a warning.
    """
    store = open_store(spark, output)
    quarantine.quarantine_lines(Inputs(spark, data_dir).pos_lines, store)
    return store.read_table("line_faults")


def incremental_line_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery_count: int = 3,
) -> DataFrame:
    """Upsert the raw lines into a stored, deduplicated table, one delivery at a time.

    The result matches ``dedupe_lines`` plus each line's first and last export timestamps, but each
    delivery processes only the checks it affects. A rerun with the same ``output`` merges newly
    arrived rows and any left over from an interrupted run.
    """
    store = open_store(spark, output)
    deliveries.merge_backlog(store, Inputs(spark, data_dir).pos_lines, delivery_count)
    return deliveries.merged_lines(store)
