"""Tests for line quarantine and incremental upserts, including restarts and late-arriving data."""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.stops import stop_before_commit
from tests.support.tables import (
    assert_matches_reference_sql,
    assert_rows,
    read_table,
    write_table,
)
from tests.support.worked_example import write_worked_example
from trayline.plans.cleaning import deliveries
from trayline.plans.cleaning import queries as cleaning
from trayline.plans.nutrition.queries import healthy_price_gap
from trayline.sources.inputs import Inputs
from trayline.sources.schemas import SchemaError
from trayline.sources.store import TableStore


def parse_decimal_rows(text):
    """Parse lines of whitespace-separated values into decimal tuples, treating ``-`` as null."""
    rows = (line.split() for line in text.strip().splitlines())
    return [
        tuple(None if value == "-" else Decimal(value) for value in row) for row in rows
    ]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_worked_example(tmp_path_factory.mktemp("example"))


def test_each_row_is_accepted_or_quarantined_exactly_once(spark, odd_dir, store):
    cleaning.line_quarantine(spark, odd_dir, store.root)
    accepted, quarantined = map(
        TableStore(spark, store.root).read_table,
        ("accepted_lines", "quarantined_lines"),
    )
    raw_rows = [tuple(row.values()) for row in read_table(odd_dir, "pos_lines")]
    assert_rows(accepted.unionByName(quarantined.drop("faults")), raw_rows)
    assert quarantined.filter("faults NOT LIKE 'null_key%'").isEmpty()


def test_upsert_is_idempotent_across_restarts_and_delivery_counts(
    spark, odd_dir, store
):
    with stop_before_commit(3):
        cleaning.incremental_line_upsert(spark, odd_dir, store.root, delivery_count=8)
    assert len(deliveries.applied_deliveries(TableStore(spark, store.root))) == 2
    for count in (3, 4):
        merged = cleaning.incremental_line_upsert(
            spark, odd_dir, store.root, delivery_count=count
        )
        assert_matches_reference_sql(merged, odd_dir, "incremental_line_upsert")
    assert len(deliveries.applied_deliveries(TableStore(spark, store.root))) == 5


def test_late_arriving_rows_are_merged_once_regardless_of_export_timestamp(
    spark, small_dir, tmp_path, store
):
    rows = read_table(small_dir, "pos_lines")
    on_time_rows = [row for row in rows if row["src_row"] % 10]
    before_december = [
        row for row in on_time_rows if row["exported_at"] < datetime(2024, 12, 1)
    ]
    for snapshot in (before_december, on_time_rows, rows):
        write_table(tmp_path, "pos_lines", snapshot)
        merged = cleaning.incremental_line_upsert(spark, str(tmp_path), store.root)
        assert_matches_reference_sql(merged, tmp_path, "incremental_line_upsert")


def test_skewed_delivery_merges_out_of_order(spark, odd_dir, store):
    raw_df = Inputs(spark, odd_dir).pos_lines
    assert deliveries.merge_delivery(
        store, "later", raw_df.filter("day(exported_at) = 14")
    )
    assert deliveries.merge_delivery(
        store, "earlier", raw_df.filter("day(exported_at) < 14")
    )
    assert not deliveries.merge_delivery(store, "later", raw_df)
    assert_matches_reference_sql(
        deliveries.merged_lines(store), odd_dir, "incremental_line_upsert"
    )
