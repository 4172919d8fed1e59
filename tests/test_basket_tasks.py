"""Test that basket reports scale partitions with the line count without changing results."""

import re

import pytest

from tests.support.tables import assert_matches_reference_sql
from trayline.catalog import QUERIES

REPARTITION_BY_NUM_PATTERN = re.compile(
    r"hashpartitioning\(.*transaction_id#\w+, \d+\), REPARTITION_BY_NUM"
)


@pytest.mark.parametrize(
    "name",
    [
        "item_frequency_in_multi",
        "item_revenue_export",
        "top_items_in_multi",
        "site_combo_lift",
        "combo_lift",
        "combo_lift_total",
        "scenario_lift",
        "scenario_lift_totals",
    ],
)
def test_basket_shuffles_do_not_use_fixed_partition_count(
    spark, small_dir, plans, settings, monkeypatch, name
):
    monkeypatch.setattr("trayline.operators.partitioning.ROWS_PER_TASK", 600)
    settings(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    assert_matches_reference_sql(QUERIES[name](spark, small_dir), small_dir, name)
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*\btransaction_id#[^)]* (\d+)\)", "".join(plans)
    )
    assert min(map(int, partition_counts)) > 2
