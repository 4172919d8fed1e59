"""Test that tasks building baskets buffer their lines only once, in a single sort."""

import random
import re
from decimal import Decimal

import pytest

from tests.support.tables import assert_matches_reference_sql, write_table
from trayline.catalog import QUERIES

REPORTS = [
    "item_frequency_in_multi",
    "item_revenue_export",
    "top_items_in_multi",
    "site_combo_lift",
    "frequent_combos",
    "combo_lift",
    "combo_lift_total",
    "scenario_lift",
    "scenario_lift_totals",
]
LINE_AGGREGATE_PATTERN = re.compile(
    r"^Keys \[\d+\]: \[.*\btransaction_id#.*\bitem#", re.MULTILINE
)
LINE_SORT_PATTERN = re.compile(r"\) Sort\nInput .*\nArguments: .*\btransaction_id#")
LINE_SHUFFLE_PATTERN = re.compile(r"hashpartitioning\(.*\btransaction_id#")


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    """Write synthetic sales for two sites with few item names, so many baskets have duplicates."""
    data_dir = tmp_path_factory.mktemp("sales")
    rng = random.Random(5)
    items = [
        (
            i,
            f"Dish {i // 2}",
            "Hot",
            "Food",
            "Main",
            Decimal(i),
            f"Site {i % 2}",
            Decimal("0.4"),
        )
        for i in range(1, 13)
    ]
    lines = [
        (i, rng.randrange(300), rng.randrange(13), Decimal(i % 9 - 2))
        for i in range(1200)
    ]
    write_table(data_dir, "booked_items", items)
    write_table(data_dir, "booked_lines", lines)
    return str(data_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_merges_duplicate_items_without_extra_sort_or_aggregate(
    spark, sales_dir, plans, name
):
    assert_matches_reference_sql(QUERIES[name](spark, sales_dir), sales_dir, name)
    assert any(LINE_SORT_PATTERN.search(plan) for plan in plans)
    for plan in plans:
        assert not LINE_AGGREGATE_PATTERN.search(plan)
        assert len(LINE_SORT_PATTERN.findall(plan)) <= len(
            LINE_SHUFFLE_PATTERN.findall(plan)
        )
