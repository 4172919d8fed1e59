"""Tests that pair counting uses bounded partitions when a menu has too many pairs for one task."""

import random
import re
from decimal import Decimal

import pytest

from tests.support.tables import assert_matches_reference_sql, write_table
from trayline.catalog import QUERIES

REPORTS = [
    "pair_revenue",
    "site_combo_lift",
    "combo_lift",
    "combo_lift_total",
    "scenario_lift",
    "scenario_lift_totals",
]
REPARTITION_BY_NUM_PATTERN = re.compile(
    r"hashpartitioning\(.*item_b#\w+, \d+\), REPARTITION_BY_NUM"
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("trayline.operators.partitioning.ROWS_PER_TASK", 600)
    monkeypatch.setattr("trayline.operators.skew._MAX_SHUFFLED_COPIES", 50)


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Generate roughly uniform sales of 150 dishes, plus one hot pair."""
    folder = tmp_path_factory.mktemp("wide")
    rng = random.Random(4)
    items = [
        (
            i,
            f"Dish {i}",
            "Hot",
            "Food",
            "Main",
            Decimal(i),
            f"Site {i % 2}",
            Decimal("0.4"),
        )
        for i in range(150)
    ]
    sales = [(rng.randrange(500), rng.randrange(150)) for _ in range(1800)]
    sales += [(basket, item) for basket in range(500, 580) for item in (1, 3)]
    write_table(folder, "booked_items", items)
    write_table(
        folder, "booked_lines", [(i, *sale, Decimal(1)) for i, sale in enumerate(sales)]
    )
    return str(folder)


@pytest.mark.parametrize("name", REPORTS)
def test_high_cardinality_pairs_are_repartitioned_for_counting(
    spark, wide_dir, plans, monkeypatch, name
):
    monkeypatch.setattr("trayline.operators.skew.MAX_COUNTERS", 600)
    assert_matches_reference_sql(QUERIES[name](spark, wide_dir), wide_dir, name)
    assert any(REPARTITION_BY_NUM_PATTERN.search(plan) for plan in plans)


def test_low_cardinality_pairs_are_not_repartitioned(
    spark, wide_dir, plans, monkeypatch
):
    monkeypatch.setattr("trayline.operators.skew.MAX_COUNTERS", 150 * 151 // 2)
    assert_matches_reference_sql(
        QUERIES["pair_revenue"](spark, wide_dir), wide_dir, "pair_revenue"
    )
    assert not any(REPARTITION_BY_NUM_PATTERN.search(plan) for plan in plans)
