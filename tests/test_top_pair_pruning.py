"""Tests that top pairs stay exact when infrequent items are pruned before pair generation."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support.tables import assert_matches_reference_sql, assert_rows, write_table
from trayline.catalog import QUERIES
from trayline.operators import pairs
from trayline.operators.baskets import Baskets


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("trayline.operators.partitioning.ROWS_PER_TASK", 200)


@pytest.fixture
def counted(monkeypatch):
    """Capture every pair-count DataFrame created during the test."""
    tables, original = [], pairs.add_up_pairs

    def spy(*args, **kwargs):
        tables.append(original(*args, **kwargs))
        return tables[-1]

    monkeypatch.setattr(pairs, "add_up_pairs", spy)
    return tables


@pytest.fixture(scope="module")
def catering_dir(tmp_path_factory):
    """Generate sales for two sites, each with 12 frequent dishes and one order of 100 rare ones."""
    folder = tmp_path_factory.mktemp("catering")
    rng = random.Random(8)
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
        for i in range(224)
    ]
    sales = [(i // 3, 2 * rng.randrange(12) + i // 3 % 2) for i in range(1200)]
    sales += [(1000 + i % 2, i) for i in range(24, 224)] + [(2000, 223), (2001, 0)]
    write_table(folder, "booked_items", items)
    write_table(
        folder, "booked_lines", [(i, *sale, Decimal(1)) for i, sale in enumerate(sales)]
    )
    return str(folder)


@pytest.mark.parametrize(
    "name", ["site_combo_lift", "top_pairs", "scenario_lift", "scenario_lift_totals"]
)
def test_infrequent_items_in_large_order_are_pruned(spark, catering_dir, counted, name):
    assert_matches_reference_sql(QUERIES[name](spark, catering_dir), catering_dir, name)
    assert max(table.count() for table in counted) < 200


def test_pairs_and_single_item_sales_share_one_sort(spark, catering_dir, plans):
    name = "combo_lift_total"
    assert_matches_reference_sql(QUERIES[name](spark, catering_dir), catering_dir, name)
    plans_with_singles = [plan for plan in plans if "concat(members" in plan]
    assert "".join(plans_with_singles).count("posexplode(members") == 1


@pytest.mark.parametrize(("k", "limit"), [(1, 512), (4, 3), (900, 512)])
def test_pruning_preserves_ties_nulls_and_single_item_sales(spark, k, limit):
    rng = random.Random(2)
    lines = [
        (site, rng.randrange(70), int(rng.expovariate(0.2)))
        for site in (None, "North")
        for _ in range(150)
    ]
    # The best sellers tie with an earlier pair whose item counts equal the tied pair count.
    lines += [
        ("Tie", basket, item + basket // 2 * 2)
        for basket in range(4)
        for item in (0, 1)
    ]
    lines += [("Tie", basket, 2 + basket % 3) for basket in range(4, 19)]
    # The best sellers never co-occur in a basket.
    lines += [("Apart", basket, basket % 6) for basket in range(18)]
    lines += [("Apart", 18, 7), ("Apart", 18, 8), ("Apart", 19, None)]

    basket_items = defaultdict(list)
    pair_baskets = defaultdict(list)
    single_counts = defaultdict(int)
    for site, basket, item in lines:
        basket_items[site, basket].append(item)
    for (site, basket), items in basket_items.items():
        if len(items) == 1:
            single_counts[site, items[0]] += 1
        for pair in combinations(sorted(set(items)), 2):
            pair_baskets[site, pair].append(basket)
    expected = []
    for site in {line[0] for line in lines}:
        site_pairs = [
            (-len(ids), min(ids), pair)
            for (pair_site, pair), ids in pair_baskets.items()
            if pair_site == site
        ]
        for rank, (neg_count, first_basket, pair) in enumerate(
            sorted(site_pairs)[:k], start=1
        ):
            expected.append((site, rank, *pair, -neg_count, first_basket))

    df = spark.createDataFrame(lines, "site string, basket int, item int")
    df = df.selectExpr("*", "1 AS lines")
    baskets = Baskets.from_lines(df, ["site", "basket"], "item", ["lines"], limit)
    top_pairs, singles = pairs.most_frequent_pairs_and_singles(
        baskets, "lines", k, ["site"]
    )
    assert_rows(top_pairs, expected)
    assert_rows(singles, [(*key, count) for key, count in single_counts.items()])
