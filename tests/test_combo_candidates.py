"""Test that candidate itemsets are compactly encoded and counted in partitions of bounded size."""

import re
from itertools import combinations

import pytest

from tests.support.tables import assert_rows
from trayline.operators.baskets import Baskets
from trayline.operators.itemsets import frequent_itemsets

NAMES = [letter * 3000 for letter in "dBéa"]
COMBOS = [
    (list(names), 30, 30 * size)
    for size in (2, 3, 4)
    for names in combinations(sorted(NAMES), size)
]


@pytest.fixture
def baskets(spark):
    """Build 30 identical synthetic baskets with long item names, plus two sharing another pair."""
    lines = [(basket, name, 1) for basket in range(30) for name in NAMES]
    lines += [(basket, name, 1) for basket in (30, 31) for name in "xy"]
    df = spark.createDataFrame(lines, "basket int, name string, amount int")
    return Baskets.from_lines(df, ["basket"], "name", ["amount"])


def test_candidates_use_integer_ids_instead_of_names(baskets, plans):
    assert_rows(frequent_itemsets(baskets, 2, 4), [*COMBOS, (["x", "y"], 2, 4)])
    element_types = re.findall(r"ReadSchema: .*\bstem:array<(\w+)>", "".join(plans))
    assert set(element_types) == {"bigint"}


def test_partition_count_scales_with_candidate_count(baskets, plans, monkeypatch):
    monkeypatch.setattr("trayline.operators.partitioning.ROWS_PER_TASK", 100)
    monkeypatch.setattr("trayline.operators.skew.MAX_COUNTERS", 10)
    monkeypatch.setattr("trayline.operators.skew._MAX_SHUFFLED_COPIES", 20)
    assert_rows(frequent_itemsets(baskets, 2, 4), [*COMBOS, (["x", "y"], 2, 4)])
    repartition_pattern = (
        r"hashpartitioning\(stem#\w+, item#\w+, \d+\), REPARTITION_BY_NUM"
    )
    assert re.search(repartition_pattern, "".join(plans))
