"""Test pairs and itemsets against brute force, using low size limits to trigger skew handling."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support.plans import get_query_plan
from tests.support.tables import assert_rows
from trayline.operators.baskets import Baskets
from trayline.operators.itemsets import frequent_itemsets
from trayline.operators.pairs import most_frequent_pairs, pair_frequency

LIMITS = [4, 1000]


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(3)
    items = [
        "",
        "a",
        "B",
        "é",
        "\N{HOT PEPPER}",
        "\N{FULLWIDTH TILDE}",
        *map(str, range(30)),
    ]
    return [
        (
            rng.randrange(1, 90) if i % 3 else 0,
            rng.choice(items[: i % 36 + 1]),
            i % 7 - 2,
        )
        for i in range(450)
    ]


def make_baskets(spark, lines, limit):
    df = spark.createDataFrame(lines, "basket bigint, name string, amount bigint")
    return Baskets.from_lines(df, ["basket"], "name", ["amount"], limit)


def reference_itemsets(lines, size):
    """Return the basket count, lowest basket ID and total amount for each itemset of ``size``."""
    baskets = defaultdict(lambda: defaultdict(int))
    for basket, name, amount in lines:
        baskets[basket][name] += amount
    itemsets = defaultdict(dict)
    for basket, amounts in baskets.items():
        for names in combinations(sorted(amounts), size):
            itemsets[names][basket] = sum(amounts[name] for name in names)
    return {
        names: (len(by_basket), min(by_basket), sum(by_basket.values()))
        for names, by_basket in itemsets.items()
    }


def reference_top_pairs(lines, k):
    ranked = sorted(
        reference_itemsets(lines, 2).items(), key=lambda e: (-e[1][0], e[1][1], e[0])
    )
    return [
        (rank, *names, *metrics)
        for rank, (names, metrics) in enumerate(ranked[:k], start=1)
    ]


@pytest.mark.parametrize("limit", LIMITS)
def test_counts_each_pair_once_per_basket(spark, lines, limit):
    expected = [
        (*names, *metrics) for names, metrics in reference_itemsets(lines, 2).items()
    ]
    assert_rows(pair_frequency(make_baskets(spark, lines, limit)), expected)


@pytest.mark.parametrize("k", [1, 12, 5000])
def test_pruning_oversized_baskets_preserves_top_pairs(spark, lines, k):
    assert_rows(
        most_frequent_pairs(make_baskets(spark, lines, 6), k),
        reference_top_pairs(lines, k),
    )


def test_pair_found_only_in_oversized_baskets_can_rank_first(spark):
    lines = [
        (basket, name, 1)
        for basket in (1, 2, 3)
        for name in ["x", "y", *[str(basket)] * 4]
    ]
    lines += [(basket, name, 1) for basket in (4, 5) for name in "ab"]
    assert_rows(
        most_frequent_pairs(make_baskets(spark, lines, 4), 1), [(1, "x", "y", 3, 1, 6)]
    )


@pytest.mark.parametrize("limit", LIMITS)
def test_top_pairs_per_label_including_null(spark, lines, limit):
    label_by_basket = {basket: [None, "noon"][basket % 2] for basket in range(80)}
    labels_df = spark.createDataFrame(
        list(label_by_basket.items()), "basket bigint, label string"
    )
    baskets = make_baskets(spark, lines, limit).labelled(labels_df)
    expected = [
        (label, *row)
        for label in (None, "noon")
        for row in reference_top_pairs(
            [line for line in lines if label_by_basket.get(line[0], "") == label], 5
        )
    ]
    assert_rows(most_frequent_pairs(baskets, 5, by=["label"]), expected)


@pytest.mark.parametrize("limit", LIMITS)
def test_frequent_itemsets(spark, lines, limit):
    expected = [
        (list(names), count, amount)
        for size in (2, 3, 4)
        for names, (count, _, amount) in reference_itemsets(lines, size).items()
        if count >= 2
    ]
    assert any(len(names) == 4 for names, _, _ in expected)
    assert_rows(frequent_itemsets(make_baskets(spark, lines, limit), 2, 4), expected)


def test_items_and_labels_are_each_sorted_once(spark, lines, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    labels_df = spark.range(90).selectExpr("id AS basket", "string(id % 2) AS label")
    pairs_df = (
        make_baskets(spark, lines, 1000)
        .with_gathered()
        .labelled(labels_df)
        .basket_pairs()
    )
    assert (
        len(re.findall(r"^\(\d+\) Sort\b", get_query_plan(pairs_df), re.MULTILINE)) == 2
    )
    assert pairs_df.count() == sum(
        count for count, _, _ in reference_itemsets(lines, 2).values()
    )
