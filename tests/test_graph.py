"""Tests for graph and fuzzy matching operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.tables import assert_rows, basket_revenues
from trayline.operators.graph import connected_components, page_rank
from trayline.operators.near_matches import find_single_edit_pairs
from trayline.plans.baskets import queries

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def reference_component_roots(edges):
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


def reference_page_rank(weights):
    """Return each node's degree, strength and PageRank, solving the linear system directly."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        matrix[node_index[a], node_index[b]] = matrix[node_index[b], node_index[a]] = (
            weight
        )
    strength = matrix.sum(axis=0)
    system = np.eye(len(nodes)) - 0.85 * matrix / strength
    scores = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))
    return {
        node: (
            np.count_nonzero(matrix[i]),
            strength[i],
            pytest.approx(scores[i], rel=1e-9),
        )
        for node, i in node_index.items()
    }


def collect_by_first_column(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_long_chain_is_one_connected_component(spark):
    nodes = list(range(400))
    random.Random(1).shuffle(nodes)
    edges = [*pairwise(nodes), (900, 901), (901, 900), (950, 950)]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        reference_component_roots(edges),
    )


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=12, max_size=30
    )
)
def test_connected_components_on_random_graphs(spark, edges):
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        reference_component_roots(edges),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_page_rank_on_slow_mixing_graphs(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr("trayline.operators.graph.MAX_BROADCAST_NODES", broadcast_limit)
    star = {(0, leaf): leaf for leaf in range(1, 6)}
    chain = dict.fromkeys(pairwise(range(10, 40)), 1)
    weights = {**star, **chain, (50, 51): 9}
    edges = spark.createDataFrame(
        [(*e, w) for e, w in weights.items()], ["a", "b", "weight"]
    )
    assert collect_by_first_column(page_rank(edges)) == reference_page_rank(weights)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_item_centrality(spark, request, folder):
    folder = request.getfixturevalue(folder)
    baskets = basket_revenues(folder).values()
    pair_counts = Counter(
        pair for names in baskets for pair in combinations(sorted(names), 2)
    )
    assert collect_by_first_column(
        queries.item_centrality(spark, folder)
    ) == reference_page_rank(pair_counts)


@pytest.mark.parametrize(("folder", "picks"), [("small_dir", 10), ("odd_dir", 40)])
def test_core_menu_cover(spark, request, folder, picks):
    folder = request.getfixturevalue(folder)
    uncovered = list(basket_revenues(folder).values())
    basket_count, expected = len(uncovered), []
    while uncovered and len(expected) < picks:
        gains = Counter(name for names in uncovered for name in names)
        best = min(gains, key=lambda name: (-gains[name], name))
        uncovered = [names for names in uncovered if best not in names]
        covered = basket_count - len(uncovered)
        expected.append(
            (len(expected) + 1, best, gains[best], covered, covered / basket_count)
        )
    assert_rows(queries.core_menu_cover(spark, folder, picks), expected)


def is_one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("stem", ["", "ab" * 127])
@few_examples
@given(st.sets(st.text("ab", max_size=5), min_size=15))
def test_finds_all_pairs_at_edit_distance_one(spark, stem, parts):
    texts = sorted(
        {text for p in parts for text in (stem + p, p + stem, stem + p + stem * 2)}
    )
    actual = find_single_edit_pairs(
        spark.createDataFrame([(t,) for t in texts], "t string"), "t"
    ).collect()
    expected = [pair for pair in combinations(texts, 2) if is_one_edit(*pair)]
    assert sorted(tuple(sorted(row)) for row in actual) == expected
