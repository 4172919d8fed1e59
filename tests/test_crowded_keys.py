"""Test exact hot key detection on large tables without keeping a counter for every key."""

import re

import pytest

from tests.support.tables import assert_rows
from trayline.operators.skew import split_hot_keys


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("trayline.operators.partitioning.ROWS_PER_TASK", 1000)


def test_skips_per_key_counts_for_small_baskets(spark, plans):
    lines_df = spark.range(20_000).selectExpr("id DIV 2 AS basket")
    assert split_hot_keys(lines_df, ["basket"], 512, 20_000)[1] is None
    assert not [plan for plan in plans if "hashpartitioning(basket" in plan]


@pytest.mark.parametrize("few_buckets", [True, False])
def test_only_keys_above_threshold_are_hot(spark, monkeypatch, few_buckets):
    monkeypatch.setattr("trayline.operators.skew.is_small", lambda table: few_buckets)
    basket_expr = (
        "CASE WHEN id < 513 THEN -1 WHEN id < 1025 THEN -2 ELSE id END AS basket"
    )
    normal_df, hot_df = split_hot_keys(
        spark.range(20_000).selectExpr(basket_expr), ["basket"], 512, 20_000
    )
    assert_rows(hot_df.groupBy("basket").count(), [(-1, 513)])
    assert normal_df.count() == 20_000 - 513


def find_unbounded_partial_aggregates(plans, column):
    """Return plans that aggregate by ``column`` without bounding the number of keys per task."""
    aggregate_plans = [
        plan for plan in plans if re.search(rf"Keys \[1\]: \[{column}#", plan)
    ]
    return [plan for plan in aggregate_plans if "REPARTITION_BY_NUM" not in plan]


def test_counters_per_task_stay_bounded_as_table_grows(spark, plans):
    basket_expr = (
        "CASE WHEN id < 513 THEN -1 WHEN id < 1025 THEN -2 ELSE id END AS basket"
    )
    _, hot_df = split_hot_keys(
        spark.range(140_000).selectExpr(basket_expr), ["basket"], 512, 140_000
    )
    bucket_counts = re.findall(r", 42\), (\d+)\) AS _bucket", "".join(plans))
    assert max(map(int, bucket_counts)) <= 1000
    assert not find_unbounded_partial_aggregates(plans, "basket")
    assert_rows(hot_df.groupBy("basket").count(), [(-1, 513)])


def test_detects_hot_keys_without_shuffling_rows_of_dominant_key(
    spark, plans, monkeypatch
):
    monkeypatch.setattr("trayline.operators.skew._MAX_SHUFFLED_COPIES", 2000)
    basket_expr = "CASE WHEN id < 9 THEN -1 WHEN id < 17 THEN -2 WHEN id < 9000 THEN -3 ELSE id END"
    lines_df = spark.range(20_000).selectExpr(f"{basket_expr} AS basket")
    normal_df, hot_df = split_hot_keys(lines_df, ["basket"], 8, 20_000)
    assert re.search(r"Join type: LeftAnti.*REPARTITION_BY_NUM", plans[-1], re.DOTALL)
    assert_rows(hot_df.groupBy("basket").count(), [(-1, 9), (-3, 8983)])
    assert normal_df.count() == 20_000 - 9 - 8983


@pytest.mark.parametrize("few_buckets", [True, False])
def test_counts_many_candidate_keys_in_bounded_partitions(
    spark, plans, monkeypatch, few_buckets
):
    monkeypatch.setattr("trayline.operators.skew.is_small", lambda table: few_buckets)
    lines_df = spark.range(20_000).selectExpr(
        "if(id < 6000, -(id DIV 600), id) AS basket"
    )
    _, hot_df = split_hot_keys(lines_df, ["basket"], 512, 20_000)
    assert not find_unbounded_partial_aggregates(plans, "basket")
    assert_rows(
        hot_df.groupBy("basket").count(), [(-basket, 600) for basket in range(10)]
    )
