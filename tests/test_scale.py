"""Scalability tests: shuffle counts, scan pruning, partition balance and safe retries."""

import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
)

from tests.support.plans import assert_scalable, get_query_plan
from tests.support.tables import assert_rows
from trayline.operators.baskets import Baskets
from trayline.operators.numbering import assign_surrogate_key, with_preceding_aggregates
from trayline.operators.pairs import most_frequent_pairs
from trayline.operators.skew import range_partitioned_join
from trayline.plans.baskets.contents import basket_item_revenue, join_item_names
from trayline.plans.baskets.queries import combo_lift, top_pairs
from trayline.plans.cleaning import deliveries, lines
from trayline.plans.flat.model import flat_transactions
from trayline.plans.models.add_ons import basket_completion
from trayline.plans.nutrition.log import GRADE_KEY
from trayline.plans.nutrition.queries import healthy_price_gap
from trayline.sources.inputs import Inputs
from trayline.sources.scratch import materialize
from trayline.streaming.visits import sessionize_visits


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def max_partition_share(df, partition_col):
    sizes = dict(
        df.select(partition_col.alias("task")).groupBy("task").count().collect()
    ).values()
    return max(sizes) / sum(sizes)


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr("trayline.operators.partitioning.ROWS_PER_TASK", 1000)


@pytest.fixture
def one_hot_check(spark):
    """Build skewed raw rows from an item name expression, with every third row on check 0."""
    return lambda item_name: spark.range(30_000, numPartitions=6).selectExpr(
        "id AS src_row",
        "if(id % 3 = 0, 0, id) AS check_id",
        f"{item_name} AS item_name",
        "DATE'2024-01-01' AS sale_date",
        "'12:00' AS sale_time_exact",
        "'No' AS is_beverage_on_check",
        "'North' AS cost_center",
        "'Food' AS category",
        "'Lunch' AS day_part",
        "CAST(1 AS decimal(18,2)) AS gross_revenue",
    )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM range(3) a, range(3) b WHERE a.id < b.id",
        "SELECT row_number() OVER (ORDER BY id) FROM range(3)",
        "SELECT sum(id) OVER () FROM range(3)",
    ],
)
def test_assert_scalable_rejects_unscalable_plans(spark, statement):
    with pytest.raises(AssertionError):
        assert_scalable(get_query_plan(spark.sql(statement)))


def test_cleaning_and_numbering_share_one_shuffle(spark, small_dir, plans):
    lines.clean_lines(Inputs(spark, small_dir).pos_lines)
    (main_plan,) = [plan for plan in plans if "gross_revenue" in plan]
    assert count_shuffles(main_plan) == 1
    assert len(re.findall(r"^\(\d+\) Sort", main_plan, re.MULTILINE)) == 1
    assert "exported_at" not in main_plan and "Python" not in main_plan


def test_top_pairs_shuffle_by_basket_and_by_pair_only(spark, small_dir):
    plan = get_query_plan(top_pairs(spark, small_dir))
    assert count_shuffles(plan) == 2 and "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<transaction_id:bigint,item_id:bigint>" in plan


def test_pairs_and_single_item_sales_reuse_basket_shuffle(spark, small_dir, settings):
    settings({"spark.sql.adaptive.enabled": False})
    plan = get_query_plan(combo_lift(spark, small_dir))
    assert (
        plan.count("hashpartitioning(transaction_id") == 1 and "ReusedExchange" in plan
    )


@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregates_split_skewed_group_across_partitions(
    spark, settings, combine
):
    settings({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 24})
    df = spark.range(6000, numPartitions=4).selectExpr(
        "id",
        "if(id % 10 = 0, id % 70, NULL) AS site",
        "nullif(hash(id) % 999, 0) AS amount",
    )
    result = with_preceding_aggregates(
        df, ["site"], [desc("id")], combine, before=col("amount")
    )
    window = Window.partitionBy("site").orderBy(desc("id"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert set(result.collect()) == set(
        df.select("*", combine("amount").over(window)).collect()
    )
    assert (
        max_partition_share(result.filter("before IS NOT NULL"), spark_partition_id())
        < 0.3
    )


@pytest.mark.parametrize("limit", [8, 512])
def test_pairs_across_only_pairs_matching_with_non_matching_items(spark, limit):
    one_basket = spark.range(60).withColumn("basket", lit(1))
    pairs = Baskets.from_lines(one_basket, ["basket"], "id", limit=limit).pairs_across(
        col("item") > 50
    )
    assert_rows(
        pairs.select("a.item", "b.item"),
        [(a, b) for a in range(51) for b in range(51, 60)],
    )


def test_new_item_in_large_basket_does_not_regenerate_existing_pairs(spark):
    """Pairing the existing items with each other would produce twenty billion rows."""
    baskets = Baskets.from_lines(
        spark.range(200_000).withColumn("basket", lit(1)), ["basket"], "id"
    )
    assert baskets.pairs_across(col("item") == 7).count() == 199_999


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert "GreaterThan(gross_revenue,0.00)" in get_query_plan(
        healthy_price_gap(spark, small_dir)
    )


def test_duplicate_lines_are_preaggregated(one_hot_check):
    aggregated = lines.preaggregate_sales(one_hot_check("'Coffee'")).filter(
        "check_id = 0"
    )
    assert_rows(aggregated.select("copies"), [(10_000,)])


def test_deduplicates_line_with_many_conflicting_duplicates(one_hot_check):
    raw = one_hot_check("'Coffee'").withColumn(
        "day_part", expr("string(src_row % 29991)")
    )
    skewed_line = lines.dedupe_lines(raw).filter("check_id = 0")
    assert_rows(skewed_line.select("day_part", "copies"), [("0", 10_000)])


def test_skewed_check_is_numbered_across_partitions(one_hot_check, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered = lines.clean_lines(one_hot_check("string(id)"))
    assert max_partition_share(numbered, input_file_name()) < 0.2


def test_large_basket_pairs_are_generated_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("trayline.operators.baskets._TILES_PER_TASK", 8)
    one_basket = spark.range(1000).withColumn("basket", lit(1))
    pairs = Baskets.from_lines(one_basket, ["basket"], "id", limit=128).basket_pairs()
    assert pairs.count() == 1000 * 999 // 2
    assert max_partition_share(pairs, spark_partition_id()) < 0.2


def test_top_pairs_prune_infrequent_items_before_pairing(spark):
    """Expanding this basket would produce twenty billion pairs."""
    large_basket = spark.range(200_000).select(lit(0).alias("basket"), "id")
    small_baskets = spark.createDataFrame(
        [(1, 7), (1, 8), (2, 7), (2, 8)], "basket int, id bigint"
    )
    baskets = Baskets.from_lines(large_basket.union(small_baskets), ["basket"], "id")
    assert_rows(most_frequent_pairs(baskets, 1), [(1, 7, 8, 3, 0)])


def test_partitions_written_once_are_read_without_shuffle(spark, store):
    def upsert(start, end, value):
        df = spark.range(start, end).withColumn("value", lit(value))
        with store.commit() as commit:
            commit.upsert("t", df, ["id"], slices="id DIV 2")
        return store.read_table("t")

    upsert(0, 2, "a")
    assert count_shuffles(get_query_plan(upsert(2, 4, "b"))) == 0
    assert_rows(upsert(3, 5, "c"), list(enumerate("aabcc")))


def test_delivery_is_merged_and_partitioned_in_one_shuffle(
    spark, odd_dir, store, plans
):
    deliveries.merge_delivery(store, "first", Inputs(spark, odd_dir).pos_lines)
    (main_plan,) = [plan for plan in plans if "first_exported_at" in plan]
    assert (
        main_plan.count("rangepartitioning(sale_date") == 1
        and "REBALANCE" not in main_plan
    )


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_partition_size_stays_bounded_as_basket_count_grows(spark, small_tasks, size):
    named_lines = spark.range(size).selectExpr(
        "id DIV 2 AS transaction_id",
        "string(id % 7) AS item_name",
        "1 AS gross_revenue",
    )
    result = basket_item_revenue(named_lines)
    assert result.count() == size and max_partition_rows(result) < 1500


@pytest.mark.parametrize("huge_check", [0, 3000])
def test_surrogate_keys_reuse_range_partitioning_from_join(
    spark, small_tasks, huge_check
):
    check_id_expr = (
        f"if(id >= 999 AND id < 999 + {huge_check}, 333, id DIV 3) AS check_id"
    )
    sales = spark.range(6000).selectExpr("id", check_id_expr)
    checks = spark.range(1, 2100, 2).selectExpr(
        "id AS check_id", "-id AS transaction_id"
    )
    joined = range_partitioned_join(sales, checks, "check_id", "id", limit=512)
    numbered = assign_surrogate_key(joined, ["id"], "number", ranged=True)
    expected = sorted(sales.join(checks, "check_id").select(*joined.columns).collect())
    assert_rows(
        numbered, [(number, *row) for number, row in enumerate(expected, start=1)]
    )
    assert max_partition_rows(joined) < 1500


def test_add_on_offer_partitions_are_sized_by_row_count(spark, small_tasks, plans):
    named_lines = spark.range(1200).selectExpr(
        "id DIV 2 AS transaction_id",
        "if(id % 2 = 0, 'Tea', 'Soup') AS item_name",
        "id % 2 AS gross_revenue",
    )
    checks = spark.range(600).selectExpr(
        "id AS transaction_id",
        "'North' AS transaction_cost_center",
        "make_timestamp_ntz(2023 + int(id DIV 300), 1, 1, 12, 0, 0) AS sold_at",
    )
    assert_rows(
        basket_completion(named_lines, checks),
        [(i, "Tea", ["Tea"]) for i in range(300, 600)],
    )
    (offers_plan,) = [plan for plan in plans if "stands_in" in plan]
    assert re.search(r"stands_in#\d+, \d+\), REPARTITION_BY_NUM", offers_plan)


def test_flat_transactions_are_aggregated_and_indexed_in_one_shuffle(
    one_hot_check, plans
):
    checks = flat_transactions(
        one_hot_check("'Tea'").filter("check_id IN (2, 10, 100)")
    )
    (main_plan,) = [plan for plan in plans if "top_group" in plan]
    assert count_shuffles(main_plan) == 1
    assert_rows(
        checks.select("row_index", "check_id"), [(0, "10"), (1, "100"), (2, "2")]
    )


def test_partition_size_stays_bounded_as_visit_count_grows(one_hot_check, small_tasks):
    # Materialize the input so that Spark cannot constant-fold the site out of the keys.
    df = materialize(
        one_hot_check("'Tea'").withColumn("sold_at", lines.parse_sale_timestamp())
    )
    visits = sessionize_visits(df)
    assert visits.count() == 20_001 and max_partition_rows(visits) < 1500
