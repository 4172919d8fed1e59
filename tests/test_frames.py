"""Tests for DataFrame schema, surrogate key, ranking and skew operators."""

import random

import pytest
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tests.support.tables import assert_rows
from trayline.operators import frames
from trayline.operators.numbering import assign_surrogate_key
from trayline.operators.ranking import modal_value, top_k
from trayline.operators.skew import join_dimension, split_hot_keys


@pytest.mark.parametrize(
    ("header", "name"),
    [
        ("Sale Time - Exact", "sale_time_exact"),
        ("\xa0Is Beverage on Check?\t", "is_beverage_on_check"),
        ("A & B", "a__b"),
        ("Revenue ($)", "revenue_"),
        ("a_______b", "a__b"),
        ("Café", "caf"),
    ],
)
def test_normalize_header(header, name):
    assert frames.normalize_header(header) == name


def test_normalize_headers_rejects_name_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["Day Part", "Check ID"])
    assert frames.normalize_headers(df).columns == ["day_part", "check_id"]
    with pytest.raises(ValueError, match="day_part"):
        frames.normalize_headers(df.toDF("Day Part", "day-part"))


def test_conform_schema_renames_casts_and_drops_columns(spark):
    df = spark.createDataFrame([("7", "x", 1)], "old string, extra string, b int")
    schema = StructType.fromDDL("b string, new bigint")
    conformed = frames.conform_schema(df, schema, {"old": "new"})
    assert conformed.dtypes == [("b", "string"), ("new", "bigint")]
    assert_rows(conformed, [("1", 7)])


def test_fill_defaults_casts_to_column_type(spark):
    df = spark.createDataFrame([(None, None), ("x", 2)], "a string, b int")
    assert_rows(frames.fill_defaults(df, 0), [("0", 0), ("x", 2)])
    assert_rows(frames.fill_defaults(df, {"b": 1}), [(None, 1), ("x", 2)])


def test_filter_positive_and_sorted_report(spark):
    df = spark.createDataFrame([(2, 1), (None, 1), (1, 0), (3, 5)], "a int, b int")
    assert_rows(frames.filter_positive(df, "a", "b"), [(2, 1), (3, 5)])
    assert [row.a for row in frames.sorted_report(df, ["a"]).collect()] == [
        1,
        2,
        3,
        None,
    ]
    assert [
        row.a for row in frames.sorted_report(df, [desc("b"), "a"], 2).collect()
    ] == [3, 2]


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_surrogate_keys_do_not_depend_on_partitioning(spark, settings, partitions):
    settings(
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(partitions)
    rows = [(rng.choice(["hot", "hot", "a", "Z", "é", None]), i) for i in range(600)]
    df = spark.createDataFrame(rows, "name string, tie int")
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], -row[1]))
    keyed_df = assign_surrogate_key(df, ["name", desc("tie")], "id", start=2**40)
    assert_rows(keyed_df, [(i, *row) for i, row in enumerate(sorted_rows, start=2**40)])


def test_top_k_overall_and_per_group(spark):
    df = spark.createDataFrame(
        [("x", 1), ("x", 3), ("x", 2), (None, 9)], "site string, n int"
    )
    assert_rows(top_k(df, "n", ["site"], 2, "rank"), [(1, None, 9), (2, "x", 3)])
    per_site = top_k(df, "n", ["site"], 2, "rank", by=["site"])
    assert_rows(per_site, [("x", 1, 3), ("x", 2, 2), (None, 1, 9)])


def test_modal_value_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame(
        [("x", 3), ("x", 2), ("y", 1), ("y", 5), ("y", 5)], ["k", "v"]
    )
    assert_rows(modal_value(df, ["k"], "v", "usual"), [("x", 2, 2), ("y", 5, 3)])


@pytest.mark.parametrize("broadcast_limit", [0, 1])
def test_split_hot_keys_isolates_all_hot_key_rows(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr("trayline.operators.skew.MAX_BROADCAST_KEYS", broadcast_limit)
    df = spark.createDataFrame([(1,)] * 4 + [(2,)] * 3, "key int")
    regular_df, hot_df = split_hot_keys(df, ["key"], limit=3)
    assert_rows(regular_df, [(2,)] * 3)
    assert_rows(hot_df, [(1,)] * 4)
    assert split_hot_keys(df, ["key"], limit=4) == (df, None)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_dimension_join_matches_small_dimension_join(spark, monkeypatch, how):
    keys = [1] * 9 + [None] * 5 + [8] * 4 + [2, 2, 3, 9]
    fact = spark.createDataFrame(list(enumerate(keys)), "line int, key int")
    dimension = spark.createDataFrame(
        [(key, str(key)) for key in range(5)], "key int, name string"
    )
    expected = list(map(tuple, join_dimension(fact, dimension, ["key"], how).collect()))
    monkeypatch.setattr("trayline.operators.skew.SMALL_DIMENSION_ROWS", 2)
    monkeypatch.setattr("trayline.operators.skew.MAX_BROADCAST_KEYS", 3)
    assert_rows(join_dimension(fact, dimension, ["key"], how), expected)
