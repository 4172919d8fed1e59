"""Test that the frequent combos query bounds the number of rows per task."""

import re

import pytest

from tests.support.tables import assert_matches_reference_sql, assert_rows
from trayline.plans.baskets.contents import basket_count
from trayline.plans.baskets.queries import frequent_combos


@pytest.mark.parametrize("huge_basket", [1, 3000])
def test_basket_count_scales_partitions_with_line_count(
    spark, plans, monkeypatch, huge_basket
):
    monkeypatch.setattr("trayline.operators.partitioning.ROWS_PER_TASK", 600)
    monkeypatch.setattr("trayline.operators.skew._MAX_SHUFFLED_COPIES", 500)
    lines_df = spark.range(6000).selectExpr(
        f"if(id < {huge_basket}, 0, id) AS transaction_id"
    )
    assert_rows(basket_count(lines_df), [(6001 - huge_basket,)])
    assert "REPARTITION_BY_NUM" in plans[-1]


def test_avoids_shuffle_joins_that_would_skew_on_popular_items(
    spark, small_dir, plans, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_reference_sql(
        frequent_combos(spark, small_dir), small_dir, "frequent_combos"
    )
    assert not re.search("SortMergeJoin|ShuffledHashJoin", "".join(plans))
