"""Test that joining baskets to their checks keeps partition sizes bounded."""

import re

import pytest

from tests.support.plans import get_query_plan
from tests.support.tables import assert_matches_reference_sql, read_table, write_table
from trayline.catalog import QUERIES


@pytest.mark.parametrize("name", ["beverage_attach_rate", "day_part_top_pairs"])
def test_partition_count_scales_with_checks_when_they_outnumber_lines(
    spark, small_dir, tmp_path, settings, monkeypatch, name
):
    monkeypatch.setattr("trayline.operators.partitioning.ROWS_PER_TASK", 50)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    checks = read_table(small_dir, "booked_checks")
    write_table(tmp_path, "booked_checks", checks)
    write_table(tmp_path, "booked_items", read_table(small_dir, "booked_items"))
    write_table(tmp_path, "booked_lines", read_table(small_dir, "booked_lines")[:200])
    result_df = QUERIES[name](spark, str(tmp_path))
    partition_counts = re.findall(
        r"hashpartitioning\(transaction_id#\w+, (\d+)\)", get_query_plan(result_df)
    )
    assert len(checks) / min(map(int, partition_counts)) <= 50
    assert_matches_reference_sql(result_df, tmp_path, name)
