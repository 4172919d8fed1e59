"""Test sketch-based estimates against exact counts."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, make_date

from tests.support.tables import run_reference_sql, read_table
from trayline.plans.menu import reach
from trayline.plans.menu.queries import approx_item_reach
from trayline.plans.sites.queries import approx_check_quantiles

FOLDERS = ["medium_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_quantiles_are_observed_totals_within_rank_tolerance(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    totals_by_group = defaultdict(list)
    for check in run_reference_sql(folder, "check_totals").to_pylist():
        totals_by_group[check["cost_center"], check["day_part"]].append(
            check["check_total"]
        )

    rows = approx_check_quantiles(spark, folder).collect()
    assert len(rows) == len(totals_by_group)
    for row in rows:
        totals = totals_by_group[row.cost_center, row.day_part]
        assert row.check_count == len(totals)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in totals
            assert sum(total < estimate for total in totals) <= (
                quantile + 0.005
            ) * len(totals)
            assert sum(total <= estimate for total in totals) >= (
                quantile - 0.005
            ) * len(totals)


@pytest.mark.parametrize("folder", FOLDERS)
def test_low_cardinality_reach_is_exact(spark, request, folder):
    folder = request.getfixturevalue(folder)
    check_ids = defaultdict(list)
    for line in read_table(folder, "pos_lines"):
        if None not in (line["check_id"], line["item_name"], line["sale_date"]):
            for period in (f"{line['sale_date']:%Y-%m}", "all"):
                check_ids[line["item_name"].split(" - ", 1)[-1], period].append(
                    line["check_id"]
                )
    actual = {
        tuple(row[:2]): tuple(row[2:])
        for row in approx_item_reach(spark, folder).collect()
    }
    assert actual == {key: (len(ids), len(set(ids))) for key, ids in check_ids.items()}


def test_high_cardinality_reach_is_within_tolerance_and_ignores_duplicates(spark):
    raw_df = spark.range(400_000).select(
        (col("id") % 300_000).alias("check_id"),
        lit("Coffee").alias("item_name"),
        make_date(lit(2024), floor(col("id") / 200_000) + 1, lit(1)).alias("sale_date"),
    )
    estimates, estimates_with_duplicates = (
        dict(
            reach.approx_item_reach(df).select("sale_period", "approx_checks").collect()
        )
        for df in (raw_df, raw_df.union(raw_df).repartition(3))
    )
    assert estimates == pytest.approx(
        {"2024-01": 200_000, "2024-02": 200_000, "all": 300_000}, rel=0.03
    )
    assert estimates_with_duplicates == estimates
