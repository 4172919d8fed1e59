"""Tests that wide shuffles use small input splits, since their map tasks buffer rows."""

import pytest

from trayline.operators.partitioning import by_hash, by_range

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("partition", [by_hash, by_range])
def test_split_size_is_reduced_only_for_wide_shuffles(
    spark, tmp_path, monkeypatch, partition
):
    monkeypatch.setattr("trayline.session._INPUT_BYTES_PER_PARTITION", 10_000)
    session = spark.newSession()
    path = str(tmp_path / "lines")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.range(8000, numPartitions=8).write.parquet(path)
    lines = session.read.parquet(path)

    def count_scan_tasks():
        return lines.selectExpr("spark_partition_id()").distinct().count()

    partition(lines, 45_000_000, "id")
    assert count_scan_tasks() == 1
    repartitioned = partition(lines, 270_000_000, "id")
    assert count_scan_tasks() == 8
    assert sorted(row.id for row in repartitioned.collect()) == list(range(8000))


def test_configured_split_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, "64m")
    by_hash(session.range(1), 270_000_000, "id")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == "64m"
