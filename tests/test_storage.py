"""Tests for the table store, CSV, JDBC, scratch space and input validation."""

from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from tests.support.stops import stop_before_commit
from tests.support.tables import assert_rows
from trayline.session import run_concurrently
from trayline.sources.csv import export_csv, read_csv, read_csv_sheet
from trayline.sources.inputs import read_validated_parquet
from trayline.sources.schemas import SchemaError
from trayline.sources.scratch import (
    create_local_dataframe,
    materialize,
    release,
    create_scratch_folder,
    scratch_scope,
)
from trayline.sources.store import MAX_PARTS, TableStore, partition_by_week

# Synthetic strings covering CSV and SQL quoting and escaping edge cases.
PIECES = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "'",
    "é\N{HOT PEPPER}",
    "null",
    "\0",
]
EDGE_CASE_TEXTS = [None, *map("".join, product(PIECES, repeat=3)), "long " * 20_000]


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key int, value string")


def test_replace_append_and_upsert(spark, store, table):
    for df in (table((1, "a"), (1, "b"), (2, "c")), table((1, "d"), (3, "e"))):
        with store.commit(last_size=df.count()) as commit:
            commit.replace("replaced", df)
            commit.append("appended", df)
            commit.upsert("upserted", df, ["key"])

    reopened = TableStore(spark, store.root)
    assert reopened.notes == {"last_size": 2}
    assert_rows(reopened.read_table("replaced"), [(1, "d"), (3, "e")])
    assert reopened.read_table("appended").count() == 5
    assert_rows(reopened.read_table("upserted"), [(1, "d"), (2, "c"), (3, "e")])
    keys = table((1, ""), (3, ""), (9, "")).select("key")
    assert_rows(reopened.lookup("upserted", keys), [(1, "d"), (3, "e")])


def test_upsert_deletes_withdrawn_rows_unless_reinserted(store, table):
    with store.commit() as commit:
        commit.upsert("t", table((1, "a"), (2, "b"), (3, "c")), ["key"])
    with store.commit() as commit:
        commit.upsert(
            "t", table((2, "new")), ["key"], withdrawn=table((1, "a"), (2, "b"))
        )
    assert_rows(store.read_table("t"), [(2, "new"), (3, "c")])


def test_compaction_preserves_rows_and_supersedes_old_folders(store, table):
    for value in "ab":
        with store.commit() as commit:
            commit.upsert("t", table((1, value), (ord(value), value)), ["key"])
    old_folders = store.locations("t")
    store.compact("t")
    with store.commit() as commit:
        commit.upsert("t", table((97, "c")), ["key"])

    assert_rows(store.read_table("t"), [(1, "b"), (97, "c"), (98, "b")])
    assert store.superseded() == old_folders
    assert all(Path(folder).exists() for folder in old_folders)


def test_part_count_stays_bounded_and_lookup_prunes_weekly_partitions(spark, store):
    def build_batch(*weeks):
        rows = [
            (date(2024, 1, 4) + timedelta(weeks=week), max(weeks)) for week in weeks
        ]
        return create_local_dataframe(spark, rows, "day date, batch int")

    for week in range(20):
        with store.commit() as commit:
            late_weeks, deletes = [2] * (week == 11), (
                build_batch(5) if week == 9 else None
            )
            commit.upsert(
                "t",
                build_batch(week, *late_weeks),
                ["day"],
                deletes,
                partition_by_week("day"),
            )
        assert len(store.locations("t")) <= MAX_PARTS
    expected = [11 if week == 2 else week for week in range(20) if week != 5]
    assert [
        row.batch for row in store.read_table("t").orderBy("day").collect()
    ] == expected

    result = store.lookup("t", build_batch(0, 19).select("day"))
    assert_rows(result.select("batch"), [(0,), (19,)])
    assert len(result.inputFiles()) == 2
    assert store.lookup("t", build_batch(30).select("day")).collect() == []


def test_interrupted_commit_leaves_tables_unchanged(spark, store, table):
    store.write_tables({"a": table((1, "old")), "b": table((1, "old"))})
    with stop_before_commit(2):
        store.write_tables({"a": table((1, "new")), "b": table((1, "new"))})
    for name in "ab":
        assert_rows(TableStore(spark, store.root).read_table(name), [(1, "old")])


def test_write_from_stale_snapshot_is_rejected(spark, store, table):
    TableStore(spark, store.root).write_tables({"t": table((1, "first"))})
    with pytest.raises(FileExistsError):
        store.write_tables({"t": table((1, "second"))})


def test_store_opens_at_latest_commit(spark, store):
    for number in range(1, 20):
        with store.commit(number=number):
            pass
        assert TableStore(spark, store.root).notes == {"number": number}


def test_append_rejects_schema_mismatch(spark, store, table):
    store.write_tables({"t": table((1, "a"))})
    with pytest.raises(ValueError, match="differ"), store.commit() as commit:
        commit.append("t", spark.range(1))
    with pytest.raises(LookupError, match="other"):
        store.read_table("other")


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [(text, i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    df = spark.createDataFrame(rows, "first string, id int, last string")
    export_csv(df, str(tmp_path / "out"))
    assert_rows(read_csv(spark, str(tmp_path / "out"), df.schema), rows)


def test_csv_sheet_columns_are_matched_by_header(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    path.write_bytes(b'Margin Group,Note, Category-ID\r\n"Food, hot",x,7\r\n,,8\r\n')
    schema = StructType.fromDDL("category_id bigint, margin_group string")
    assert_rows(read_csv_sheet(spark, str(path), schema), [(7, "Food, hot"), (8, None)])
    with pytest.raises(SchemaError, match="cat_level1 missing"):
        read_csv_sheet(spark, str(path), schema.add("cat_level1", "string"))


def test_schema_validation_allows_widening_but_not_narrowing_or_missing_columns(
    spark, tmp_path
):
    path = str(tmp_path / "t")
    spark.sql("SELECT 1 AS id, 1.5BD AS price, 1.234BD AS fine").write.parquet(path)
    widened = read_validated_parquet(
        spark, path, StructType.fromDDL("price decimal(18,2), id bigint")
    )
    assert_rows(widened, [(Decimal("1.50"), 1)])
    with pytest.raises(SchemaError, match=r"fine is decimal\(4,3\).*name is missing"):
        read_validated_parquet(
            spark, path, StructType.fromDDL("fine decimal(18,2), name string")
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outside = create_scratch_folder(spark, "stage")
    with scratch_scope():
        (inside,) = run_concurrently(
            spark, lambda: create_scratch_folder(spark, "stage")
        )
        assert Path(inside).exists()
    assert Path(outside).exists() and not Path(inside).exists()


def test_release_deletes_only_intermediate_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    scratch_df = materialize(spark.range(3))
    release(input_df, scratch_df)
    assert input_df.count() == 3
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "stage")
