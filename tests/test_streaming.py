"""Tests for streaming jobs: late data, out-of-order arrival and failure recovery."""

import os
import random
from datetime import date
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.stops import stop_before_commit
from tests.support.tables import assert_rows, read_table, write_table
from tests.support.workbooks import HEADERS, build_workbook
from trayline.plans.ingest.exports import ingest_exports
from trayline.plans.ingest.queries import workbook_ingest
from trayline.sources.store import TableStore
from trayline.streaming import exports, lines


def remove_batch_commit(store_root, batch_id):
    """Delete a batch from Spark's commit log to simulate a crash just after the store commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(store_root, "_stream", "commits", name).unlink(missing_ok=True)


def build_export(check_id):
    return build_workbook({"POS": [HEADERS, [check_id]]})


def ingest_pending_exports(spark, folder, store):
    exports.start_export_ingestion(spark, str(folder), store.root).awaitTermination()
    reopened = TableStore(spark, store.root)
    return reopened.read_table("raw_lines").select("file_name", "check_id"), reopened


def test_stream_loads_each_file_exactly_once(spark, tmp_path, store):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(build_export(1))
    # Intentionally corrupt file.
    (folder / "bad.xlsx").write_bytes(b"not a workbook")
    ingest_pending_exports(spark, folder, store)
    (folder / "b.xlsx").write_bytes(build_export(1))
    loaded, reopened = ingest_pending_exports(spark, folder, store)
    assert_rows(loaded, [("a.xlsx", 1), ("b.xlsx", 1)])
    assert_rows(reopened.read_table("rejected_files"), [("bad.xlsx", "unreadable")])


def test_every_xlsx_file_is_loaded_or_rejected(spark, tmp_path, store):
    folder = tmp_path / "the exports"
    batch_store = TableStore(spark, f"{tmp_path}/batch")
    (folder / "jan").mkdir(parents=True)
    for new_files in (
        {
            "c.xlsx": build_export(1),
            "jan/c.xlsx": build_export(2),
            "jan/empty.xlsx": b"",
        },
        {"_north.xlsx": build_export(3)},
    ):
        for name, content in new_files.items():
            (folder / name).write_bytes(content)
        _, stream_store = ingest_pending_exports(spark, folder, store)
    ingest_exports(batch_store, str(folder))

    for target_store in (stream_store, batch_store):
        loaded = target_store.read_table("raw_lines").select("file_name", "check_id")
        assert_rows(loaded, [("c.xlsx", 1), ("jan/c.xlsx", 2)])
        rejected = [("jan/empty.xlsx", "unreadable"), ("_north.xlsx", "hidden_name")]
        assert_rows(target_store.read_table("rejected_files"), rejected)


def test_new_checkpoint_cannot_resume_existing_store(spark, tmp_path, store):
    with store.commit(stream_id="an earlier stream", batch_id=5):
        write_table(
            tmp_path / "bundles.parquet", "pos_workbooks", [("a.xlsx", build_export(1))]
        )
    with pytest.raises(StreamingQueryException, match="checkpoint is gone"):
        ingest_pending_exports(spark, tmp_path / "bundles.parquet", store)


def test_deduplicates_by_file_name_across_restarts(spark, tmp_path, store):
    folder = tmp_path / "bundles.parquet"
    write_table(folder, "pos_workbooks", [("a.xlsx", build_export(1))] * 2, "first")
    with stop_before_commit(1):
        ingest_pending_exports(spark, folder, store)
    ingest_pending_exports(spark, folder, store)
    remove_batch_commit(store.root, 0)

    next_batch = [("a.xlsx", build_export(2)), ("b.xlsx", build_export(3))]
    write_table(folder, "pos_workbooks", next_batch, "later")
    loaded, _ = ingest_pending_exports(spark, folder, store)
    assert_rows(loaded, [("a.xlsx", 1), ("b.xlsx", 3)])
