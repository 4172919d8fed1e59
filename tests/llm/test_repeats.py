"""Tests for substring deduplication against a brute-force sliding-window reference."""

import os
import random
from itertools import groupby

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import struct

from tests.llm.corpus import create_documents_df, sorted_rows, generate_text
from trayline.llm import queries
from trayline.llm.definitions import REPEATED_PASSAGES
from trayline.llm.frames import document_key
from trayline.llm.repeats import ShardingConfig, remove_repeats, shard_repeats


def reference_remove_repeats(texts, min_bytes):
    """Yield the removed spans and remaining bytes of each text. Texts must be in corpus order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_removal_matches_reference(docs, min_bytes=100, sharding=ShardingConfig()):
    deduped_df = remove_repeats(docs, min_bytes, sharding)
    rows = deduped_df.select(
        struct(*document_key()), "text", "removed", "kept_bytes"
    ).collect()
    texts_by_key = dict(sorted({(row[0], row.text or "") for row in rows}))
    expected = dict(
        zip(texts_by_key, reference_remove_repeats(texts_by_key.values(), min_bytes))
    )
    assert len(rows) == docs.count()
    for key, _, removed_spans, kept_bytes in rows:
        assert (removed_spans, kept_bytes) == expected[key]


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert_removal_matches_reference(odd_docs)
    assert_removal_matches_reference(no_docs)


@pytest.mark.parametrize(("size", "max_count"), [(12, 2), (12, 1000), (2, 3)])
def test_removes_dense_repeats_in_small_shards(spark, size, max_count):
    rng = random.Random(size)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 60))) for _ in range(150)]
    docs = create_documents_df(spark, list(zip(rng.sample(range(1000), 150), texts)))
    assert_removal_matches_reference(
        docs, size, ShardingConfig(600, 1 << 14, max_count, max_tasks=3)
    )


def test_handles_duplicate_clusters_and_shared_boilerplate(spark):
    original = generate_text(80, 0)
    boilerplate = generate_text(9, 1)
    rng = random.Random(2)
    near_duplicates = [
        original[:pos] + "#" + original[pos:] for pos in rng.sample(range(500), 100)
    ]
    boilerplate_texts = [
        f"{generate_text(20, seed)} {boilerplate} {generate_text(20, -seed)}"
        for seed in range(10, 110)
    ]
    texts = [original] * 100 + near_duplicates + boilerplate_texts
    assert_removal_matches_reference(
        create_documents_df(spark, list(zip(rng.sample(range(300), 300), texts)))
    )


def test_retries_shard_when_worker_crashes_after_spilling(spark, monkeypatch, tmp_path):
    def crash_on_first_attempt(batches, min_bytes, workspace):
        yield from shard_repeats(batches, min_bytes, workspace)
        if workspace.spilled_bytes and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            os._exit(1)

    monkeypatch.setattr("trayline.llm.repeats.shard_repeats", crash_on_first_attempt)
    texts = [
        generate_text(100, 0),
        generate_text(100, 0).replace("kalo", "#", 1) + " and more",
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    assert_removal_matches_reference(
        docs, sharding=ShardingConfig(memory_bytes=1 << 11, max_tasks=1)
    )
    assert (tmp_path / "died").exists()


def test_long_periodic_text_keeps_only_first_period(spark):
    deduped_df = remove_repeats(
        create_documents_df(spark, [(1, "a" * 200_000), (2, "word " * 20_000)])
    )
    assert dict(deduped_df.select("doc_id", "kept_text").collect()) == {
        1: "a",
        2: "word ",
    }


def test_min_length_document_and_utf8_boundaries(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    texts = [
        f"é{passage[:98]}é",
        f"©{passage[:98]}è",
        passage[:99],
        "-" + passage[:50],
        passage[50:] + "-",
        passage,
        passage,
    ]
    rows = (
        remove_repeats(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed for row in rows] == [[], [(1, 101)], [], [], [], [], [(0, 100)]]
    assert (rows[1].kept_bytes, rows[1].kept_text) == (b"\xc2\xa8", "")


def test_matches_duckdb_on_sample_documents(spark, small_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(REPEATED_PASSAGES).fetchall()
    assert sorted_rows(
        queries.repeated_passages(spark, small_dir).collect()
    ) == sorted_rows(expected)
