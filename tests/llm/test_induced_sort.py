"""Tests for the disk-backed priority queue and suffix sorter on data far over the memory budget."""

import heapq
import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from trayline.llm.external import PriorityQueue, SpillableArray, Workspace, make_records
from trayline.llm.induced_sort import sorted_suffixes

RUNS = st.tuples(
    st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab", b"aab"]), st.integers(1, 30)
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("spill with a space")


def assert_suffixes_sorted(text, max_lcp, workspace):
    text_array = SpillableArray(workspace, np.uint8, [np.frombuffer(text, np.uint8)])
    actual = [
        pair for block in sorted_suffixes(text_array, max_lcp) for pair in zip(*block)
    ]
    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + max_lcp] for start in suffix_array]
    assert actual == list(
        zip(
            suffix_array,
            (len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)),
        )
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(RUNS, max_size=12), st.integers(1, 3), st.sampled_from([1, 7, 100, 300])
)
def test_sorts_suffixes_of_runs_and_periodic_text(folder, runs, num_copies, max_lcp):
    text = b"".join(pattern * count for pattern, count in runs) * num_copies
    with Workspace(folder.as_uri(), 1 << 20) as workspace:
        assert_suffixes_sorted(text, max_lcp, workspace)


@pytest.mark.parametrize("memory_bytes", [1 << 10, 1 << 14])
def test_sort_spills_to_disk_and_cleans_up(folder, memory_bytes):
    words = generate_text(100, 1).encode()
    text = (
        words
        + bytes(range(256))
        + words[100:]
        + b"z" * 150
        + random.Random(1).randbytes(300)
    )
    with Workspace(folder.as_uri(), memory_bytes) as workspace:
        assert_suffixes_sorted(text, 100, workspace)
        assert workspace.spilled_bytes > 10 * len(text)
    assert list(folder.iterdir()) == []


def test_peak_memory_does_not_scale_with_shard_size(folder):
    def measure_peak_memory(num_words):
        text = np.frombuffer(generate_text(num_words, 1).encode(), np.uint8)
        with Workspace(folder.as_uri(), 1 << 18) as workspace:
            tracemalloc.start()
            num_suffixes = sum(
                len(block)
                for block, _ in sorted_suffixes(
                    SpillableArray(workspace, np.uint8, [text]), 100
                )
            )
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
        assert num_suffixes == len(text)
        return peak_bytes

    assert measure_peak_memory(24_000) < 2 * measure_peak_memory(4_000)


def test_priority_queue_accepts_pushes_while_draining(folder):
    rng = np.random.default_rng(0)
    pending_keys = rng.integers(0, 500, 9000).tolist()
    with Workspace(folder.as_uri(), 1 << 11) as workspace:
        queue = PriorityQueue(workspace, [("key", np.int64)])
        for start in range(0, len(pending_keys), 30):
            queue.push(make_records(queue.dtype, key=pending_keys[start : start + 30]))
        heapq.heapify(pending_keys)
        for block in queue.drain():
            assert block["key"].tolist() == [heapq.heappop(pending_keys) for _ in block]
            new_keys = block["key"][-1] + rng.integers(0, 50, len(block) // 3)
            queue.push(make_records(queue.dtype, key=new_keys))
            for key in new_keys.tolist():
                heapq.heappush(pending_keys, key)
    assert pending_keys == []
