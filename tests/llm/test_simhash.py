"""Test SimHash fingerprints and clusters against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import connected_components, sorted_rows, edge_case_rows
from trayline.llm import queries
from trayline.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_by_simhash,
)

ALL_BITS = 2**64 - 1


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_duplicate_components(fingerprints):
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return connected_components(len(fingerprints), edges)


def reference_simhash_clusters(ids, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    clusters = (
        {ids[i] for i in component} - {None}
        for component in near_duplicate_components(fingerprints)
    )
    return list(
        zip(ids, fingerprints, (min(cluster, default=None) for cluster in clusters))
    )


@pytest.mark.parametrize("count", [0, 10**5, 10**8, 10**11])
def test_at_least_one_block_mask_matches_at_hamming_distance_three(count):
    masks = block_masks(count, 3)
    for bits in combinations(range(64), 3):
        flipped_bits = sum(1 << bit for bit in bits)
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)
    base = rng.getrandbits(64)
    variable_bits = [0, 63, *rng.sample(range(1, 63), 18)]
    flip_masks = (
        sum(1 << bit for bit in variable_bits if rng.random() < 0.4) for _ in range(500)
    )
    fingerprints = list({base ^ mask for mask in flip_masks})
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges = find_near_duplicate_edges(
        spark.createDataFrame(signed_rows, "node long"), 3, bucket_size=12
    ).collect()

    pairs = [[fingerprints.index(node & ALL_BITS) for node in edge] for edge in edges]
    expected = near_duplicate_components(fingerprints)
    assert connected_components(len(fingerprints), pairs) == expected
    assert 20 < len(set(map(min, expected))) < 400


def test_sample_documents_match_reference(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = [
        (i, f"{f:016x}", c)
        for i, f, c in reference_simhash_clusters(table["doc_id"], table["text"])
    ]
    actual = queries.simhash_near_duplicates(spark, small_dir).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    ids, texts, _ = zip(*edge_case_rows())
    actual = [
        (i, fingerprint & ALL_BITS, c)
        for i, fingerprint, c in cluster_by_simhash(odd_docs).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(reference_simhash_clusters(ids, texts))
    assert cluster_by_simhash(no_docs).collect() == []


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    ids = [(row.doc_id,) for row in deduplicated_df.collect()]
    assert sorted_rows(ids) == sorted_rows(
        (i,) for i in (-(2**62), 4, 5, 6, 7, 7, 8, 9, None)
    )
