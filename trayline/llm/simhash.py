"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku et al., 2007).

Two fingerprints within Hamming distance ``d``, split into ``b`` blocks, match on at least ``b - d``
blocks. Only fingerprints that share such a combination of blocks need to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from trayline.llm.arrays import bounded_slices, flatten_values, min_component_labels
from trayline.llm.frames import (
    batch_udf,
    document_key,
    label_components,
    stage,
    sanitize_text,
)
from trayline.operators.skew import skew_join_with_counts
from trayline.sources.scratch import release

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_MEMBER_BATCH_SIZE = 1 << 13
# Bucket keys use this many bits beyond the bit length of the fingerprint count.
_EXTRA_KEY_BITS = 3


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text's word shingles, as a long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, so ties give 0. A text shorter than
    ``shingle_words`` is treated as a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return batch_udf(lambda: fingerprint_batch, "long")(sanitize_text(text))


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's minimum id) per row.

    Clusters are the connected components of fingerprints within Hamming distance ``max_distance``;
    no pair is missed. Duplicate rows are preserved. Rows with null ids are clustered normally but
    never supply the label, so a cluster of only null ids has a null ``component_id``.
    ``bucket_size`` caps the fingerprints compared pairwise in one bucket and does not affect the
    result.
    """
    fingerprints = stage(
        docs.select("doc_id", simhash("text", shingle_words).alias("node"))
    )
    clusters = _assign_components(
        fingerprints, col("doc_id"), max_distance, bucket_size
    )
    return clusters.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster: the one with the smallest id.

    Null ids sort last. Ties between rows with the same id are broken by a hash of their values.
    """
    key_columns = ["doc", "variant"]
    fingerprints = stage(
        docs.select(*document_key(), simhash("text", shingle_words).alias("node"))
    )
    clusters = _assign_components(
        fingerprints, struct(*key_columns), max_distance, bucket_size
    )
    canonical_rows = clusters.filter(struct(*key_columns) == col("component_id"))
    canonical_keys = stage(
        canonical_rows.groupBy(*key_columns).agg(F.count("*").alias("copies"))
    )

    keyed_docs = docs.select(*document_key(), struct("*").alias("row"))
    result = keyed_docs.join(
        canonical_keys.filter("copies = 1"), key_columns, "left_semi"
    )
    if not canonical_keys.filter("copies > 1").isEmpty():
        duplicates = keyed_docs.join(
            canonical_keys.filter("copies > 1"), key_columns, "left_semi"
        )
        selected_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        result = result.unionByName(duplicates.groupBy(*key_columns).agg(selected_row))
    return result.select("row.*")


def block_masks(fingerprint_count: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks to keep chance bucket collisions rare.
    """
    min_key_bits = fingerprint_count.bit_length() + _EXTRA_KEY_BITS
    num_blocks = next(
        b
        for b in count(max_distance + 1)
        if 64 * (b - max_distance) >= min_key_bits * b
    )
    blocks = [
        sum(1 << bit for bit in range(first, 64, num_blocks))
        for first in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    Near-duplicates skew bucket sizes. The pigeonhole principle also applies to the bits that vary
    within a bucket, so oversized buckets are split on those bits until they fit ``bucket_size``.
    """
    masks = array(
        *(lit(m).cast("long") for m in block_masks(nodes.count(), max_distance))
    )
    members = _assign_buckets(nodes, masks)
    verify = partial(_emit_verified_edges, max_distance=max_distance)
    edge_dfs, to_release = [], []
    while True:
        buckets = stage(
            members.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                bit_or("node").bitwiseXOR(bit_and("node")).alias("varying"),
            )
            .filter("varying != 0")
        )
        candidates = skew_join_with_counts(
            members, buckets, ["bucket"], "size", col("node")
        )
        candidates = stage(candidates.filter("size IS NOT NULL"))
        release(*to_release)
        to_release = [buckets, candidates]

        small_buckets = candidates.filter(col("size") <= bucket_size).groupBy("bucket")
        groups = small_buckets.agg(collect_list("node").alias("nodes")).select("nodes")
        edge_dfs.append(stage(groups.mapInArrow(verify, "a long, b long")))
        if (buckets.agg(F.max("size")).first()[0] or 0) <= bucket_size:
            release(*to_release)
            return reduce(DataFrame.union, edge_dfs)
        oversized = candidates.filter(col("size") > bucket_size)
        members = _assign_buckets(oversized, _refine_masks(max_distance + 1)).distinct()


def _assign_components(
    df: DataFrame, row_id: Column, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add ``component_id`` to fingerprinted rows, deduplicating fingerprints before the search."""
    nodes = stage(
        df.groupBy("node").agg(
            F.min(row_id).alias("first_id"), F.count("*").alias("rows")
        )
    )
    components = stage(
        label_components(
            nodes, find_near_duplicate_edges(nodes, max_distance, bucket_size)
        )
    )
    release(nodes)
    return skew_join_with_counts(
        df, components.drop("first_id"), ["node"], "rows", row_id
    )


def _assign_buckets(nodes: DataFrame, masks: Column) -> DataFrame:
    bucket = xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("bucket")
    return nodes.select("node", explode(masks).alias("mask")).select(bucket, "node")


def _refine_masks(num_blocks: int) -> Column:
    """Build masks that each combine a bucket's constant bits with one block of ``varying`` bits."""
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    block_bits = f"filter({varying_bits}, (bit, place) -> place % {num_blocks} = block)"
    mask = (
        f"aggregate({block_bits}, ~varying, (mask, bit) -> mask | shiftleft(1L, bit))"
    )
    return expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask})")


def _emit_verified_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check pairwise Hamming distances in each bucket and emit at most one edge per member."""
    for batch in batches:
        for rows in bounded_slices(batch["nodes"], _MEMBER_BATCH_SIZE):
            members, offsets = flatten_values(batch["nodes"][rows])
            nodes, node_indices = np.unique(members, return_inverse=True)
            bucket_end = np.repeat(offsets[1:], np.diff(offsets))
            left, pairs = np.arange(len(members)), []
            for gap in range(1, np.diff(offsets).max()):
                left = left[left + gap < bucket_end[left]]
                diff_bits = (members[left] ^ members[left + gap]).view(np.uint64)
                matches = left[np.bitwise_count(diff_bits) <= max_distance]
                pairs.append(node_indices[[matches, matches + gap]].astype(np.int32))
            roots = nodes[min_component_labels(len(nodes), *np.hstack(pairs))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(chunk)
    return int(np.packbits(votes > 0, bitorder="little").view("<i8")[0])
