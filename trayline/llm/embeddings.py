"""Find near-duplicate embeddings with a product-quantised inverted index and exact reranking.

Identical vectors are deduplicated before the search. Each distinct vector is a member of its
nearest inverted list and probes several lists as a query. A list's members and queries are
partitioned into tiles of bounded size. Each tile emits link counts and a spanning forest rather
than the matching pairs.

A list's *core* is the set of members within half the link radius of its centroid. By the triangle
inequality they are all linked, so dense clusters are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from trayline.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    min_component_labels,
)
from trayline.llm.frames import bounded_sample, label_components, stage
from trayline.llm.quantiser import Quantiser
from trayline.operators.skew import skew_join_with_counts, join_dimension
from trayline.sources.scratch import release

_QUERY_BATCH_SIZE = 256
_SAMPLES_PER_LIST = 16
# Allows for rounding error in single-precision squared distances.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building the IVF-PQ index.

    The index is trained on a hash-based sample of at most ``sample_values`` scalars (or 16 vectors,
    if that is more), which also bounds its size. Every vector is indexed. ``recall`` is the target
    recall of one-way probing for neighbours exactly at the threshold; a pair can be found from
    either of its vectors.
    """

    sample_values: int = 1 << 22
    recall: float = 0.98
    tile_members: int = 2048
    tile_queries: int = 8192


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    indexing: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns, for each input row, ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its
    component) and ``kept``.

    Two rows are linked if their double-precision cosine similarity is greater than or equal to
    ``threshold``. Vectors that are null, empty or zero, or contain a null or non-finite value, have
    no links, and vectors of different lengths are never linked. Duplicate rows are linked to each
    other. A null id never identifies a component and is never ``kept``.
    """
    cleaned = embeddings.select(
        "vec_id", when(_is_valid_embedding(), col("embedding")).alias("embedding")
    )
    valid_rows = cleaned.filter("embedding IS NOT NULL")
    distinct_vectors = valid_rows.groupBy("embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    nodes = stage(distinct_vectors.withColumn("node", monotonically_increasing_id()))

    matches = _search_neighbours(nodes, threshold, indexing)
    edges = matches.select(col("node").alias("a"), col("root").alias("b"))
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = label_components(nodes, edges).join(degrees, "node", "left")
    components = stage(components.drop("node", "first_id"))
    release(nodes, matches)

    labelled_rows = skew_join_with_counts(
        valid_rows, components, ["embedding"], "copies", col("vec_id")
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    invalid_rows = cleaned.filter("embedding IS NULL").select(
        "vec_id", lit(0), "vec_id"
    )
    result = labelled_rows.select("vec_id", n_links, "component_id").union(invalid_rows)
    return result.withColumn(
        "kept", (col("vec_id") == col("component_id")).eqNullSafe(True)
    )


def _is_valid_embedding() -> Column:
    all_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return all_finite & exists("embedding", lambda value: value != 0)


def _search_neighbours(
    nodes: DataFrame, threshold: float, indexing: IndexConfig
) -> DataFrame:
    """Return rows of ``node``, a partial count of linked rows (``links``) and a connected ``root``."""
    radius = math.sqrt(2 - 2 * threshold)
    quantiser = _fit_quantiser(nodes, radius, indexing)
    vectors = nodes.select(
        "node", "copies", "embedding", size("embedding").alias("length")
    )
    schema = f"{vectors.schema.toDDL()}, lists array<int>, code binary, error float, core boolean"
    index = stage(
        vectors.mapInArrow(
            partial(_encode_batches, quantiser=quantiser, radius=radius), schema
        )
    )

    key_cols = ["length", "list", "core"]
    members = index.withColumn("list", col("lists")[0])
    queries = (
        index.withColumns({"home": col("lists")[0], "from_core": col("core")})
        .withColumn("list", explode("lists"))
        .withColumn("core", explode(lit([False, True])))
        .filter("NOT (core AND from_core AND list = home)")
    )
    member_stats = members.groupBy(*key_cols).agg(
        ceil(count("*") / indexing.tile_members).alias("rows"),
        F.sum("copies").alias("total"),
        F.min("node").alias("root"),
    )
    member_stats = stage(member_stats)
    queries = join_dimension(queries, member_stats.select(*key_cols), key_cols)
    query_stats = queries.groupBy(*key_cols).agg(
        ceil(count("*") / indexing.tile_queries).alias("columns")
    )
    tile_counts = stage(
        member_stats.select(*key_cols, "rows").join(query_stats, key_cols)
    )

    def group_by_tile(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        tiled = join_dimension(df, tile_counts, key_cols)
        bucket = pmod(xxhash64("node"), col(bucket_col))
        replicas = explode(sequence(lit(0), col(replica_col) - 1))
        tiled = tiled.withColumn(bucket_col, bucket).withColumn(replica_col, replicas)
        return tiled.toDF(*tiled.columns).groupBy(*key_cols, "rows", "columns")

    queries = queries.drop("lists", "code", "error")
    tiles = group_by_tile(members, "rows", "columns").cogroup(
        group_by_tile(queries, "columns", "rows")
    )
    tile_matches = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, quantiser, radius, threshold),
        "node long, links long, root long",
    )
    core_members = join_dimension(members.filter("core"), member_stats, key_cols)
    matches = stage(
        tile_matches.union(
            core_members.select("node", col("total") - col("copies"), "root")
        )
    )
    release(index, member_stats, tile_counts)
    return matches


def _fit_quantiser(nodes: DataFrame, radius: float, indexing: IndexConfig) -> Quantiser:
    length = size("embedding")
    num_nodes, modal_length = nodes.agg(
        count("*"), mode(length, deterministic=True)
    ).first()
    sample = np.ones((1, 1))
    if num_nodes:
        eligible_rows = nodes.filter(length == modal_length).select("embedding")
        sampled_rows = bounded_sample(
            eligible_rows, "embedding", max(indexing.sample_values // modal_length, 16)
        )
        sample = _unit_vectors(sampled_rows.toArrow()["embedding"].combine_chunks())
    num_lists = max(min(2 * math.isqrt(num_nodes), len(sample) // _SAMPLES_PER_LIST), 1)
    return Quantiser.fit(sample, num_lists, radius, indexing.recall)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser, radius: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            vectors = _unit_vectors(rows["embedding"])
            offsets = np.arange(len(rows) + 1)
            list_ids, codes, errors = quantiser.encode(vectors)
            index_columns = {
                "lists": list_array(list_ids.ravel(), offsets * list_ids.shape[1]),
                "code": binary_array(codes.ravel(), offsets * codes.shape[1]),
                "error": errors,
                "core": quantiser.squared_offsets(vectors, list_ids[:, 0])
                < radius**2 / 4 - _TOLERANCE,
            }
            yield pa.record_batch(
                dict(zip(rows.column_names, rows.columns)) | index_columns
            )


def _search_tile(
    members: pa.Table,
    queries: pa.Table,
    quantiser: Quantiser,
    radius: float,
    threshold: float,
) -> pa.Table:
    """Select candidate pairs by PQ distance lookup, then rerank by exact cosine similarity.

    Each pair is counted in only one tile.
    """
    combined = pa.concat_tables(
        table.select(["node", "copies"]) for table in (members, queries)
    )
    nodes, first_indices, inverse = np.unique(
        combined["node"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = combined["copies"].to_numpy()[first_indices]
    member_indices, query_indices = np.split(inverse, [len(members)])
    member_vectors = _unit_vectors(members["embedding"].combine_chunks())
    query_vectors = _unit_vectors(queries["embedding"].combine_chunks())
    codes = flatten_bytes(members["code"].combine_chunks())[0].reshape(len(members), -1)
    probed_lists = (
        members["lists"].combine_chunks().flatten().to_numpy().reshape(len(members), -1)
    )
    assigned_lists = queries["home"].to_numpy()
    # Widen the radius by each member's quantisation error so no true neighbour is filtered out.
    max_sq_distances = (
        np.square(radius + members["error"].to_numpy())[:, None] + _TOLERANCE
    )

    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_batch = query_vectors[start : start + _QUERY_BATCH_SIZE]
        is_candidate = (
            quantiser.squared_distances(codes, probed_lists[0, 0], query_batch)
            <= max_sq_distances
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        similarities = member_vectors[rows] @ query_batch[columns].T
        is_linked = is_candidate[np.ix_(rows, columns)] & (similarities >= threshold)
        src = member_indices[rows]
        dst = query_indices[start + columns]
        has_reverse_probe = np.any(
            probed_lists[rows].T[:, :, None] == assigned_lists[start + columns], axis=0
        )
        is_linked &= (src[:, None] < dst) | ~has_reverse_probe
        link_counts[src] += is_linked @ copies[dst]
        link_counts[dst] += copies[src] @ is_linked
        edge_rows, edge_columns = np.nonzero(is_linked)
        roots = min_component_labels(
            len(nodes), roots[src[edge_rows]], roots[dst[edge_columns]]
        )[roots]
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
