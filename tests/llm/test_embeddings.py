"""Tests for the embedding index against brute-force pairwise cosine similarity."""

import math

import duckdb
import numpy as np
import pyarrow as pa

from tests.llm.corpus import connected_components, sorted_rows
from trayline.llm import queries
from trayline.llm.definitions import EMBEDDING_NEAR_DUPLICATES
from trayline.llm.embeddings import IndexConfig, cluster_embeddings


def create_embeddings_df(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    conflicting_columns = dict.fromkeys(
        ["node", "copies", "n_links", "kept"], pa.nulls(len(ids), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns))


def l2_normalize(vectors):
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    noise = rng.standard_normal(vectors.shape)
    noise = l2_normalize(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * noise


def search(spark, vectors, index_config):
    vectors = vectors.astype(np.float32)
    embeddings_df = create_embeddings_df(spark, range(len(vectors)), list(vectors))
    actual = (
        cluster_embeddings(embeddings_df, indexing=index_config)
        .orderBy("vec_id")
        .toPandas()
    )
    return actual, (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.standard_normal((2000, 64)))
    neighbours = 5 * make_vectors_at_cosine(
        originals, rng.uniform(0.94, 0.96, 2000), rng
    )
    actual, adjacency = search(
        spark, np.vstack([originals, neighbours]), IndexConfig(sample_values=64 * 2000)
    )
    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert actual.n_links.sum() >= 0.97 * adjacency.sum() > 1500


def test_near_duplicate_link_counts_are_exact_across_tiles(spark):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.standard_normal((200, 16)))
    cluster = make_vectors_at_cosine(
        background[[0] * 300], rng.uniform(0.96, 1, 300), rng
    )
    vectors = np.vstack([background, cluster, cluster[[0] * 100]])
    actual, adjacency = search(
        spark, vectors, IndexConfig(16 * 40, 1.0, tile_members=50, tile_queries=90)
    )
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert actual.component_id.tolist() == list(
        map(min, connected_components(600, np.argwhere(adjacency)))
    )


def test_finds_all_links_when_a_dense_cluster_skews_the_input(spark):
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.standard_normal((4000, 64)))
    cluster = make_vectors_at_cosine(
        background[[0] * 2000], rng.uniform(0.98, 1, 2000), rng
    )
    actual, adjacency = search(spark, np.vstack([background, cluster]), IndexConfig())
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert actual.kept.sum() == 4000


def test_large_cluster_avoids_pairwise_comparison(spark):
    """A pairwise comparison would need twenty billion cosine similarities."""
    embedding_expr = (
        "array(1F, float(sin(id) / 50), float(cos(id) / 50), float(id / 1e7))"
    )
    cluster_df = spark.range(200_000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding"
    )
    result_df = cluster_embeddings(cluster_df, indexing=IndexConfig(sample_values=8000))
    assert result_df.groupBy("n_links", "component_id").count().collect() == [
        (199_999, 0, 200_000)
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 0]] * 2
    rows = [
        *(
            (100 + index, vector, 0, 100 + index)
            for index, vector in enumerate(invalid_vectors)
        ),
        (5, [3e38, 3e38], 3, 4),
        (4, [1e-40, 1e-40], 3, 4),
        (4, [1e-40, 1e-40], 3, 4),
        (None, [1, 1.1], 3, 4),
        (None, [1, -1], 0, None),
        (6, [-1, -1], 0, 6),
        (7, [1, 1, 0], 0, 7),
        (9, [1] * 5000, 1, 8),
        (8, [2] * 5000, 1, 8),
    ]
    ids, vectors, _, _ = zip(*rows)
    expected = [
        (i, n_links, component, i is not None and i == component)
        for i, _, n_links, component in rows
    ]
    actual = cluster_embeddings(create_embeddings_df(spark, ids, vectors)).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
    assert cluster_embeddings(create_embeddings_df(spark, [], [])).collect() == []


def test_matches_duckdb_on_sample_embeddings(spark, small_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{small_dir}/embeddings.parquet'")
        expected = conn.sql(EMBEDDING_NEAR_DUPLICATES).fetchall()
    actual = queries.embedding_near_duplicates(spark, small_dir).collect()
    assert sorted_rows(actual) == sorted_rows(expected)
