"""Tests for the Pitman-Yor language model and its Chinese restaurant process sampler.

The sampler is checked against exact enumeration, and the model against probability invariants.
"""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support.tables import assert_rows
from trayline.llm import queries
from trayline.llm.pitman_yor import SamplingConfig, score_texts
from trayline.llm.seating import MAX_PORTION_SIZE, Restaurant

SHORT_CHAIN = SamplingConfig(burn_in=0, samples=1)


def seatings(customers):
    """Return the table sizes for every seating arrangement of distinguishable customers."""
    if not customers:
        return [()]
    return [
        (*sizes[:table], (*sizes, 0)[table] + 1, *sizes[table + 1 :])
        for sizes in seatings(customers - 1)
        for table in range(len(sizes) + 1)
    ]


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


@pytest.mark.parametrize(("discount", "rate"), [(0.3, 0.5), (0.8, 3.0)])
def test_sampled_table_counts_match_exact_distribution(discount, rate):
    weights = np.zeros(8)
    for sizes in seatings(7):
        existing_table_weights = [
            seated - discount for size in sizes for seated in range(1, size)
        ]
        weights[len(sizes)] += rate ** len(sizes) * math.prod(existing_table_weights)
    samples = Restaurant(discount, 1).draw_tables(
        np.full(100_000, 7), np.full(100_000, rate), np.random.default_rng(0)
    )
    assert np.bincount(samples, minlength=8) / len(samples) == pytest.approx(
        weights / weights.sum(), abs=0.006
    )


def test_auxiliary_rate_sampling_preserves_posterior():
    restaurant = Restaurant(0.5, 2)
    customers = np.array([4, 3])
    base_probs = np.array([0.3, 0.1])
    weights = Counter()
    for arrangement in product(*map(seatings, customers)):
        table_counts = tuple(map(len, arrangement))
        new_table_weights = [
            2 + 0.5 * num_tables for num_tables in range(sum(table_counts))
        ]
        existing_table_weights = [
            seated - 0.5
            for sizes in arrangement
            for size in sizes
            for seated in range(1, size)
        ]
        weights[table_counts] += math.prod(
            [*new_table_weights, *existing_table_weights, *base_probs**table_counts]
        )

    table_counts, rng = np.ones((20_000, 2), int), np.random.default_rng(1)
    for _ in range(10):
        rates = (
            restaurant.draw_rates(table_counts.sum(axis=1), rng)[:, None] * base_probs
        )
        table_counts = restaurant.draw_tables(
            np.tile(customers, 20_000), rates.ravel(), rng
        ).reshape(-1, 2)
    observed = Counter(map(tuple, table_counts.tolist()))
    assert all(
        abs(observed[t] / 20_000 - w / weights.total()) < 0.012
        for t, w in weights.items()
    )


def test_splitting_large_customer_counts_preserves_mean_table_count():
    restaurant = Restaurant(0.6, 1)
    rng = np.random.default_rng(2)
    unsplit = restaurant.draw_tables(
        np.full(5000, MAX_PORTION_SIZE), np.full(5000, 40.0), rng
    )
    split = restaurant.draw_tables(
        np.full(5000, MAX_PORTION_SIZE + 1), np.full(5000, 40.0), rng
    )
    assert split.mean() == pytest.approx(unsplit.mean(), rel=0.03)
    assert restaurant.draw_tables(np.array([0, 1]), np.ones(2), rng).tolist() == [0, 1]


def test_text_probabilities_sum_to_one(spark):
    """The bigram model's Markov chain must terminate with probability 1.

    The scores of texts with up to two words fully determine the chain.
    """
    rng = random.Random(0)
    words = ["a", "b", "c", "d", "e", "unseen"]
    train_texts = [
        " ".join(rng.choices(words[:5], [9, 5, 2, 1, 1], k=6)) for _ in range(30)
    ]
    train_texts += ["a a " * 100]
    eval_texts = ["", *words, *map(" ".join, product(words, repeat=2))]
    docs = create_documents_df(spark, list(enumerate(eval_texts + train_texts)))
    sampling_config = SamplingConfig(burn_in=1, samples=2, tile_tokens=60)
    is_training = col("doc_id") >= len(eval_texts)
    scores, repartitioned_scores = (
        score_texts(df, is_training, sampling_config).orderBy("doc_id").toPandas().score
        for df in (docs, docs.repartition(3))
    )
    assert list(repartitioned_scores) == pytest.approx(list(scores), rel=1e-12)

    p_empty, p_one_word, p_two_words = np.split(
        10 ** scores.to_numpy()[: len(eval_texts)], [1, 7]
    )
    transitions = p_two_words.reshape(6, 6) / p_one_word[:, None]
    # Each entry is P(w | v) P(end | w) / P(end | v), so products telescope to text probabilities.
    assert p_empty[0] + p_one_word @ np.linalg.solve(
        np.eye(6) - transitions, np.ones(6)
    ) == pytest.approx(1)
    assert transitions[0, 0] > 2 * transitions[1, 0]


def test_scores_are_independent_of_strip_width(spark, monkeypatch):
    rng = random.Random(1)
    docs = create_documents_df(
        spark, [(n, " ".join(rng.choices("abcdefghijkl", k=9))) for n in range(50)]
    )
    grid_5x5_config = SamplingConfig(burn_in=0, samples=1, tile_tokens=20)

    def compute_scores():
        return list(
            score_texts(docs, lit(True), grid_5x5_config)
            .orderBy("doc_id")
            .toPandas()
            .score
        )

    single_strip_scores = compute_scores()
    monkeypatch.setattr("trayline.llm.pitman_yor._STRIP_TILES", 2)
    assert compute_scores() == pytest.approx(single_strip_scores, rel=1e-12)


def test_handles_edge_case_rows(odd_docs):
    rows = [
        (doc_id, doc_id is not None and doc_id > 4, tokenize(text))
        for doc_id, text, _ in edge_case_rows()
    ]
    counts = Counter(
        token for _, is_training, tokens in rows if is_training for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_training,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, is_training, tokens in rows
    ]
    scored_df = score_texts(odd_docs, col("doc_id") > 4, SHORT_CHAIN).where(
        "score BETWEEN -1e9 AND 0"
    )
    assert_rows(
        scored_df.select(
            "doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score"
        ),
        expected,
    )


def test_handles_empty_training_set(spark, no_docs):
    scored_df = score_texts(
        create_documents_df(spark, [(1, "a b")]), lit(False), SHORT_CHAIN
    )
    assert_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "score"),
        [(3, 0, 0.0, 0.0)],
    )
    assert score_texts(no_docs, lit(True), SHORT_CHAIN).collect() == []


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scored_pdf = (
        queries.language_model_scores(spark, medium_dir).where("held_out").toPandas()
    )
    assert scored_pdf.score.sum() > 0.95 * scored_pdf.base_score.sum()
    assert (scored_pdf.score > scored_pdf.base_score).mean() > 0.7
