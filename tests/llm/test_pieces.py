"""Tests for segmentation sampling: distribution, per-key determinism, and lossless decoding."""

import math
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import desc, lit

from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text
from trayline.llm import queries
from trayline.llm.frames import resolve_tokenizer_path
from trayline.llm.pieces import decode_pieces, sample_pieces


def segmentations(text, vocab):
    if not text:
        return [()]
    prefix_sizes = [size for size in range(1, len(text) + 1) if text[:size] in vocab]
    return [
        (vocab[text[:size]], *rest)
        for size in prefix_sizes
        for rest in segmentations(text[size:], vocab)
    ]


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_sampled_segmentations_match_exact_distribution(spark, piece_model, alpha):
    vocab = {
        piece_model.spellings[piece_id]: piece_id for piece_id in piece_model.ordinary
    }
    weights = {
        path: math.exp(alpha * piece_model.log_probabilities[list(path)].sum())
        for path in segmentations(" thé is".encode(), vocab)
    }
    samples_df = spark.range(40_000).select(
        sample_pieces(lit("thé is"), "id", piece_model, alpha)
    )
    counts = Counter(map(tuple, samples_df.toArrow()[0].to_pylist()))
    assert set(counts) <= set(weights) and len(counts) > 10
    for path, weight in weights.items():
        assert counts[path] / 40_000 == pytest.approx(
            weight / sum(weights.values()), abs=0.008
        )


def test_sampling_depends_only_on_key_and_seed(spark, piece_model):
    docs = create_documents_df(
        spark, [(doc_id, generate_text(50, doc_id % 3)) for doc_id in range(30)]
    )

    def collect_samples(df, seed):
        return dict(
            df.select(
                "doc_id", sample_pieces("text", "doc_id", piece_model, seed=seed)
            ).collect()
        )

    baseline = collect_samples(docs, 0)
    reseeded = collect_samples(docs, 1)
    assert collect_samples(docs.orderBy(desc("doc_id")).coalesce(1), 0) == baseline
    assert len({tuple(ids) for ids in [*baseline.values(), *reseeded.values()]}) == 60


def test_edge_case_rows_round_trip_and_match_sentencepiece(
    odd_docs, no_docs, piece_model
):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    ids_col = sample_pieces("text", "doc_id", piece_model)
    encoded_df = odd_docs.withColumn("ids", ids_col)
    rows = encoded_df.select(
        "doc_id", "text", "ids", decode_pieces("ids", piece_model)
    ).collect()
    for _, text, piece_ids, decoded in rows:
        assert decoded == (reference_tokenizer.decode(piece_ids) or "") == (text or "")
    assert len({(row.doc_id, tuple(row.ids)) for row in rows}) == len(
        set(edge_case_rows())
    )
    assert no_docs.select(ids_col).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, piece_model):
    lead_byte_id = int(piece_model.fallback[0xC3])
    ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 0, 1, 10**6],), ([lead_byte_id],)], "ids array<int>"
    )
    texts = [
        row[0] for row in ids_df.select(decode_pieces("ids", piece_model)).collect()
    ]
    assert texts == ["", "", "\N{REPLACEMENT CHARACTER}"]


def test_sample_documents_round_trip(spark, small_dir):
    rows = queries.sampled_segmentations(spark, small_dir).collect()
    assert rows and all(row.round_trip and row.n_pieces == len(row.ids) for row in rows)
