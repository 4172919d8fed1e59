"""Test insult deobfuscation and how the toxicity model generalises to unseen text.

All text here, including the insults and obfuscations, is synthetic.
"""

import random
import tracemalloc
from itertools import product

import pytest
from pyspark.sql.functions import coalesce, lit

from tests.llm.corpus import (
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    generate_text,
)
from trayline.llm import queries
from trayline.llm.deobfuscation import Deobfuscator
from trayline.llm.toxicity import THRESHOLD, drop_toxic, fit_toxicity, score_toxicity

INSULTS = ["idiot", "loser", "scum", "stupid", "ärschö"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "L0$3R": "loser",
    "s c u m": "scum",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiid": "stupid",
    "stuupid": "stupid",
    "iiddiioott": "idiot",
    "5 t u p 1 d": "stupid",
    "id-i*t": "idiot",
    "l000ser": "loser",
    "ä r s c h ö": "ärschö",
    "idiot!!!": "idiot!",
}


def labelled_rows(num_rows):
    rng = random.Random(0)
    for doc_id in range(num_rows):
        words = generate_text(rng.randint(10, 200), doc_id).split()
        is_toxic = doc_id % 5 == 0
        words += rng.sample(INSULTS, 2) * is_toxic
        rng.shuffle(words)
        yield doc_id, " ".join(words), int(is_toxic)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = list(labelled_rows(600))
    labels_df = create_labels_df(spark, [(doc_id, toxic) for doc_id, _, toxic in rows])
    return fit_toxicity(
        create_documents_df(spark, [row[:2] for row in rows]), labels_df
    )


@pytest.mark.parametrize(("disguised", "meant"), OBFUSCATIONS.items())
def test_restores_obfuscated_words(model, disguised, meant):
    deobfuscate = Deobfuscator(model.characters)
    assert deobfuscate(disguised) == meant
    assert deobfuscate(f"Kalo {disguised} mine.") == f"kalo {meant} mine."


def test_plain_text_is_only_lowercased(model):
    text = f"{generate_text(200, 5).replace('k', 'K')}, 2024.\n\n漢字"
    assert Deobfuscator(model.characters)(text) == text.lower()


@pytest.mark.parametrize("span", ["1d1*t", "k 4 l 0", "saaa$e", "r.u-1!"])
def test_decoder_finds_minimum_cost_path(model, span):
    deobfuscator = Deobfuscator(model.characters)
    costs = model.characters.costs.reshape([32] * 4)

    def compute_path_cost(path):
        context = (0, 0, 0)
        total = sum(cost for _, _, cost in path)
        for symbol in [*(symbol for output, symbol, _ in path if output), 0]:
            total += float(costs[(*context, symbol)]) if symbol or any(context) else 0
            context = (*context[1:], symbol) if symbol else (0, 0, 0)
        return total

    candidates = [
        deobfuscator.readings(char, char == prev)
        for prev, char in zip(f"\n{span}", span)
    ]
    best_path = min(product(*candidates), key=compute_path_cost)
    assert deobfuscator.best_reading(span) == "".join(
        output for output, _, _ in best_path
    )


@pytest.mark.parametrize("steps", [1, 2, 7])
def test_decoding_is_independent_of_chunk_size(model, monkeypatch, steps):
    span = " ".join(OBFUSCATIONS).lower()
    decode = Deobfuscator(model.characters).best_reading
    expected = decode(span)
    monkeypatch.setattr("trayline.llm.deobfuscation._STEPS_AT_ONCE", steps)
    assert decode(span) == expected


def test_long_word_uses_bounded_memory_and_is_not_cached(model):
    deobfuscate = Deobfuscator(model.characters)
    word = "1d10t" + "kalo" * 25_000
    tracemalloc.start()
    try:
        assert deobfuscate(word) == "idiot" + word[5:]
        peak_bytes = tracemalloc.get_traced_memory()[1]
        max_retained_bytes = max(
            trace.size for trace in tracemalloc.take_snapshot().traces
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30 * len(word) and max_retained_bytes < len(word)


def test_detects_obfuscated_insults_at_start_and_end_of_text(spark, model):
    clean_text = generate_text(150, 1000)
    texts = [
        clean_text,
        f"{clean_text} 1d10t kalo s c u m",
        f"l000ser kalo s.t.u.p.i.d {clean_text}",
    ]
    filtered_df = drop_toxic(create_documents_df(spark, list(enumerate(texts))), model)
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_edge_case_scores_depend_only_on_text(odd_docs, no_docs, model):
    scored_df = score_toxicity(odd_docs, model)
    assert scored_df.columns == [*odd_docs.columns, "restored_text"]
    rows = scored_df.select(coalesce("text", lit("")).alias("text"), "score").collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score < THRESHOLD for row in rows
    )
    assert len(set(rows)) == len({row.text for row in rows})
    assert sorted_rows(drop_toxic(odd_docs, model).collect()) == sorted_rows(
        odd_docs.collect()
    )
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(7, 0), (7, 0), (None, 1), (4, None), (2, 0), (99, 1)]]
)
def test_drops_no_rows_without_positive_training_examples(spark, odd_docs, labels):
    model = fit_toxicity(odd_docs, create_labels_df(spark, labels))
    assert drop_toxic(odd_docs, model).count() == len(edge_case_rows())


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scores = (
        queries.toxicity_scores(spark, medium_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    labels = queries.read_table(spark, medium_dir, "labels").toPandas()
    is_held_out = scores.held_out[labels.doc_id].to_numpy()
    held_out = labels[is_held_out].join(scores, "doc_id")
    assert (held_out.predicted == held_out.toxic).mean() > 0.93
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02

    labels.loc[is_held_out, "toxic"] = 1 - labels.toxic[is_held_out]
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    rerun_scores = (
        queries.toxicity_scores(spark, str(tmp_path))
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert rerun_scores.equals(scores)
