"""End-to-end tests that every pipeline stage takes effect and handles edge-case rows.

All texts, including the toxic ones, are synthetic.
"""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_text
from tests.llm.test_toxicity import labelled_rows, create_labels_df
from tests.support.plans import assert_scalable
from trayline.llm.frames import stage, resolve_tokenizer_path
from trayline.llm.queries import BYTE_BPE_FILE


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels_df = create_labels_df(
        spark, [(doc_id + 1000, toxic) for doc_id, _, toxic in labelled_rows(500)]
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_removes_toxic_and_duplicate_content_and_keeps_clean_text(spark, folder, plans):
    labelled_docs = {
        doc_id + 1000: (text, toxic) for doc_id, text, toxic in labelled_rows(500)
    }
    original = generate_text(3000, 2001)
    passage = generate_text(60, 2002)
    injected_docs = {
        1: original,
        2: original,
        3: f"{original} more",
        4: f"{generate_text(80, 2003)} 1d10t kalo l000ser",
        5: f"{generate_text(200, 2004)}({passage})",
        6: f"{generate_text(200, 2005)}[{passage}]",
        7: passage,
    }
    rows = [
        *injected_docs.items(),
        *((doc_id, text) for doc_id, (text, _) in labelled_docs.items()),
    ]
    create_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")

    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    expected = {
        doc_id: text for doc_id, (text, toxic) in labelled_docs.items() if not toxic
    }
    expected |= {
        1: original,
        5: injected_docs[5],
        6: injected_docs[6].replace(passage, ""),
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected
    for plan in plans:
        assert_scalable(plan)


def test_readme_example_runs(spark, small_dir, tmp_path, capsys):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    example = readme.split("```python")[2].split("```")[0]
    example = example.replace("/data/corpus", small_dir).replace(
        "/warehouse", str(tmp_path)
    )
    exec(example, {"spark": spark})
    lengths_df = spark.read.parquet(f"{tmp_path}/sequences").selectExpr(
        "length(ids) / 4 AS tokens"
    )
    assert lengths_df.count() > 100 and lengths_df.filter("tokens != 1024").count() <= 1
    assert "kept_text" in capsys.readouterr().out


@pytest.mark.parametrize(("table", "survivors"), [("odd_docs", 9), ("no_docs", 0)])
def test_preserves_schema_for_edge_case_and_empty_input(
    request, spark, folder, table, survivors
):
    docs = input_df = request.getfixturevalue(table)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, transform in filter_stages:
        docs = stage(transform(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
    rows = docs.collect()
    assert all(
        row.score == "other" and (row.n_chars or 0) == len(row.text or "")
        for row in rows
    )
    assert (
        len(rows) == pack(spark, docs, folder).filter("start = 0").count() == survivors
    )
