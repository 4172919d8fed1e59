"""Test WordPiece automaton token counts against greedy longest-match tokenisation."""

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import sorted_rows, edge_case_rows
from trayline.llm import queries
from trayline.llm.token_counts import (
    WordPieceAutomaton,
    count_tokens,
    word_piece_vocabulary,
)

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abé", min_size=1, max_size=5)
)


def greedy_count(word, vocabulary, prefix=""):
    if not word:
        return 0
    match_length = max(
        (n for n in range(1, len(word) + 1) if prefix + word[:n] in vocabulary),
        default=0,
    )
    suffix_count = (
        greedy_count(word[match_length:], vocabulary, "##") if match_length else None
    )
    return None if suffix_count is None else suffix_count + 1


def library_counts(rows, vocabulary):
    token_ids = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_ids, unk_token="[UNK]", max_input_chars_per_word=10**9)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    for doc_id, text in rows:
        tokens = tokenizer.encode(text or "")
        yield doc_id, len(set(tokens.word_ids)), len(tokens.ids), tokens.ids.count(0)


@settings(max_examples=500)
@given(st.sets(PIECES, max_size=25), st.text("abé", min_size=1, max_size=14))
def test_automaton_matches_greedy_reference(vocabulary, word):
    for pieces in (vocabulary, vocabulary | {"a", "##a", "##b"}):
        assert WordPieceAutomaton(pieces).count(word) == greedy_count(word, pieces)


def test_backtracking_worst_case_runs_in_linear_time():
    automaton = WordPieceAutomaton(["a", "##a", "##" + "a" * 5000 + "b"])
    assert automaton.count("a" * 500_000) == 500_000


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, piece_model):
    vocabulary = word_piece_vocabulary(piece_model)
    counts_df = count_tokens(odd_docs, vocabulary).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )
    rows = [row[:2] for row in edge_case_rows()]
    (long_word,) = [text for doc_id, text in rows if doc_id == 8]
    expected = [
        *library_counts([row for row in rows if row[0] != 8], vocabulary),
        (8, 1, greedy_count(long_word, set(vocabulary)), 0),
    ]
    assert sorted_rows(counts_df.collect()) == sorted_rows(expected)
    assert count_tokens(no_docs, vocabulary).collect() == []


def test_sample_documents_match_reference(spark, small_dir, piece_model):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = library_counts(
        zip(table["doc_id"], table["text"]), word_piece_vocabulary(piece_model)
    )
    assert sorted_rows(
        queries.word_piece_counts(spark, small_dir).collect()
    ) == sorted_rows(expected)
