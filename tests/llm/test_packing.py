"""Tests that packed sequences are full, contain each token once, and follow the mixture weights."""

from collections import Counter, defaultdict
from fractions import Fraction
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    generate_text,
)
from trayline.llm import queries
from trayline.llm.byte_bpe import ByteBpe
from trayline.llm.frames import resolve_tokenizer_path
from trayline.llm.mixture import Mixture
from trayline.llm.packing import MAX_QUEUES, assemble_sequences, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(resolve_tokenizer_path(queries.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


def get_slot_queues(sizes, weights, window, cut=3):
    """Return the queue assigned to each slot, placing each queue in chunks of ``cut`` tokens."""
    mixture, assignments = Mixture(sizes, weights, window), {}
    for queue, size in enumerate(sizes):
        if size:
            starts = np.arange(0, size, cut)
            pieces = mixture.place(queue, starts, np.minimum(starts + cut, size))
            for token, length, slot in zip(*pieces[1:]):
                assignments |= {
                    slot + offset: (queue, token + offset) for offset in range(length)
                }
    stream = [assignments[slot] for slot in range(sum(sizes))]
    for queue, size in enumerate(sizes):
        assert [token for slot_queue, token in stream if slot_queue == queue] == list(
            range(size)
        )
    return [queue for queue, _ in stream]


def assert_contiguous(pieces, length):
    global_offset = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(global_offset, length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= length - piece.offset
        global_offset += piece.length


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.sampled_from([0, 0.01, 1, 2, 7])), max_size=5
    ),
    st.integers(1, 16),
)
def test_assigns_one_slot_per_token_as_queues_are_exhausted(queues, window):
    sizes = [size for size, _ in queues]
    weights = [weight for _, weight in queues]
    assert get_slot_queues(sizes, weights, window) == get_slot_queues(
        sizes, weights, window, cut=100
    )


def test_chunked_placement_matches_sequential_deficit_round_robin():
    weights, window = [37, 20, 6, 1], 10
    deficits, expected = [0] * 4, []
    for _ in range(50):
        free_slots = window
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(free_slots * weight, sum(weights[queue:]))
            allocated = int(deficits[queue])
            deficits[queue], free_slots = (
                deficits[queue] - allocated,
                free_slots - allocated,
            )
            expected += [queue] * allocated
    assert get_slot_queues([1000] * 4, weights, window)[:500] == expected


def test_trillions_of_tokens_do_not_overflow():
    sizes = [3 * 10**13, 10**13, 12_345]
    last_token = np.array([sizes[2] - 1])
    (slot,) = Mixture(sizes, sizes, 1024).place(2, last_token, last_token + 1).slot
    assert 10**12 < slot < sum(sizes)


def test_handles_edge_case_rows(odd_docs, no_docs, tokenizer, plain_ids):
    pieces = pack_documents(odd_docs, tokenizer, sequence_length=64).collect()
    assert_contiguous(pieces, 64)
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + offset, token)
        for piece in pieces
        for offset, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded = [(doc_id, plain_ids(text)) for doc_id, text, _ in edge_case_rows()]
    assert actual == Counter(
        (i, len(ids), *token) for i, ids in encoded for token in enumerate(ids)
    )
    assert pack_documents(no_docs, tokenizer).collect() == []


@pytest.mark.parametrize("window", [1, 4])
def test_windows_match_weights_regardless_of_partitioning(spark, tokenizer, window):
    rows = [
        (n, generate_text(40, n), ["web", "web", "books", None, "unnamed"][n % 5])
        for n in range(200)
    ]
    docs = create_documents_df(spark, rows)
    weights = {"web": 0.55, "books": 0.33, None: 0.12}
    packed_df, repartitioned_df = (
        pack_documents(df, tokenizer, weights, 50, window)
        for df in (docs, docs.repartition(3))
    )
    pieces = packed_df.collect()
    assert_contiguous(pieces, 50)
    assert sorted_rows(pieces) == sorted_rows(repartitioned_df.collect())
    for num_sequences in range(window, 200, window):
        token_counts = Counter()
        for piece in pieces:
            token_counts[piece.source] += piece.length * (
                piece.sequence_id < num_sequences
            )
        assert all(
            abs(token_counts[source] - weight * 50 * num_sequences) < 2
            for source, weight in weights.items()
        )

    sequences = assemble_sequences(packed_df).orderBy("sequence_id").collect()
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert b"".join(row.ids for row in sequences) == b"".join(
        piece.ids for piece in sorted_pieces
    )


def test_multi_level_blocks_match_single_level(spark, tokenizer, monkeypatch):
    docs = create_documents_df(
        spark,
        [(n, generate_text(n % 30, n), "web" if n % 3 else None) for n in range(300)],
    )
    single_level_pieces = pack_documents(docs, tokenizer).collect()
    monkeypatch.setattr("trayline.llm.packing._LEVEL_BITS", 4)
    assert sorted_rows(pack_documents(docs, tokenizer).collect()) == sorted_rows(
        single_level_pieces
    )


def test_packs_all_tokens_when_sources_exceed_max_queues(spark, tokenizer):
    rows = [(doc_id, "one two", f"site{doc_id}") for doc_id in range(MAX_QUEUES + 20)]
    pieces = pack_documents(
        create_documents_df(spark, rows), tokenizer, sequence_length=16
    ).collect()
    assert_contiguous(pieces, 16)
    assert sum(piece.length for piece in pieces) == 3 * len(rows)


def test_rejects_tokenizer_that_cannot_split_on_spaces():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_matches_reference_tokenizer_on_sample_documents(spark, small_dir, plain_ids):
    pieces = queries.packed_sequences(spark, small_dir).orderBy("start").collect()
    assert_contiguous(pieces, 1024)
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = np.array(plain_ids(row["text"]), "<u4")
        offset = 0
        for piece in pieces_by_doc[row["doc_id"]]:
            checksum = crc32(ids[offset : offset + piece.length].tobytes())
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                offset,
                len(ids),
                checksum,
            )
            offset += piece.length
        assert offset == len(ids)


def test_word_cache_is_reused_across_tasks_on_same_worker(
    spark, tokenizer, plain_ids, monkeypatch
):
    monkeypatch.setattr(
        "trayline.llm.byte_bpe.batch_udf", lambda factory, *_: lambda text: factory
    )
    create_encoder = tokenizer.encode("text", 0)
    create_encoder()(pa.array([" soup and bread"]))
    second_encoder = create_encoder()
    monkeypatch.setattr(second_encoder, "_tokenizer", None)
    (ids,) = second_encoder(pa.array([" bread and soup"])).to_pylist()
    assert np.frombuffer(ids, tokenizer.id_type).tolist() == plain_ids(
        " bread and soup"
    )
