"""Tests for integer packing and other array utilities shared by tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import connected_components
from trayline.llm import arrays

NUMBERS = st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=8)


@given(st.lists(NUMBERS, max_size=5))
def test_integer_packing_round_trips(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, lists)), np.int64))
    assert arrays.unpack_ints(arrays.pack_ints(values)).tolist() == values.tolist()
    decoded = arrays.from_varints(arrays.to_varints(values, offsets))
    assert [part.tolist() for part in decoded] == [values.tolist(), offsets.tolist()]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_component_label_is_min_node_id(edges):
    labels = arrays.min_component_labels(
        20, *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert labels.tolist() == list(map(min, connected_components(20, edges)))


def test_slices_respect_size_limit_except_for_oversized_rows():
    texts = pa.array(["ab", "", "cd", "a long one", None, "e"])
    batches = [
        texts[row_slice].to_pylist() for row_slice in arrays.bounded_slices(texts, 4)
    ]
    assert batches == [["ab", "", "cd"], ["a long one"], [None, "e"]]
