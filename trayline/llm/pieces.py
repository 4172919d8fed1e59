"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo, 2018).

The possible segmentations of a text form a lattice, which is sampled exactly by forward filtering
and backward sampling. The forward pass sums the path weights into each node, and the backward pass
draws each piece in proportion to its contribution to that sum. The lattice splits into independent
segments wherever no piece spans two adjacent bytes, so the forward pass runs once per distinct
segment in a batch and only the sampling runs per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    encode,
    get,
    lit,
    regexp_replace,
    split,
    transform,
    when,
    xxhash64,
)

from trayline.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    bounded_slices,
    flatten_bytes,
    list_array,
    mix64,
    concat_ranges,
    is_run_start,
)
from trayline.llm.frames import batch_udf, sanitize_text

_SPACE_MARK = "▁"
_NOT_A_BYTE = "\u0100"
_NONE = -1
_GAMMA = np.uint64(GOLDEN_GAMMA)
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class PieceModel:
    """The byte sequence and log probability of each piece id.

    ``ordinary`` lists the ids of normal text pieces; ``fallback`` maps each raw byte to its id.
    """

    spellings: list[bytes]
    log_probabilities: np.ndarray
    ordinary: list[int]
    fallback: np.ndarray


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model. Byte fallback is required for lossless decoding.

    Unigram model scores are already log probabilities. BPE model scores are merge ranks, so BPE
    pieces are assigned Zipf probabilities based on their position in the vocabulary.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(len(model))
    fallback = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, fallback)):
        raise ValueError(f"{path} has no byte fallback.")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ordinary = [
        piece for piece in ids if not any(check(piece) for check in special_checks)
    ]
    bytes_by_id = {
        i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() for i in ordinary
    }
    bytes_by_id |= {piece: bytes([byte]) for byte, piece in enumerate(fallback)}

    scores = np.array([model.get_score(piece) for piece in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights[ordinary].sum())
    return PieceModel(
        [bytes_by_id.get(piece, b"") for piece in ids],
        scores,
        ordinary,
        np.array(fallback),
    )


def sample_pieces(
    text: Column | str,
    key: Column | str,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
) -> Column:
    """Sample a segmentation's piece ids, weighted by its probability to the power ``alpha``.

    The sample depends only on the text, ``key`` and ``seed``, so it is stable across reruns,
    retries and duplicate rows. Use a new seed for each epoch. Null keys are valid. Text is not
    normalised, but gets the usual leading space; null or empty text yields no pieces.
    """
    lattice = _Lattice(model, alpha)
    text = sanitize_text(text)
    prefixed_text = when(text != "", concat(lit(" "), text)).otherwise("")
    sample_udf = batch_udf(lambda: lattice.sample, "array<int>", _SLICE_BYTES)
    return sample_udf(prefixed_text, xxhash64(key, lit(seed)))


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text and strip the leading space, inverting ``sample_pieces``.

    A null array decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 is replaced with U+FFFD.
    """
    # Represent bytes as Latin-1 characters so that every piece is a valid string.
    serialised = _NOT_A_BYTE.join(
        piece_bytes.decode("latin-1") for piece_bytes in model.spellings
    )
    vocabulary = split(lit(serialised), _NOT_A_BYTE)
    latin1_text = array_join(transform(ids, lambda piece: get(vocabulary, piece)), "")
    text = sanitize_text(encode(latin1_text, "ISO-8859-1").cast("string"))
    return regexp_replace(text, "^ ", "")


class _Lattice:
    """Builds segmentation lattices from a byte-level trie of pieces and samples paths from them."""

    def __init__(self, model: PieceModel, alpha: float):
        self._weights = alpha * model.log_probabilities
        self._fallback = model.fallback
        self._lengths = np.array(
            [len(piece_bytes) for piece_bytes in model.spellings], np.int32
        )
        self._is_character = np.zeros(len(model.spellings), bool)
        self._joins = np.zeros(1 << 16, bool)
        nodes, pieces = {}, {}
        for piece in model.ordinary:
            piece_bytes, node = model.spellings[piece], 0
            self._is_character[piece] = len(piece_bytes.decode()) == 1
            self._joins[[a << 8 | b for a, b in zip(piece_bytes, piece_bytes[1:])]] = (
                True
            )
            for byte in piece_bytes:
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
            pieces[node] = piece
        self._edges = np.array(list(nodes))
        self._piece_at = np.array(
            [pieces.get(n, _NONE) for n in range(len(nodes) + 1)], np.int32
        )
        self._children = None

    def sample(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        """Sample one path per text, deriving each random number by hashing seed and position."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        base_seeds = (
            seeds.to_numpy().view(np.uint64) - offsets[:-1].view(np.uint64) * _GAMMA
        )
        base_seeds = np.repeat(base_seeds, np.diff(np.searchsorted(bounds, offsets)))

        segments = binary_array(data, bounds)
        sampled_ids = np.full(len(data), _NONE, np.int32)
        for batch in bounded_slices(segments, _SLICE_BYTES):
            for positions, pieces in self._sample_backward(
                segments[batch], bounds[batch], base_seeds[batch]
            ):
                sampled_ids[positions] = pieces
        positions = np.flatnonzero(sampled_ids != _NONE)
        return list_array(sampled_ids[positions], np.searchsorted(positions, offsets))

    def _sample_backward(
        self, segments: pa.Array, start: np.ndarray, base_seed: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and ids of the segments' sampled pieces, from last to first."""
        encoded = segments.dictionary_encode()
        indices, (distinct, offsets) = encoded.indices.to_numpy(), flatten_bytes(
            encoded.dictionary
        )
        first_arc, arc_piece, arc_prob = self._filter_forward(distinct, offsets)
        shift = offsets[indices] - start
        end = offsets[indices + 1] - shift
        while len(end):
            arc = first_arc[end + shift]
            draw = (
                mix64(base_seed + end.view(np.uint64) * _GAMMA) >> 11
            ) * 2.0**-53 - arc_prob[arc]
            pending = np.flatnonzero(draw >= 0)
            while len(pending):
                arc[pending] += 1
                draw[pending] -= arc_prob[arc[pending]]
                pending = pending[draw[pending] >= 0]
            piece = arc_piece[arc]
            end = end - self._lengths[piece]
            yield end, piece
            active = np.flatnonzero(end > start)
            start = start[active]
            end = end[active]
            shift = shift[active]
            base_seed = base_seed[active]

    def _filter_forward(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's first incoming arc, and each arc's piece and P(arc | end node)."""
        end, piece = self._arcs(data, offsets)
        depth = (
            np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], np.diff(offsets))
        )[end - 1]
        order = np.argsort(depth * (len(data) + 1) + end, kind="stable")
        end = end[order]
        piece = piece[order]
        depth = depth[order]
        source = np.where(self._lengths[piece] == depth, 0, end - self._lengths[piece])
        is_first_arc = is_run_start(end)

        # Node 0 has weight 1 and is the shared start node of all segments.
        forward = np.zeros(len(data) + 1)
        arc_prob = np.empty(len(end))
        depth_bounds = np.flatnonzero(np.append(is_run_start(depth), True))
        for arcs in map(slice, depth_bounds, depth_bounds[1:]):
            log_weights = forward[source[arcs]] + self._weights[piece[arcs]]
            group_starts = np.flatnonzero(is_first_arc[arcs])
            forward[end[arcs][group_starts]] = np.logaddexp.reduceat(
                log_weights, group_starts
            )
            arc_prob[arcs] = np.exp(log_weights - forward[end[arcs]])
        arc_prob[np.roll(is_first_arc, -1)] = np.inf
        first_arc = np.zeros(len(data) + 1, np.int64)
        first_arc[end[is_first_arc]] = np.flatnonzero(is_first_arc)
        return first_arc, piece, arc_prob

    def _arcs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each matching piece's end and id, using byte fallback for unknown characters."""
        if self._children is None:
            self._children = np.zeros(
                len(self._piece_at) << 8, np.min_scalar_type(len(self._edges))
            )
            self._children[self._edges] = np.arange(1, len(self._edges) + 1)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        needs_fallback = np.ones(len(data), bool)
        pos = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        ends = []
        pieces = []
        while len(pos):
            node = self._children.take(node << 8 | data[pos]).astype(np.int64)
            pos = pos + 1
            matches = self._piece_at[node]
            ends.append(pos[matches != _NONE])
            pieces.append(matches[matches != _NONE])
            is_single_char = self._is_character[pieces[-1]]
            lengths = self._lengths[pieces[-1][is_single_char]]
            needs_fallback[
                concat_ranges(ends[-1][is_single_char] - lengths, lengths)
            ] = False
            active = np.flatnonzero((node > 0) & ~is_boundary[pos])
            node, pos = node[active], pos[active]
        ends.append(np.flatnonzero(needs_fallback) + 1)
        pieces.append(self._fallback[data[needs_fallback]].astype(np.int32))
        return np.concatenate(ends), np.concatenate(pieces)
