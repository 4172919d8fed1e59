"""Count WordPiece tokens in linear time using LinMaxMatch (Song et al., 2021).

Greedy longest-match-first tokenisation backtracks and rescans its lookahead characters. This module
instead traverses a vocabulary trie in a single pass. On a mismatch, a failure link gives the node
to resume from and the number of tokens completed. The tokens themselves are never materialised.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trayline.llm.arrays import (
    dictionary_encode_segments,
    flatten_bytes,
    lengths_to_offsets,
)
from trayline.llm.frames import batch_udf, cache_short_texts, sanitize_text, with_fields
from trayline.llm.pieces import PieceModel

CONTINUATION_PREFIX = "##"

_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")
_WORD = regex.compile(r"[^\s\p{P}!-/:-@\[-`{-~]+|\S")
_WORD_START, _WITHIN_WORD, _DEAD_END = 0, 1, -1
_SEGMENT_CACHE_SIZE = 1 << 18


class WordPieceAutomaton:
    """A vocabulary trie with separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary if piece}
        self._failure = [_DEAD_END] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WITHIN_WORD, 1
                else:
                    self._failure[node], num_popped = self._feed(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + num_popped

    def count(self, word: str) -> int | None:
        """Return a word's token count, or None if greedy matching cannot tokenise it."""
        node, num_tokens = self._feed(_WORD_START, word)
        while node > _WITHIN_WORD:
            node, num_tokens = self._failure[node], num_tokens + self._popped[node]
        return None if node == _DEAD_END else num_tokens

    def count_text(self, text: str) -> tuple[int, int, int]:
        """Return the number of words, tokens (including unknown) and unknown tokens in a text."""
        counts = [self.count(word) for word in _WORD.findall(text)]
        return len(counts), sum(count or 1 for count in counts), counts.count(None)

    def _feed(self, node: int, characters: str) -> tuple[int, int]:
        """Consume ``characters`` and return the resulting node and number of tokens completed."""
        edges, num_tokens = self._edges, 0
        for character in characters:
            while node != _DEAD_END and character not in edges[node]:
                node, num_tokens = self._failure[node], num_tokens + self._popped[node]
            if node == _DEAD_END:
                break
            node = edges[node][character]
        return node, num_tokens

    def _insert(self, piece: str) -> int:
        characters = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _WORD_START if characters == piece else _WITHIN_WORD
        for character in characters:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node


def word_piece_vocabulary(model: PieceModel) -> list[str]:
    """Convert a SentencePiece vocabulary to WordPiece. Single characters may also start a word."""
    pieces = [model.spellings[piece].decode() for piece in model.ordinary]
    initial_pieces = [piece[1:] for piece in pieces if piece.startswith(" ")]
    initial_pieces += [piece for piece in pieces if len(piece) == 1]
    all_pieces = [*initial_pieces, *(CONTINUATION_PREFIX + piece for piece in pieces)]
    return list(
        dict.fromkeys(piece for piece in all_pieces if piece and " " not in piece)
    )


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns without a shuffle.

    Text is split on whitespace, and each punctuation mark counts as a word. A word that cannot be
    tokenised counts as one unknown token; there is no word length limit. All counts are 0 for null
    or blank text.
    """
    automaton = WordPieceAutomaton(vocabulary)

    def make_counter() -> Callable[[pa.Array], pa.Array]:
        count_segment = cache_short_texts(automaton.count_text, _SEGMENT_CACHE_SIZE)

        def count_batch(texts: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(texts)
            segments, indices, segment_offsets = dictionary_encode_segments(
                data, offsets, data == ord(" ")
            )
            segment_counts = list(
                map(count_segment, segments.cast(pa.string()).to_pylist())
            )
            row_offsets = np.searchsorted(segment_offsets, offsets)
            columns = (
                np.array(segment_counts, np.int64).reshape(-1, len(_COUNT_COLUMNS)).T
            )
            totals = [
                np.diff(lengths_to_offsets(column[indices])[row_offsets])
                for column in columns
            ]
            return pa.StructArray.from_arrays(totals, _COUNT_COLUMNS)

        return count_batch

    result_type = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return with_fields(docs, batch_udf(make_counter, result_type)(sanitize_text()))
