"""Undo leetspeak, inserted separators and repeated characters by noisy-channel decoding.

An obfuscated word such as ``1d10t``, ``s c u m`` or ``looooser`` has many candidate decodings. They
form a lattice with a few weighted choices per character. The Viterbi algorithm finds the path that
minimises the channel cost plus the cost under a character language model fitted on the corpus.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.llm.arrays import bounded_slices, code_points
from trayline.llm.frames import cache_short_texts, sanitize_text

# Candidate letters for each leetspeak digit or symbol.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "*": "aeiou",
}
# Characters inserted between letters to break up a word.
SEPARATORS = " .-_*~\N{ZERO WIDTH SPACE}"

# Channel model costs, in nats.
_SUBSTITUTION_COST = 1.5
_LITERAL_SYMBOL_COST = 2.5
_DROPPED_SEPARATOR_COST = 0.7
_KEPT_SEPARATOR_COST = 1.5
_DROPPED_REPEAT_COST = 0.5
# A doubled letter is flagged as suspect above this cost (a probability of about 0.001).
_UNLIKELY_COST = 7.0

# The model's 32 symbols: a word boundary, a to z, any digit, and four buckets for other letters.
_GAP, _DIGIT, _OTHER_LETTERS = 0, 27, 28
_SYMBOL_BITS, _ORDER = 5, 4
_ALPHABET_SIZE = 1 << _SYMBOL_BITS
_HISTORY_MASK = _ALPHABET_SIZE ** (_ORDER - 1) - 1

_LETTER, _LEET, _SPACER, _BLANK = 1, 2, 4, 8
_SPAN_CACHE_SIZE = 1 << 16
_STEPS_AT_ONCE = 1 << 12

# A linked list of (last output, backpointer to the preceding path).
_Path = tuple[str, "_Path"] | None
_Paths = dict[int, tuple[float, _Path]]


@dataclass(frozen=True)
class CharacterModel:
    """Character-level 4-gram language model.

    ``costs`` holds the negative log probability of each symbol given the previous three.
    ``symbols`` and ``kinds`` map each code point to its model symbol and character class flags.
    """

    costs: np.ndarray
    symbols: np.ndarray
    kinds: np.ndarray


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character 4-gram model with Witten-Bell smoothing on the words of the corpus.

    Each task counts into a table of 32 ** 4 entries, which also bounds the data collected to the
    driver.
    """
    symbols, kinds = _build_character_tables()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_ALPHABET_SIZE**_ORDER, np.int64)
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], 1 << 20):
                text = " ".join(
                    [" " * _ORDER, *batch["text"][row_slice].to_pylist(), ""]
                ).lower()
                text_symbols = symbols.take(code_points(text))
                ngrams = text_symbols.astype(np.int32)
                for offset in range(1, _ORDER):
                    ngrams = ngrams[:-1] << _SYMBOL_BITS | text_symbols[offset:]
                counts += np.bincount(ngrams, minlength=len(counts))
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_ngrams, "gram long, n long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = _within_word_counts(totals["gram"].to_numpy(), totals["n"].to_numpy())
    return CharacterModel(
        -np.log(_witten_bell_probabilities(counts)).astype(np.float32).ravel(),
        symbols,
        kinds,
    )


class Deobfuscator:
    """Deobfuscates texts within one task, caching recently decoded short spans."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._costs = memoryview(model.costs)
        self._decode = cache_short_texts(self.best_reading, _SPAN_CACHE_SIZE)
        self.readings = lru_cache(_SPAN_CACHE_SIZE)(self._readings)

    def __call__(self, text: str) -> str:
        """Return the most likely original text, in lowercase.

        Words with no sign of obfuscation are taken literally and skip the search.
        """
        text = text.lower()
        parts, prev_stop = [], 0
        for start, stop in self._suspect_spans(text):
            parts += [text[prev_stop:start], self._decode(text[start:stop])]
            prev_stop = stop
        return "".join([*parts, text[prev_stop:]])

    def best_reading(self, span: str) -> str:
        """Return the lowest-cost Viterbi decoding of a span of whole words."""
        paths, padded = {0: (0.0, None)}, f"\n{span}\n"
        chunk_starts = range(0, len(padded) - 1, _STEPS_AT_ONCE)
        for start in chunk_starts:
            paths = self._extended(paths, padded[start : start + _STEPS_AT_ONCE + 1])
        return _merge_last_steps(paths[0][1], len(chunk_starts))[0].removesuffix("\n")

    def _extended(self, paths: _Paths, chunk: str) -> _Paths:
        """Extend the paths through ``chunk``, keeping the lowest-cost path per n-gram history.

        The first character of ``chunk`` has already been consumed. The new steps are merged into
        one, so a very long span needs little more memory than its own size.
        """
        for prev_char, char in pairwise(chunk):
            next_paths = {}
            for output, symbol, channel_cost in self.readings(char, char == prev_char):
                for history, (cost, path) in paths.items():
                    cost += channel_cost
                    if output and (history or symbol):
                        ngram = history << _SYMBOL_BITS | symbol
                        cost += self._costs[ngram]
                        history = ngram & _HISTORY_MASK if symbol else 0
                    if history not in next_paths or cost < next_paths[history][0]:
                        next_paths[history] = cost, (output, path)
            paths = next_paths
        return {
            state: (cost, _merge_last_steps(path, len(chunk) - 1))
            for state, (cost, path) in paths.items()
        }

    def _readings(self, char: str, is_repeat: bool) -> list[tuple[str, int, float]]:
        """Return a character's candidate decodings as (output, model symbol, channel cost)."""
        costs = {char: 0.0}
        if char in SEPARATORS:
            costs |= {char: _KEPT_SEPARATOR_COST, "": _DROPPED_SEPARATOR_COST}
        if char in LEETSPEAK:
            costs |= {char: _LITERAL_SYMBOL_COST} | dict.fromkeys(
                LEETSPEAK[char], _SUBSTITUTION_COST
            )
        if is_repeat:
            costs[""] = _DROPPED_REPEAT_COST
        symbols = self._model.symbols
        return [
            (output, int(symbols[ord(output or " ")]), cost)
            for output, cost in costs.items()
        ]

    def _suspect_spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the (start, stop) offsets of spans that may be obfuscated.

        These are words with leetspeak, separators or unlikely repeats, and runs of spaced letters.
        """
        padding = 2
        chars = code_points(text.center(len(text) + 2 * padding, "\n"))
        kinds = self._model.kinds.take(chars)
        prev_kinds = kinds[:-2]
        curr_kinds = kinds[1:-1]
        next_kinds = kinds[2:]
        is_word_char = kinds & (_LETTER | _LEET) > 0

        is_suspect = (curr_kinds & _LEET > 0) & (
            (prev_kinds | next_kinds) & _LETTER > 0
        )
        is_suspect |= (
            (curr_kinds & (_SPACER | _BLANK) == _SPACER)
            & is_word_char[:-2]
            & is_word_char[2:]
        )
        repeat_indices = np.flatnonzero(
            (curr_kinds & _LETTER > 0) & (chars[:-2] == chars[1:-1])
        )
        is_suspect[repeat_indices] |= (
            chars[repeat_indices + 2] == chars[repeat_indices]
        ) | (self._literal_costs(chars, repeat_indices + 1) > _UNLIKELY_COST)
        is_isolated = is_word_char[1:-1] & ~is_word_char[:-2] & ~is_word_char[2:]
        is_letter_gap = (chars[2:-2] == ord(" ")) & is_isolated[:-2] & is_isolated[2:]
        gap_indices = 1 + np.flatnonzero(is_letter_gap[:-2] & is_letter_gap[2:])
        is_suspect[gap_indices] = True
        if not is_suspect.any():
            return iter(())
        is_boundary = curr_kinds & _BLANK > 0
        is_boundary[gap_indices] = is_boundary[gap_indices + 2] = False
        boundaries = np.flatnonzero(is_boundary)
        ends = np.unique(np.searchsorted(boundaries, np.flatnonzero(is_suspect)))
        return zip(
            (boundaries[ends - 1] + 2 - padding).tolist(),
            (boundaries[ends] + 1 - padding).tolist(),
        )

    def _literal_costs(self, chars: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the language model costs at ``positions`` when the text is taken literally."""
        lags = np.arange(_ORDER)
        symbols = self._model.symbols.take(chars.take(positions[:, None] - lags))
        in_word = np.logical_and.accumulate(symbols != _GAP, axis=1)
        return self._model.costs.take((symbols * in_word) @ _ALPHABET_SIZE**lags)


def _merge_last_steps(path: _Path, num_steps: int) -> _Path:
    """Merge the last ``num_steps`` steps of a path into one."""
    parts = []
    for _ in range(num_steps):
        output, path = path
        parts.append(output)
    return "".join(reversed(parts)), path


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    categories = code_points("".join(map(unicodedata.category, characters)))[::2]
    is_letter = (categories == ord("L")) | (categories == ord("M"))
    symbols = np.where(
        is_letter, _OTHER_LETTERS + np.arange(len(categories)) % 4, _GAP
    ).astype(np.uint8)
    symbols[categories == ord("N")] = _DIGIT
    symbols[ord("a") : ord("z") + 1] = np.arange(1, _DIGIT)

    kinds = (is_letter * _LETTER + (categories == ord("Z")) * _BLANK).astype(np.uint8)
    for members, kind in (
        ("\t\n\v\f\r", _BLANK),
        ("".join(LEETSPEAK), _LEET),
        (SEPARATORS, _SPACER),
    ):
        kinds[code_points(members)] |= kind
    return symbols, kinds


def _within_word_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build the dense n-gram count table, truncating each history at its last word boundary."""
    for lag in range(1, _ORDER):
        after_boundary = (ngrams >> (lag * _SYMBOL_BITS)) % _ALPHABET_SIZE == _GAP
        ngrams = np.where(after_boundary, ngrams % _ALPHABET_SIZE**lag, ngrams)
    table = np.bincount(ngrams[ngrams > 0], counts[ngrams > 0], _ALPHABET_SIZE**_ORDER)
    return table.reshape([_ALPHABET_SIZE] * _ORDER)


def _witten_bell_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(last symbol | history), interpolated with the lower-order model."""
    lower_order = (
        _witten_bell_probabilities(counts.sum(axis=0))
        if counts.ndim > 1
        else 1 / _ALPHABET_SIZE
    )
    num_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + num_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )
