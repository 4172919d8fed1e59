"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of ``gram`` characters is hashed, and the minimum is selected from each sliding window
of ``window_size`` hashes. Texts with a common substring of ``gram + window_size - 1`` characters
are guaranteed to share a fingerprint, whose positions locate the match. Substrings shorter than
``gram`` never match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    lit,
    size,
    transform,
    try_divide,
)

from trayline.llm.arrays import (
    RollingHash,
    code_points,
    list_array,
    lengths_to_offsets,
    is_run_start,
)
from trayline.llm.frames import batch_udf, sanitize_text

NGRAM_SIZE = 25
WINDOW_SIZE = 56
FINGERPRINTS_TYPE = "array<struct<position: int, hash: long>>"

_WINDOWS_PER_CHUNK = 1 << 15


class Minimizers(NamedTuple):
    """Minimizer hashes, with the indices of the first and last window that select each."""

    hash: np.ndarray
    first: np.ndarray
    last: np.ndarray


def winnow(
    text: Column | str, gram: int = NGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Return a text's fingerprints in order, each an n-gram ``hash`` and code point ``position``.

    Ties within a window go to the rightmost hash. Text shorter than a window or an n-gram is
    treated as a single window or n-gram, respectively. Null or empty text has no fingerprints.
    """

    def make_fingerprinter() -> Callable[[pa.Array], pa.Array]:
        hasher = RollingHash()

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            fingerprints = [
                _compute_fingerprints(text, gram, window_size, hasher)
                for text in texts.to_pylist()
            ]
            positions, hashes = map(np.concatenate, zip(*fingerprints))
            values = pa.StructArray.from_arrays(
                [positions, hashes], ["position", "hash"]
            )
            return list_array(
                values,
                lengths_to_offsets(
                    [len(doc_positions) for doc_positions, _ in fingerprints]
                ),
            )

        return fingerprint_batch

    return batch_udf(make_fingerprinter, FINGERPRINTS_TYPE)(sanitize_text(text))


def fingerprint_documents(
    docs: DataFrame, gram: int = NGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add a ``marks`` column of fingerprints computed by ``winnow``, without a shuffle."""
    return docs.withColumn("marks", winnow("text", gram, window_size))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two sets of fingerprint hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    formatted = transform(
        fingerprints, lambda fp: concat_ws(":", fp["position"], F.hex(fp["hash"]))
    )
    return array_join(formatted, " ")


def iter_hash_chunks(
    symbols: np.ndarray, gram: int, window_size: int, hasher: RollingHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, n-gram hashes) chunks such that each window is in exactly one chunk."""
    overlap = gram + window_size - 2
    for start in range(0, len(symbols) - overlap, _WINDOWS_PER_CHUNK):
        chunk = symbols[start : start + _WINDOWS_PER_CHUNK + overlap]
        yield start, hasher(chunk, slice(0, len(chunk) - gram + 1), slice(gram, None))


def find_minimizers(hashes: np.ndarray, window_size: int) -> Minimizers:
    """Find the minimum hash of each sliding window, taking the rightmost on ties."""
    minima, width = hashes, 1
    while step := min(width, window_size - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    # The minimizer changes when it leaves the window, or when an equal or smaller hash enters.
    first = np.flatnonzero(is_run_start(minima) | (hashes[window_size - 1 :] == minima))
    return Minimizers(minima[first], first, np.append(first[1:], len(minima)) - 1)


def _compute_fingerprints(
    text: str, gram: int, window_size: int, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    if not text:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    gram = min(gram, len(text))
    window_size = min(window_size, len(text) - gram + 1)
    chunks = []
    for start, hashes in iter_hash_chunks(code_points(text), gram, window_size, hasher):
        minimizers = find_minimizers(hashes, window_size)
        window_ends = minimizers.first + (window_size - 1)
        offset_from_end = hashes.take(
            window_ends[:, None] - np.arange(window_size)
        ).argmin(axis=1)
        chunks.append((start + window_ends - offset_from_end, minimizers.hash))
    positions, hashes = map(np.concatenate, zip(*chunks))
    is_first = is_run_start(positions)
    return positions[is_first].astype(np.int32), hashes[is_first].view(np.int64)
