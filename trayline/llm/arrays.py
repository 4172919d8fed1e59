"""NumPy and Arrow steps that the corpus operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Every index of each stretch, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def bounded_slices(rows: pa.Array, max_size: int) -> Iterator[slice]:
    """Cut texts or lists into slices of at most ``max_size`` bytes or elements, or of one row."""
    measure = (
        pc.list_value_length if pa.types.is_nested(rows.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(measure(rows).fill_null(0).to_numpy())
    start = 0
    while start < len(rows):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without a copy, and the offsets of the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in lists end to end, and the offsets of the lists. A null list is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray, cut_before: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts before the flagged bytes, so that costly work is done once per distinct segment.

    Returns the distinct segments, which of them each segment is, and the segments' byte offsets.
    """
    flags = np.append(cut_before, True)
    flags[offsets] = True
    cuts = np.flatnonzero(flags)
    encoded = binary_array(data, cuts).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), cuts


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FACTORS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_FACTORS[1])
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin hashes of stretches of a text, each in constant time from running sums.

    The hash is a polynomial modulo 2 ** 64, so its high bits are the well-mixed ones.
    """

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def __call__(
        self, symbols: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        if len(symbols) >= len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(symbols) + 1, base, np.uint64))
                for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 1 << 64))
            )
        sums = np.ones(len(symbols) + 1, np.uint64)
        sums[1:] += symbols
        sums *= self._powers[: len(sums)]
        sums = sums.cumsum()
        hashes = sums[stops] - sums[starts]
        hashes *= self._inverses[starts]
        return hashes


def pack_ints(values: np.ndarray) -> bytes:
    """Non-negative integers as compressed bytes, with bytes of equal significance together."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    header = np.array([len(values), width], "<u4").tobytes()
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack_ints(packed: bytes) -> np.ndarray:
    """The integers that ``pack`` was given."""
    count, width = np.frombuffer(packed, "<u4", 2).tolist()
    planes = np.frombuffer(pa.decompress(packed[8:], count * width, "zstd"), np.uint8)
    return (
        planes.reshape(width, count)
        .T.copy()
        .view(f"<u{width}")
        .ravel()
        .astype(np.int64)
    )


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Many short lists of non-negative integers as binary, at seven bits to the byte."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    at = starts[:-1]
    while len(values):
        data[at] = values.astype(np.uint8) | 0x80
        more = np.flatnonzero(values >= 0x80)
        values, at = values[more] >> 7, at[more] + 1
    data[starts[1:] - 1] &= 0x7F
    return binary_array(data, starts[offsets])


def from_varints(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets that ``to_varints`` was given."""
    data, offsets = flatten_bytes(lists)
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.int64)
    rows = np.arange(len(ends))
    at = ends
    while len(more := np.flatnonzero(data[at - 1] >= 0x80)):
        rows, at = rows[more], at[more] - 1
        values[rows] = values[rows] << 7 | data[at] & 0x7F
    return values, np.searchsorted(ends, offsets)


def min_component_labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node that the links ``a``, ``b`` connect it to."""
    roots = np.arange(count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots
