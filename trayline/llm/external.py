"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow.fs

from trayline.llm.arrays import is_run_start

# Approximate working memory needed per record of the block being processed.
_WORKING_BYTES_PER_RECORD = 512
# A queue merges its shortest runs when the run count exceeds this limit.
_MAX_RUNS = 128


class Workspace:
    """Tracks one task attempt's memory budget and its spill files in the directory ``uri``.

    Each array and each queue keeps at most ``memory_bytes`` in memory. Spill files have random
    names, so a retry never collides with a failed attempt. They are deleted on context exit.
    """

    def __init__(self, uri: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.block = max(memory_bytes // _WORKING_BYTES_PER_RECORD, 16)
        self.spilled_bytes = 0
        self._uri = uri
        self._files: set[SpillFile] = set()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *failure: object) -> None:
        for file in list(self._files):
            self.remove(file)

    def new_file(self) -> SpillFile:
        """Create a spill file and register it for cleanup."""
        self._files.add(file := SpillFile(self._uri))
        return file

    def remove(self, file: SpillFile) -> None:
        """Delete a spill file created by ``new_file``."""
        self._files.remove(file)
        file.remove()


class SpillFile:
    """A file written sequentially and then read by byte range, which any storage backend allows."""

    def __init__(self, directory: str):
        uri = re.sub("^s3a:", "s3:", f"{directory}/{uuid4().hex}")
        self._system, self._path = pyarrow.fs.FileSystem.from_uri(uri)
        self._stream = self._system.open_output_stream(self._path)

    def write(self, data: np.ndarray) -> None:
        """Append the bytes of an array."""
        self._stream.write(np.ascontiguousarray(data).view(np.uint8))

    def read(self, start: int, size: int) -> bytes:
        """Read a byte range. The file is read-only after the first call."""
        if self._stream.writable():
            self._stream.close()
            self._stream = self._system.open_input_file(self._path)
        return self._stream.read_at(size, start)

    def remove(self) -> None:
        """Close and delete the file."""
        self._stream.close()
        self._system.delete_file(self._path)


class SpillableArray:
    """A write-then-read array that spills to disk if it exceeds ``max_bytes``."""

    def __init__(
        self,
        workspace: Workspace,
        dtype: object,
        blocks: Iterable[np.ndarray] = (),
        max_bytes: int | None = None,
    ):
        self.space = workspace
        self.dtype = np.dtype(dtype)
        self._room = workspace.memory_bytes if max_bytes is None else max_bytes
        self._held: list[np.ndarray] = []
        self._file, self._length = None, 0
        for block in blocks:
            self.append(block)

    def __len__(self) -> int:
        return self._length

    @property
    def bytes_in_memory(self) -> int:
        """The number of bytes that count against the memory budget."""
        return sum(chunk.nbytes for chunk in self._held)

    def append(self, block: np.ndarray) -> None:
        """Append values, spilling to disk if the memory limit is exceeded."""
        self._held.append(block.astype(self.dtype, copy=False))
        self._length += len(block)
        if self._length * self.dtype.itemsize > self._room:
            self._file = self._file or self.space.new_file()
            for chunk in self._held:
                self._file.write(chunk)
                self.space.spilled_bytes += chunk.nbytes
            self._held = []

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the values in the index range ``[start, stop)``."""
        if self._file is None:
            if len(self._held) != 1:
                self._held = [concat_records(self._held, self.dtype)]
            return self._held[0][start:stop]
        itemsize = self.dtype.itemsize
        data = self._file.read(
            start * itemsize, (min(stop, self._length) - start) * itemsize
        )
        return np.frombuffer(data, self.dtype)

    def blocks(self, block_size: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Yield all values in order as ``(start_index, block)`` pairs."""
        block_size = block_size or self.space.block
        for start in range(0, self._length, block_size):
            yield start, self.read(start, start + block_size)

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return one row of ``width`` values per start index, zero-padded when out of bounds.

        Spilled data is read page by page in a single forward pass, skipping unneeded pages.
        """
        starts = starts.astype(np.int64, copy=False)
        if not len(starts):
            return np.empty((0, width), self.dtype)
        if self._file is None:
            return _gather_windows(self.read(0, self._length), starts, width)
        result = np.empty((len(starts), width), self.dtype)
        order = np.argsort(starts)
        pages = starts[order] * self.dtype.itemsize // self.space.memory_bytes
        for rows in np.split(order, np.flatnonzero(is_run_start(pages))[1:]):
            start, stop = np.clip(
                [starts[rows[0]], starts[rows[-1]] + width], 0, self._length
            )
            result[rows] = _gather_windows(
                self.read(start, stop), starts[rows] - start, width
            )
        return result

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        return self.windows(indexes, 1)[:, 0]

    def close(self) -> None:
        """Release the in-memory data and delete the spill file, if any."""
        if self._file is not None:
            self.space.remove(self._file)
        self._file, self._held = None, []


@dataclass
class _SortedRun:
    """A sorted run with its fence keys (the last key of each page) and smallest unread key."""

    tape: SpillableArray
    fences: np.ndarray
    next_key: object
    done: int = 0


class PriorityQueue:
    """An external-memory priority queue of records ordered by ``key``, accessed in blocks.

    New records are buffered and then flushed to sorted runs. Runs spill to disk once they fill
    the memory budget, and are only read sequentially.
    """

    def __init__(self, workspace: Workspace, dtype: object):
        self.dtype = np.dtype(dtype)
        self._space = workspace
        self._block = max(
            min(workspace.block, workspace.memory_bytes // 8 // self.dtype.itemsize), 2
        )
        self._page = max(self._block // 64, 2)
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._runs: list[_SortedRun] = []

    def push(self, block: np.ndarray) -> None:
        """Add records in any order."""
        self._buffer.append(block)
        self._buffered += len(block)
        if self._buffered >= 2 * self._block:
            self._flush()

    def drain(self) -> Iterator[np.ndarray]:
        """Pop sorted blocks of the smallest records until empty. Safe to push while iterating."""
        while self._buffered or self._runs:
            self._flush()
            if len(block := self._take_smallest(self._runs)):
                yield block

    def _flush(self) -> None:
        if self._buffered:
            self._add_run([_sort_by_key(concat_records(self._buffer, self.dtype))])
        self._buffer, self._buffered = [], 0
        if len(self._runs) > _MAX_RUNS:
            self._runs.sort(key=lambda run: len(run.tape) - run.done)
            shortest_runs, self._runs = (
                self._runs[: _MAX_RUNS // 2],
                self._runs[_MAX_RUNS // 2 :],
            )
            self._add_run(self._merge(shortest_runs))

    def _merge(self, runs: list[_SortedRun]) -> Iterator[np.ndarray]:
        while runs:
            yield self._take_smallest(runs)

    def _add_run(self, blocks: Iterable[np.ndarray]) -> None:
        fence_keys = []

        def track_fence_keys() -> Iterator[np.ndarray]:
            length = 0
            for block in blocks:
                fence_keys.append(
                    block["key"][(-length - 1) % self._page :: self._page].copy()
                )
                length += len(block)
                yield block
            if length % self._page:
                fence_keys.append(block["key"][-1:].copy())

        free_bytes = self._space.memory_bytes - sum(
            run.tape.bytes_in_memory for run in self._runs
        )
        records = SpillableArray(
            self._space, self.dtype, track_fence_keys(), free_bytes
        )
        self._runs.append(
            _SortedRun(
                records, np.concatenate(fence_keys), records.read(0, 1)["key"][0]
            )
        )

    def _take_smallest(self, runs: list[_SortedRun]) -> np.ndarray:
        """Pop about one block of the smallest records, removing exhausted runs from ``runs``."""
        if not runs:
            return np.empty(0, self.dtype)
        num_pages = self._block // self._page
        fence_keys = np.concatenate(
            [run.fences[run.done // self._page :][:num_pages] for run in runs]
        )
        max_key = np.sort(fence_keys)[:num_pages][-1]
        chunks = []
        for run in runs:
            if run.next_key <= max_key:
                page = max(np.searchsorted(run.fences, max_key), run.done // self._page)
                block = run.tape.read(run.done, (page + 1) * self._page)
                num_popped = np.searchsorted(block["key"], max_key, "right")
                chunks.append(block[:num_popped])
                run.done += num_popped
                run.next_key = (
                    block["key"][num_popped] if num_popped < len(block) else max_key
                )
                if run.done == len(run.tape):
                    run.tape.close()
        runs[:] = [run for run in runs if run.done < len(run.tape)]
        return _sort_by_key(concat_records(chunks, self.dtype))


def make_records(dtype: object, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from field values. The first field determines its length."""
    result = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def concat_records(chunks: Sequence[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate arrays as raw bytes, which is much faster than copying field by field."""
    raw_dtype = f"V{dtype.itemsize}"
    return np.concatenate(
        [np.empty(0, raw_dtype), *(chunk.view(raw_dtype) for chunk in chunks)]
    ).view(dtype)


def _sort_by_key(block: np.ndarray) -> np.ndarray:
    keys = block["key"]
    if keys.dtype.kind != "S":
        return block.take(np.argsort(keys, kind="stable"))
    # String comparisons are slow, so presort on the first 8 bytes as an integer.
    prefix_order = np.argsort(keys.astype("S8").view(">u8").astype(np.uint64))
    return block.take(prefix_order[np.argsort(keys[prefix_order], kind="stable")])


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    if len(values) < width:
        values = np.pad(values, (0, width - len(values)))
    itemsize = values.itemsize
    max_start = len(values) - width
    clipped_starts = np.clip(starts, 0, max_start)
    window_view = np.ndarray(
        max_start + 1, f"V{width * itemsize}", values, strides=[itemsize]
    )
    result = (
        window_view[clipped_starts] if width > 1 else values.take(clipped_starts)
    ).view(values.dtype)
    result = result.reshape(-1, width)
    if len(out_of_bounds := np.flatnonzero(clipped_starts != starts)):
        indexes = starts[out_of_bounds, None] + np.arange(width)
        is_valid = (indexes >= 0) & (indexes < len(values))
        result[out_of_bounds] = np.where(is_valid, values.take(indexes, mode="clip"), 0)
    return result
