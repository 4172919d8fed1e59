"""Build a shard's suffix array and longest common prefix (LCP) array by external induced sorting.

Based on Bingmann, Fischer and Osipov (2013). A leftmost S-type (LMS) position is a local minimum of
the text. Once the LMS suffixes are sorted, an ascending pass induces the order of all L-type
suffixes from them, and a descending pass induces the order of all S-type suffixes. LMS suffixes are
sorted by ranking the LMS substrings and recursively sorting the suffixes of that reduced text.

Each pass drains a priority queue of suffix tuples. A tuple caches its preceding symbols and its LCP
with the adjacent suffix, so the text is rarely accessed. Tuples are popped in blocks for NumPy
vectorization; the few that are induced within a block's own key range are merged into that block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from trayline.llm.arrays import is_run_start
from trayline.llm.external import (
    PriorityQueue,
    SpillableArray,
    concat_records,
    make_records,
)

# Positions and ranks must fit in 32 bits.
MAX_SYMBOLS = (1 << 32) - 2

# Size in bytes of each tuple's cache of preceding symbols.
_CARRIED_BYTES = 16
_RANK_BITS = 32
_SPAN = np.dtype([("start", np.int64), ("stop", np.int64)])
_NAME_RECORD = np.dtype([("key", np.uint32), ("name", np.uint32)])


def sorted_suffixes(
    text: SpillableArray, max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, lcp)`` blocks for all suffixes in descending lexicographic order.

    ``lcp`` is each suffix's common prefix length with the previous one, capped at ``max_lcp``.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(
            f"A shard holds at most {MAX_SYMBOLS} symbols; use more shards."
        )
    if not len(text):
        return
    l_pass = _InductionPass(text, max_lcp, descending=False)
    s_pass = _InductionPass(text, max_lcp, descending=True)
    for positions, lcp in _sorted_lms_suffixes(text, max_lcp):
        run_lengths = np.minimum(
            _common_prefix_lengths(text, positions, positions + 1, max_lcp) + 1, max_lcp
        )
        l_pass.seed(l_pass.tuples(positions, lcp, run_lengths))
    l_pass.start_at_end()
    for tuples in l_pass.run():
        s_pass.seed(tuples.compress(~_is_seed(tuples)))
    for tuples in s_pass.run():
        yield tuples["position"].astype(np.int64), tuples["shared"]


class _InductionPass:
    """One ascending (L-type) or descending (S-type) pass of induced sorting.

    A tuple's sort key packs its first symbol, a seed flag and the rank of the suffix that induced
    it. ``shared`` is its LCP and ``repeats`` is the run length of its first symbol. ``left`` caches
    the preceding symbols, of which ``used`` have been consumed.
    """

    def __init__(self, text: SpillableArray, max_lcp: int, descending: bool):
        self._text, self._cap = text, max_lcp
        self._flip = np.uint64((1 << 31) - 1 if descending else 0)
        self._carried = _CARRIED_BYTES // text.dtype.itemsize
        self._length_type = np.min_scalar_type(max_lcp + 1)
        fields = [
            ("key", np.uint64),
            ("position", np.uint32),
            ("left", text.dtype, self._carried),
            ("shared", self._length_type),
            ("repeats", self._length_type),
            ("used", np.uint8),
        ]
        self._queue = PriorityQueue(text.space, np.dtype(fields, align=True))
        self._seed_rank, self._rank = 1 << _RANK_BITS, 1
        self._last = None
        # Recently induced symbols, each with the minimum LCP seen since it was last induced.
        self._open = np.empty(0, text.dtype), np.empty(0, self._length_type)

    def tuples(
        self, positions: np.ndarray, lcp: object, run_lengths: object
    ) -> np.ndarray:
        """Build tuples for the suffixes at the given positions."""
        values = {
            "left": self._left_of(positions),
            "shared": lcp,
            "repeats": run_lengths,
            "used": 0,
        }
        tuples = make_records(self._queue.dtype, position=positions, **values)
        tuples["key"] = self._text.take(positions).astype(np.uint64) << (_RANK_BITS + 1)
        return tuples

    def seed(self, tuples: np.ndarray) -> None:
        """Enqueue already sorted suffixes, which must arrive in the reverse of the pass order."""
        ranks = self._seed_rank - np.arange(1, len(tuples) + 1, dtype=np.uint64)
        self._seed_rank -= len(tuples)
        symbols = (tuples["key"] >> (_RANK_BITS + 1)) ^ self._flip
        tuples["key"] = (2 * symbols + 1) << _RANK_BITS | ranks
        self._queue.push(tuples)

    def start_at_end(self) -> None:
        """Enqueue the last suffix, which is induced first, from the empty suffix."""
        self._queue.push(self.tuples(np.array([len(self._text) - 1]), 0, 1))

    def run(self) -> Iterator[np.ndarray]:
        """Yield sorted blocks of seed and induced tuples, with their final LCP in ``shared``."""
        for queued in self._queue.drain():
            last_bucket = queued["key"][-1] >> _RANK_BITS
            block = self._with_offspring(queued, last_bucket)
            lcp = self._settle_shared(block, block["key"] >> _RANK_BITS)

            prev_symbols, target_bucket, can_induce = self._look_left(block)
            parents = np.flatnonzero(can_induce & (target_bucket >= last_bucket))
            parents, parent_lcp = self._induce_shared(lcp, parents, prev_symbols)
            induced = self._step_left(block.take(parents), target_bucket[parents])
            induced["key"] |= (parents + self._rank).astype(np.uint64)
            induced["shared"] = np.minimum(parent_lcp + 1, self._cap)
            self._rank += len(block)
            self._queue.push(induced)
            yield block

    def _look_left(
        self, tuples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each preceding symbol, its bucket, and whether this pass induces its suffix."""
        symbols = tuples.view(self._text.dtype)
        itemsize = self._text.dtype.itemsize
        offset = tuples.dtype.fields["left"][1] // itemsize
        stride = tuples.itemsize // itemsize
        prev_symbols = symbols.take(
            np.arange(offset, len(symbols), stride) + tuples["used"]
        )
        target_bucket = 2 * (prev_symbols ^ self._flip)
        return (
            prev_symbols,
            target_bucket,
            (target_bucket >= tuples["key"] >> _RANK_BITS) & (tuples["position"] > 0),
        )

    def _step_left(self, tuples: np.ndarray, target_bucket: np.ndarray) -> np.ndarray:
        """Convert tuples in place to the unranked tuples they induce. Callers must pass a copy."""
        same_symbol = target_bucket == tuples["key"] >> _RANK_BITS
        tuples["repeats"] = np.minimum(tuples["repeats"] * same_symbol + 1, self._cap)
        tuples["key"] = target_bucket << _RANK_BITS
        tuples["position"] -= 1
        tuples["used"] += 1
        if len(exhausted := np.flatnonzero(tuples["used"] == self._carried)):
            tuples["left"][exhausted] = self._left_of(tuples["position"][exhausted])
            tuples["used"][exhausted] = 0
        return tuples

    def _with_offspring(self, queued: np.ndarray, last_bucket: int) -> np.ndarray:
        """Merge a block, in order, with all tuples it induces in buckets before ``last_bucket``."""
        levels = [queued]
        parents = [np.arange(len(queued))]
        offset = 0
        while len(frontier := levels[-1]):
            _, target_bucket, can_induce = self._look_left(frontier)
            in_range = np.flatnonzero(can_induce & (target_bucket < last_bucket))
            levels.append(
                self._step_left(frontier.take(in_range), target_bucket[in_range])
            )
            parents.append(offset + in_range)
            offset += len(frontier)
        if offset == len(queued):
            return queued

        block = concat_records(levels, queued.dtype)
        order = _order_by_ancestry(
            block["key"] >> _RANK_BITS, np.concatenate(parents), len(queued)
        )
        block = block.take(order)
        induced_rows = np.flatnonzero(order >= len(queued))
        positions, prev_positions = block["position"][
            [induced_rows, induced_rows - 1]
        ].astype(np.int64)
        block["shared"][induced_rows] = _common_prefix_lengths(
            self._text, positions, prev_positions, self._cap
        )
        return block

    def _settle_shared(self, block: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        """Set and return each tuple's LCP with the previous tuple in pass order.

        An induced tuple stores its own LCP, while a seed's is stored on the previous seed. At the
        boundary between induced and seed tuples of one symbol, the LCP is the shorter run length.
        """
        columns = bucket, block["shared"].copy(), block["repeats"].copy()
        prev_row = self._last or [
            np.full(1, np.iinfo(c.dtype).max, c.dtype) for c in columns
        ]
        self._last = [column[-1:] for column in columns]
        prev_bucket, prev_lcp, prev_run_lengths = (
            np.concatenate([prev, column[:-1]])
            for prev, column in zip(prev_row, columns)
        )
        bucket_diff = bucket ^ prev_bucket
        in_bucket_lcp = np.where(bucket & 1, prev_lcp, columns[1])
        boundary_lcp = np.minimum(prev_run_lengths, columns[2]) * (bucket_diff == 1)
        block["shared"] = lcp = np.where(bucket_diff, boundary_lcp, in_bucket_lcp)
        return lcp

    def _induce_shared(
        self, lcp: np.ndarray, parents: np.ndarray, prev_symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``parents`` grouped by preceding symbol, with consecutive LCPs in each group."""
        pending_symbols, pending_lcp = self._open
        symbols = np.concatenate([pending_symbols, prev_symbols[parents]])
        order = _stable_argsort(symbols)
        symbols = symbols[order]
        rows = np.concatenate([np.full(len(pending_symbols), -1), parents])[order]
        is_last = np.ones(len(symbols), bool)
        is_last[:-1] = symbols[1:] != symbols[:-1]
        is_new = rows >= 0

        end_rows = np.where(is_last, len(lcp) - 1, np.append(rows[1:], 0))
        min_lcp = _range_minima(lcp, rows + 1, end_rows + 1, self._cap)
        min_lcp[~is_new] = np.minimum(min_lcp[~is_new], pending_lcp)
        is_pending = is_last & (min_lcp > 0)
        self._open = symbols[is_pending], min_lcp[is_pending]

        parent_lcp = np.zeros_like(min_lcp)
        parent_lcp[1:] = (min_lcp * ~is_last)[:-1]
        return rows[is_new], parent_lcp[is_new]

    def _left_of(self, positions: np.ndarray) -> np.ndarray:
        starts = positions.astype(np.int64) - self._carried
        return self._text.windows(starts, self._carried)[:, ::-1]


def _order_by_ancestry(
    bucket: np.ndarray, ancestor: np.ndarray, num_queued: int
) -> np.ndarray:
    """Argsort tuples by bucket, with the first ``num_queued`` ahead of induced tuples on ties.

    Induced tuples follow the order of their parents, which is resolved by pointer doubling.
    """
    is_induced = np.arange(len(bucket)) >= num_queued
    order = np.argsort(bucket, kind="stable")
    unresolved = np.arange(len(order))
    rank = np.empty_like(order)
    is_group_start = (
        is_run_start(bucket[order])
        | ~is_induced[order]
        | is_run_start(is_induced[order])
    )
    while len(unresolved):
        rank[order[unresolved]] = np.maximum.accumulate(unresolved * is_group_start)
        unresolved = unresolved[~(is_group_start & np.roll(is_group_start, -1))]
        tied = order[unresolved]
        keys = rank[tied] * len(order) + rank[ancestor[tied]]
        ancestor[tied] = ancestor[ancestor[tied]]
        key_order = np.argsort(keys)
        order[unresolved], is_group_start = tied[key_order], is_run_start(
            keys[key_order]
        )
    return order


def _is_seed(tuples: np.ndarray) -> np.ndarray:
    return (tuples["key"] >> _RANK_BITS) & 1 == 1


def _sorted_lms_suffixes(
    text: SpillableArray, max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, lcp)`` blocks like ``sorted_suffixes``, for LMS suffixes only."""
    lms_positions = SpillableArray(text.space, np.uint32, _find_lms_positions(text))
    if len(lms_positions):
        reduced_text = _rank_spans(
            text,
            SpillableArray(
                text.space, _SPAN, _lms_substring_spans(lms_positions, len(text))
            ),
            6,
        )
        last_index = np.zeros(1, np.int64)
        # LMS positions are at least two symbols apart, so the recursion needs half the LCP limit.
        for indexes, reduced_lcp in sorted_suffixes(reduced_text, -(-max_lcp // 2)):
            prev_indexes, last_index = (
                np.concatenate([last_index, indexes[:-1]]),
                indexes[-1:],
            )
            positions = lms_positions.take(indexes).astype(np.int64)
            tail_starts, prev_tail_starts = (
                lms_positions.take(i + reduced_lcp).astype(np.int64)
                for i in (indexes, prev_indexes)
            )
            lcp = np.minimum(tail_starts - positions, max_lcp)
            uncapped = np.flatnonzero(lcp < max_lcp)
            lcp[uncapped] += _common_prefix_lengths(
                text, tail_starts[uncapped], prev_tail_starts[uncapped], max_lcp
            )
            yield positions, np.minimum(lcp, max_lcp)
        reduced_text.close()
    lms_positions.close()


def _find_lms_positions(text: SpillableArray) -> Iterator[np.ndarray]:
    """Yield LMS positions: the starts of equal-symbol runs lower than both adjacent runs."""
    symbols = np.empty(0, text.dtype)
    positions = np.empty(0, np.int64)
    for start, block in text.blocks():
        symbols = np.concatenate([symbols[-2:], block])
        positions = np.concatenate(
            [positions[-2:], np.arange(start, start + len(block))]
        )
        run_start_mask = is_run_start(symbols)
        symbols = symbols[run_start_mask]
        positions = positions[run_start_mask]
        yield positions[1:-1][
            (symbols[1:-1] < symbols[:-2]) & (symbols[1:-1] < symbols[2:])
        ]


def _lms_substring_spans(
    lms_positions: SpillableArray, text_length: int
) -> Iterator[np.ndarray]:
    """Yield spans from each LMS position through the next one, or through the end sentinel."""
    for offset, starts in lms_positions.blocks():
        next_starts = np.append(
            lms_positions.read(offset + 1, offset + len(starts) + 1), text_length
        )
        yield make_records(_SPAN, start=starts, stop=next_starts[: len(starts)] + 1)


def _rank_spans(
    text: SpillableArray, spans: SpillableArray, width: int
) -> SpillableArray:
    """Return the dense rank of each span's content. Closes ``spans``.

    Spans are sorted by their first ``width`` symbols and then by the rank of their tail. The end of
    the text sorts first. The end of a span sorts last, because an LMS position is S-type.
    """
    workspace = text.space
    long_spans = (
        block[block["stop"] - block["start"] > width] for _, block in spans.blocks()
    )
    tails = SpillableArray(
        workspace,
        _SPAN,
        (
            make_records(_SPAN, start=b["start"] + width, stop=b["stop"])
            for b in long_spans
        ),
    )
    tail_ranks = (
        _rank_spans(text, tails, 4 * width)
        if len(tails)
        else SpillableArray(workspace, np.uint32, [])
    )

    digit_dtype = np.dtype(">u2" if text.dtype.itemsize == 1 else ">u4")
    key_dtype = np.dtype(f"S{width * digit_dtype.itemsize + 4}")
    content_queue = PriorityQueue(workspace, [("key", key_dtype), ("index", np.uint32)])
    tail_offset = 0
    for offset, block in spans.blocks(max(6 * workspace.block // width, 1)):
        starts = block["start"]
        lengths = block["stop"] - block["start"]
        digits = text.windows(starts, width).astype(digit_dtype.newbyteorder("=")) + 1
        digits[np.arange(width) >= len(text) - starts[:, None]] = 0
        digits[np.arange(width) >= lengths[:, None]] = np.iinfo(digit_dtype).max
        keys = make_records(
            [("digits", digit_dtype, width), ("rest", ">u4")], digits=digits, rest=0
        )
        tail_rows = np.flatnonzero(lengths > width)
        keys["rest"][tail_rows] = tail_ranks.read(
            tail_offset, tail_offset + len(tail_rows)
        )
        keys["rest"][lengths <= width] = np.iinfo(np.uint32).max
        tail_offset += len(tail_rows)
        indexes = np.arange(offset, offset + len(block))
        content_queue.push(
            make_records(content_queue.dtype, key=keys.view(key_dtype), index=indexes)
        )
    spans.close()
    tail_ranks.close()

    index_queue = PriorityQueue(workspace, _NAME_RECORD)
    last_rank, last_key = -1, None
    for block in content_queue.drain():
        is_new = is_run_start(block["key"])
        is_new[0] = block["key"][0] != last_key
        ranks = last_rank + np.cumsum(is_new)
        last_rank, last_key = ranks[-1], block["key"][-1]
        order = np.argsort(block["index"])
        index_queue.push(
            make_records(_NAME_RECORD, key=block["index"][order], name=ranks[order])
        )
    return SpillableArray(
        workspace, np.uint32, (block["name"].copy() for block in index_queue.drain())
    )


def _common_prefix_lengths(
    text: SpillableArray, a: np.ndarray, b: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the pairwise LCP of the suffixes at ``a`` and ``b``, capped at ``max_lcp``."""
    width = 8
    limit = np.minimum(len(text) - np.maximum(a, b), max_lcp)
    lcp = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    for offset in range(0, max_lcp, width):
        mismatches = text.windows(a[active] + offset, width) != text.windows(
            b[active] + offset, width
        )
        flags = mismatches.view("<u8").ravel()
        lcp[active] += np.bitwise_count(~flags & (flags - np.uint64(1))) // 8
        active = active[(flags == 0) & (limit[active] > offset + width)]
        if not len(active):
            break
    return np.minimum(lcp, limit)


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize == 1:
        return np.argsort(symbols, kind="stable")
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, max_value: int
) -> np.ndarray:
    """Answer range minimum queries with a sparse table. Empty ranges return ``max_value``."""
    level = np.frexp(stops - starts)[1]
    row_size = len(values) + 1
    table = np.full((level.max(initial=1) + 1, row_size), max_value, values.dtype)
    table[1, :-1] = values
    for row in range(2, len(table)):
        half = 1 << (row - 2)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    offsets = level * np.int64(row_size)
    return np.minimum(
        table.take(offsets + starts), table.take(offsets + stops - (1 << level >> 1))
    )
