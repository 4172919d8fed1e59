"""Deficit round-robin scheduling of token queues that any task can resume at any window.

Each window is one round. Each queue in turn is credited with its weighted share of the window's
remaining capacity. It emits as many whole tokens as its credit allows and carries the fraction,
its *deficit*, into the next round. The last queue gets all remaining capacity, so windows are full.

A deficit is therefore the remainder of a single division over the cumulative capacity offered. A
task can compute its initial deficits without replaying earlier rounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from trayline.llm.arrays import concat_ranges, is_run_start

_WEIGHT_SCALE = 1 << 30


class PiecePlacements(NamedTuple):
    """The input row, first token, length and output slot of each piece of a token range."""

    row: np.ndarray
    token: np.ndarray
    length: np.ndarray
    slot: np.ndarray


@dataclass(frozen=True)
class _Phase:
    """The rounds from slot ``start`` until a queue is exhausted. Lists are in round-robin order."""

    start: int
    queues: list[int]
    weights: list[int]
    sent: list[int]

    @cached_property
    def shares(self) -> list[tuple[int, int]]:
        """Each weight paired with the sum of itself and all later weights."""
        return list(
            zip(self.weights, reversed(list(accumulate(reversed(self.weights)))))
        )

    def served(self, turn: int, num_slots: np.ndarray | int) -> np.ndarray | int:
        """Return how many of the phase's first ``num_slots`` slots go to the queue at ``turn``."""
        for weight, total in self.shares[: turn + 1]:
            allocated, _ = _mul_divmod(num_slots, weight, total)
            num_slots = num_slots - allocated
        return allocated

    def slots_until(self, turn: int, num_tokens: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum slot count for the queue at ``turn`` to emit ``num_tokens`` tokens."""
        weight, total = self.shares[turn]
        num_slots = _mul_div_ceil(num_tokens, total, weight)
        for weight, total in reversed(self.shares[:turn]):
            num_slots = _mul_divmod(num_slots - 1, total, total - weight)[0] + 1
        return num_slots

    def play(
        self, turn: int, offset: np.ndarray, capacity: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute one queue's allocation in rounds of ``capacity`` slots starting at ``offset``.

        Returns its tokens emitted before and during each round, and the slots earlier queues used.
        """
        remaining = capacity
        for weight, total in self.shares[: turn + 1]:
            used_slots = capacity - remaining
            emitted, deficit = _mul_divmod(offset, weight, total)
            allocated = (deficit + remaining * weight) // total
            offset = offset - emitted
            remaining = remaining - allocated
        return emitted, allocated, used_slots


class Mixture:
    """Interleaves token queues by weight, assigning each token one slot in a contiguous stream.

    When a queue is exhausted, its capacity is redistributed proportionally and deficits are reset.
    Zero-weight queues are scheduled only after all others are exhausted.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window_size: int
    ):
        self._window, self._phases = window_size, []
        emitted = [0] * len(sizes)
        while pending := [
            queue for queue, size in enumerate(sizes) if emitted[queue] < size
        ]:
            active_weights = {
                queue: weights[queue] for queue in pending if weights[queue] > 0
            }
            active_weights = active_weights or {
                queue: sizes[queue] for queue in pending
            }
            queues = sorted(active_weights, key=lambda queue: -active_weights[queue])
            scale = _WEIGHT_SCALE / sum(active_weights.values())
            scaled_weights = [
                max(round(active_weights[queue] * scale), 1) for queue in queues
            ]
            phase = _Phase(
                sum(emitted),
                queues,
                scaled_weights,
                [emitted[queue] for queue in queues],
            )
            turns = list(enumerate(queues))
            num_slots = min(
                phase.slots_until(turn, sizes[queue] - emitted[queue])
                for turn, queue in turns
            )
            for turn, queue in turns:
                emitted[queue] += phase.served(turn, num_slots)
            self._phases.append((phase, num_slots))

    def place(
        self, queue: int, starts: np.ndarray, stops: np.ndarray
    ) -> PiecePlacements:
        """Split a queue's token ranges into one piece per round and assign their output slots."""
        placements = []
        for phase, num_slots in self._phases:
            if queue in phase.queues:
                turn = phase.queues.index(queue)
                low = np.maximum(starts - phase.sent[turn], 0)
                high = np.minimum(
                    stops - phase.sent[turn], phase.served(turn, num_slots)
                )
                if len(row := np.flatnonzero(low < high)):
                    pieces = self._place_in_phase(
                        phase, num_slots, turn, low[row], high[row]
                    )
                    placements.append(pieces._replace(row=row[pieces.row]))
        return PiecePlacements(*map(np.concatenate, zip(*placements)))

    def _place_in_phase(
        self,
        phase: _Phase,
        num_slots: int,
        turn: int,
        low: np.ndarray,
        high: np.ndarray,
    ) -> PiecePlacements:
        def find_window(token: np.ndarray) -> np.ndarray:
            return (
                phase.start + phase.slots_until(turn, token + 1) - 1
            ) // self._window

        # If a queue averages less than one token per round, enumerate tokens instead of rounds.
        first_window = find_window(low)
        is_sparse = phase.weights[turn] * self._window < sum(phase.weights)
        counts = high - low if is_sparse else find_window(high - 1) - first_window + 1
        row = np.repeat(np.arange(len(low)), counts)
        window = (
            find_window(concat_ranges(low, counts))
            if is_sparse
            else concat_ranges(first_window, counts)
        )
        dedup_mask = is_run_start(row) | is_run_start(window)
        row, window = row[dedup_mask], window[dedup_mask]

        window_start = window * self._window - phase.start
        offset, end = np.clip([window_start, window_start + self._window], 0, num_slots)
        emitted, allocated, used_slots = phase.play(turn, offset, end - offset)
        token = np.maximum(emitted, low[row])
        length = np.minimum(emitted + allocated, high[row]) - token
        slot = phase.start + offset + used_slots + token - emitted
        return PiecePlacements(
            *(
                field[length > 0]
                for field in (row, token + phase.sent[turn], length, slot)
            )
        )


def _mul_divmod(value: np.ndarray | int, weight: int, total: int) -> tuple:
    """Compute ``divmod(value * weight, total)`` without 64-bit overflow in the product."""
    quotient, remainder = divmod(value, total)
    carry, scaled_remainder = divmod(remainder * weight, total)
    return quotient * weight + carry, scaled_remainder


def _mul_div_ceil(
    value: np.ndarray | int, numerator: int, denominator: int
) -> np.ndarray | int:
    quotient, remainder = _mul_divmod(value, numerator, denominator)
    return quotient + (remainder > 0)
