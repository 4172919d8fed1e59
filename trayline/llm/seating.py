"""Gibbs sampling of table counts for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish. That count
is sampled in one step, marginalising over customer assignments with generalised Stirling numbers
(Teh, 2006). One auxiliary Gamma variable per restaurant makes its dishes conditionally independent,
so they can be resampled in parallel by any task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Stirling numbers are precomputed up to this many customers. A dish with more is split into equal
# chunks that divide its rate, which approximately preserves its expected table count.
MAX_PORTION_SIZE = 1024

_MAX_BATCH_CELLS = 1 << 18


@dataclass(frozen=True)
class Restaurant:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def new_table_weight(self, table_counts: np.ndarray) -> np.ndarray:
        """Return the unnormalised probability of opening a table, backing off to the parent."""
        return self.strength + self.discount * table_counts

    def draw_rates(
        self, table_counts: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary new-table rate, given its total table count."""
        return self.discount * rng.standard_gamma(
            self.new_table_weight(table_counts) / self.discount
        )

    def draw_tables(
        self, customer_counts: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts per dish. ``rates`` is restaurant rate times parent probability."""
        num_chunks = -(-customer_counts // MAX_PORTION_SIZE)
        dish = np.repeat(np.arange(len(customer_counts)), num_chunks)
        sizes = (
            customer_counts[dish] + np.arange(len(dish)) % num_chunks[dish]
        ) // num_chunks[dish]
        log_rates = np.log(
            np.maximum(rates[dish] / num_chunks[dish], np.finfo(float).tiny)
        )
        table_counts = np.ones(len(dish), np.int64)
        for width in 2 ** np.arange(1, MAX_PORTION_SIZE.bit_length()):
            bucket_rows = np.flatnonzero((sizes > width // 2) & (sizes <= width))
            for start in range(0, len(bucket_rows), _MAX_BATCH_CELLS // width):
                rows = bucket_rows[start : start + _MAX_BATCH_CELLS // width]
                log_weights = self._log_stirling[1 : width + 1].take(
                    sizes[rows], axis=1
                )
                log_weights += np.arange(1, width + 1)[:, None] * log_rates[rows]
                cum_weights = np.exp(
                    np.maximum(log_weights - log_weights.max(axis=0), -100)
                ).cumsum(axis=0)
                table_counts[rows] += (
                    cum_weights < rng.random(len(rows)) * cum_weights[-1]
                ).sum(axis=0)
        return np.bincount(dish, table_counts, len(customer_counts)).astype(np.int64)

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        """Lookup table of log generalised Stirling numbers, indexed by [tables, customers]."""
        lookup = np.full((MAX_PORTION_SIZE + 1, MAX_PORTION_SIZE + 1), -np.inf)
        lookup[1, 1] = 0
        for n in range(1, MAX_PORTION_SIZE):
            previous = lookup[n, : n + 2]
            existing_table_term = previous[1:-1] + np.log(
                n - self.discount * np.arange(1, n + 1)
            )
            existing_table_term = np.append(existing_table_term, -np.inf)
            lookup[n + 1, 1 : n + 2] = np.logaddexp(previous[:-1], existing_table_term)
        return lookup.T.copy()


def estimate_discount(num_singletons: int, num_doubletons: int) -> float:
    """Estimate the discount from the number of events seen once and twice (Ney et al., 1994)."""
    return (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
