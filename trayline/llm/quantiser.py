"""IVF-PQ: an inverted file with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SUBSPACE_DIMENSIONS = 4
_CODEBOOK_SIZE = 256
# Lloyd's algorithm stops when an iteration reduces the distortion by less than this fraction.
_TOLERANCE = 0.003
_TRIALS = 5_000
_MAX_BATCH_CELLS = 1 << 20


@dataclass(frozen=True)
class Quantiser:
    """Inverted list ``centroids``, one codebook per subspace, and the number of lists to probe."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, radius: float, recall: float
    ) -> Quantiser:
        """Train on unit vectors and choose enough probes to reach the target ``recall``.

        Centroids within ``radius`` of an earlier one are dropped so that a cluster of near
        duplicates is not split across many lists. 20% of the sample is held out to tune the probes.
        """
        rng = np.random.default_rng(0)
        num_subspaces = -(-sample.shape[1] // _SUBSPACE_DIMENSIONS)
        sample = _pad_or_truncate(sample, num_subspaces * _SUBSPACE_DIMENSIONS)
        validation = sample[: max(len(sample) // 5, 1)]
        train = sample[len(sample) // 5 :]
        centroids = _drop_close_centroids(_fit_kmeans(train, num_lists, rng), radius)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)[:, 0]]
        subvectors = np.split(residuals[: 32 * _CODEBOOK_SIZE], num_subspaces, axis=1)
        codebooks = np.stack(
            [_fit_kmeans(subvec, _CODEBOOK_SIZE, rng) for subvec in subvectors]
        )
        probes = max(
            int(np.searchsorted(counts.cumsum(), recall * counts.sum())) + 1
            for counts in _count_neighbours_by_probe(
                validation, train[:_TRIALS], centroids, radius, rng
            )
        )
        return cls(centroids, codebooks, probes)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return probe lists (nearest first), PQ codes and quantisation errors for unit vectors."""
        vectors = _pad_or_truncate(vectors, self.centroids.shape[1])
        list_ids = _nearest_centroids(vectors, self.centroids, self.probes)
        subvectors = self._residual_parts(vectors, list_ids[:, 0])
        codes = [
            _nearest_centroids(subvec, codebook)[:, 0]
            for subvec, codebook in zip(subvectors, self.codebooks)
        ]
        diffs = [
            subvec - codebook[code]
            for subvec, codebook, code in zip(subvectors, self.codebooks, codes)
        ]
        errors = np.linalg.norm(np.hstack(diffs), axis=1)
        return list_ids, np.column_stack(codes).astype(np.uint8), errors

    def squared_offsets(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return float64 squared distances from unit vectors (any dimension) to their centroids."""
        centroids = self.centroids[list_ids].astype(np.float64)
        shared_dims = min(vectors.shape[1], centroids.shape[1])
        dot_products = (vectors[:, :shared_dims] * centroids[:, :shared_dims]).sum(
            axis=1
        )
        return 1 - 2 * dot_products + np.square(centroids).sum(axis=1)

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's PQ codes to exact unit queries by table lookup."""
        subvectors = self._residual_parts(
            _pad_or_truncate(queries, self.centroids.shape[1]), list_id
        )
        distances = np.tile(
            sum(np.square(subvec).sum(axis=1) for subvec in subvectors), (len(codes), 1)
        )
        for subvec, codebook, code in zip(subvectors, self.codebooks, codes.T):
            lookup_table = (
                np.square(codebook).sum(axis=1)[:, None] - 2 * codebook @ subvec.T
            )
            distances += lookup_table[code]
        return distances

    def _residual_parts(
        self, vectors: np.ndarray, list_id: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.split(vectors - self.centroids[list_id], len(self.codebooks), axis=1)


def _count_neighbours_by_probe(
    queries: np.ndarray,
    candidates: np.ndarray,
    centroids: np.ndarray,
    radius: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Count the true and synthetic neighbours found at each probe rank.

    Row 0 counts true neighbours among ``candidates``. In case the sample has too few of those,
    row 1 counts worst-case synthetic neighbours, placed at the full radius in a random direction.
    """
    counts = np.zeros((2, len(centroids)))
    list_ids = _nearest_centroids(candidates, centroids)[:, 0]
    queries = queries[rng.integers(len(queries), size=_TRIALS)]
    for batch in np.array_split(
        queries, _TRIALS * len(candidates) // _MAX_BATCH_CELLS + 1
    ):
        probe_ranks = _nearest_centroids(batch, centroids, len(centroids)).argsort()
        query, candidate = np.nonzero(batch @ candidates.T >= 1 - radius**2 / 2)
        counts[0] += np.bincount(
            probe_ranks[query, list_ids[candidate]], minlength=len(centroids)
        )
        noise = rng.standard_normal(batch.shape, np.float32)
        noise *= radius / np.linalg.norm(noise, axis=1, keepdims=True)
        synthetic_ranks = np.take_along_axis(
            probe_ranks, _nearest_centroids(batch + noise, centroids), axis=1
        )
        counts[1] += np.bincount(synthetic_ranks.ravel(), minlength=len(centroids))
    return counts


def _drop_close_centroids(centroids: np.ndarray, radius: float) -> np.ndarray:
    selected = []
    while len(centroids):
        selected.append(centroids[0].copy())
        centroids = centroids[np.linalg.norm(centroids - selected[-1], axis=1) > radius]
    return np.stack(selected)


def _pad_or_truncate(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dimensions``. Neither increases pairwise distances."""
    padding = max(dimensions - vectors.shape[1], 0)
    return np.pad(vectors[:, :dimensions].astype(np.float32), [(0, 0), (0, padding)])


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    nearest = []
    for batch in np.array_split(
        points, len(points) * len(centroids) // _MAX_BATCH_CELLS + 1
    ):
        distances = half_sq_norms - batch @ centroids.T
        if k == 1:
            nearest.append(distances.argmin(axis=1)[:, None])
        else:
            top_k = np.argpartition(distances, k - 1)[:, :k]
            order = np.take_along_axis(distances, top_k, axis=1).argsort()
            nearest.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(nearest).astype(np.int32)


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    distortion = np.inf
    while True:
        labels = _nearest_centroids(points, centroids)[:, 0]
        previous_distortion = distortion
        distortion = np.square(points - centroids[labels]).sum()
        if distortion >= previous_distortion * (1 - _TOLERANCE):
            return centroids
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
