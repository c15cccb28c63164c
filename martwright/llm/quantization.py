"""IVF-PQ: inverted lists with product-quantized residuals (Jégou, Douze and Schmid, 2011)."""

from dataclasses import dataclass
from typing import Self

import numpy as np

CODES_PER_SUBSPACE = 256
_ROWS_PER_CODE = 32
_K_MEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 2_048
# Added to the squared distance between centroids so that float32 rounding never underestimates it.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ model with a coarse centroid per inverted list and a codebook per residual subspace.

    Vectors are truncated or zero-padded to the fitted dimension, which never increases the distance
    between them.
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> Self:
        """Run k-means on the sample, and then on each subspace of its residuals."""
        padded_dim = -(-sample.shape[1] // subspaces) * subspaces
        sample = _pad_or_truncate(sample, padded_dim)
        centroids = _fit_k_means(sample, lists)
        subsample = sample[: CODES_PER_SUBSPACE * _ROWS_PER_CODE]
        residuals = np.hsplit(
            subsample - centroids[_find_nearest_centroids(subsample, centroids)],
            subspaces,
        )
        return cls(
            centroids,
            np.stack(
                [
                    _fit_k_means(subvectors, CODES_PER_SUBSPACE)
                    for subvectors in residuals
                ]
            ),
        )

    def probed_lists(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list id and a mask of the lists (columns) it probes.

        A vector probes its assigned list and any list whose boundary with it is within ``margin``.
        """
        distances = _squared_distances(self._fitted(vectors), self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_dists = np.sqrt(
            abs(_squared_distances(self.centroids[list_ids], self.centroids))
            + _ROUNDING_TOLERANCE
        )
        return (
            list_ids,
            distances - distances.min(axis=1, keepdims=True)
            <= 2 * margin * centroid_dists,
        )

    def margins_needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, per cross-list pair, the minimum margin at which one probes the other's list."""
        sides = [self._fitted(left), self._fitted(right)]
        left_centroids, right_centroids = (
            self.centroids[_find_nearest_centroids(side, self.centroids)]
            for side in sides
        )
        projections = [
            abs(
                np.vecdot(
                    side - (left_centroids + right_centroids) / 2,
                    left_centroids - right_centroids,
                )
            )
            for side in sides
        ]
        centroid_dists = np.linalg.norm(left_centroids - right_centroids, axis=1)
        return (
            np.minimum(*projections)[centroid_dists > 0]
            / centroid_dists[centroid_dists > 0]
        )

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes within its list and its L2 reconstruction error."""
        codes, squared_errors = [], 0.0
        for subvectors, codebook in zip(
            self._residuals(vectors, lists), self.codebooks, strict=True
        ):
            codes.append(_find_nearest_centroids(subvectors, codebook))
            squared_errors += np.square(subvectors - codebook[codes[-1]]).sum(axis=1)
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(squared_errors)

    def asymmetric_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's encoded vectors (rows) to raw queries (columns).

        A code-to-query distance table is precomputed for each subspace, so each encoded vector
        costs one lookup per subspace.
        """
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subspace, subvectors in enumerate(self._residuals(queries, list_id)):
            distances += _squared_distances(self.codebooks[subspace], subvectors)[
                codes[:, subspace]
            ]
        return distances

    def _fitted(self, vectors: np.ndarray) -> np.ndarray:
        return _pad_or_truncate(vectors, self.centroids.shape[1])

    def _residuals(
        self, vectors: np.ndarray, lists: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.hsplit(
            self._fitted(vectors) - self.centroids[lists], len(self.codebooks)
        )


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    truncated = vectors[:, :dim].astype(np.float32)
    return np.pad(truncated, ((0, 0), (0, dim - truncated.shape[1])))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, |a|^2 - 2ab + |b|^2, as a single matrix product."""
    left_terms = np.column_stack(
        [np.square(left).sum(axis=1), -2 * left, np.ones_like(left[:, 0])]
    )
    right_terms = np.column_stack(
        [np.ones_like(right[:, 0]), right, np.square(right).sum(axis=1)]
    )
    return left_terms @ right_terms.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    return np.concatenate(
        [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _fit_k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized from the first points. Assumes random input order."""
    centroids = points[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        cluster_sums = np.column_stack(
            [np.bincount(labels, coords, len(centroids)) for coords in points.T]
        )
        np.divide(cluster_sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids
