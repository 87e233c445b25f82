"""Product quantization with an inverted file index (IVF-PQ; Jégou, Douze and Schmid, 2011).

A unit vector is encoded as the index of its nearest coarse centroid (its *cell*), plus one byte
per subspace that identifies the codeword nearest to the residual.
"""

from dataclasses import dataclass

import numpy as np

_CODEWORDS = 256
_TRAINING_ROWS_PER_CODEWORD = 32
_LLOYD_STEPS = 6
_DISTANCES_PER_PASS = 1 << 21


@dataclass(frozen=True)
class ProductQuantizer:
    """Coarse ``centroids`` and ``codebooks``, the latter of shape (subspace, codeword, component)."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, subspaces: int) -> "ProductQuantizer":
        """Train the coarse centroids and codebooks with k-means.

        ``sample`` must be shuffled, and its vector dimension must be divisible by ``subspaces``.
        """
        centroids = _k_means(sample, cells)
        vectors = sample[-_CODEWORDS * _TRAINING_ROWS_PER_CODEWORD :]
        subvectors = np.split(
            vectors - centroids[_nearest_centroids(vectors, centroids)],
            subspaces,
            axis=1,
        )
        return cls(
            centroids,
            np.stack([_k_means(subvector, _CODEWORDS) for subvector in subvectors]),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's cell, PQ code and L2 reconstruction error."""
        cells = _nearest_centroids(vectors, self.centroids)
        residuals = vectors - self.centroids[cells]
        subvectors = np.split(residuals, len(self.codebooks), axis=1)
        codes = [
            _nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        reconstructed = np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        errors = np.linalg.norm(residuals - reconstructed, axis=1)
        return cells, np.column_stack(codes).astype(np.uint8), errors

    def probes(
        self, vectors: np.ndarray, cells: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of the cells to probe for each vector.

        A cell is probed if its boundary with the assigned cell is within ``radius`` of the vector.
        """
        sq_norms = (self.centroids**2).sum(axis=1)
        assigned_centroids = self.centroids[cells]
        distances = sq_norms - 2 * vectors @ self.centroids.T
        margins = distances - np.take_along_axis(distances, cells[:, None], axis=1)
        centroid_distances = np.sqrt(
            np.maximum(
                sq_norms[cells, None]
                + sq_norms
                - 2 * assigned_centroids @ self.centroids.T,
                0,
            )
        )
        return margins <= 2 * radius * centroid_distances + 1e-4

    def distances(
        self, queries: np.ndarray, cell: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return squared distances between a cell's codes (rows) and the queries (columns).

        Uses asymmetric distance computation, so queries are not quantized. Their distances to all
        codewords are precomputed, and each distance then takes one table lookup per subspace.
        """
        subvectors = np.split(
            queries - self.centroids[cell], len(self.codebooks), axis=1
        )
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvector, codebook, code in zip(subvectors, self.codebooks, codes.T):
            lookup_table = (
                (codebook**2).sum(axis=1)[:, None]
                - 2 * codebook @ subvector.T
                + (subvector**2).sum(axis=1)
            )
            sq_distances += lookup_table[code]
        return sq_distances


def rows_per_pass(centroids: np.ndarray) -> int:
    """Return the batch size, in rows, for computing distances to all ``centroids``."""
    return max(_DISTANCES_PER_PASS // len(centroids), 1)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batch_size = rows_per_pass(centroids)
    batches = (
        vectors[start : start + batch_size]
        for start in range(0, len(vectors), batch_size)
    )
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = vectors[:n_clusters].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest_centroids(vectors, centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        cluster_sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in vectors.T]
        )
        centroids = np.where(
            cluster_sizes > 0, cluster_sums / np.maximum(cluster_sizes, 1), centroids
        ).astype(np.float32)
    return centroids
