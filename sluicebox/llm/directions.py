"""Spherical k-means clustering for a bounded sample of vectors (Dhillon and Modha, 2001)."""

import numpy as np

LLOYD_ITERATIONS = 5
# Maximum number of cosine similarities held in memory at once.
MAX_CHUNK_ELEMENTS = 1 << 21


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def chunk_slices(num_rows: int, num_columns: int) -> list[slice]:
    """Return row slices that split a matrix of the given shape into bounded-size chunks."""
    chunk_size = max(MAX_CHUNK_ELEMENTS // max(num_columns, 1), 1)
    return [
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    ]


def nearest(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centroid by cosine similarity."""
    chunks = chunk_slices(len(unit_vectors), len(centroids))
    return np.concatenate(
        [(unit_vectors[chunk] @ centroids.T).argmax(axis=1) for chunk in chunks]
    )


def refine_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Refine centroids with Lloyd iterations on the unit sphere, dropping empty clusters."""
    for _ in range(LLOYD_ITERATIONS):
        assignments = nearest(unit_vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unit_vectors)
        centroids = l2_normalize(sums[np.unique(assignments)])
    return centroids


def spherical_kmeans(unit_vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` unit-length centroids using farthest-first initialization."""
    seed_indices = [0]
    max_similarity = unit_vectors @ unit_vectors[0]
    for _ in range(num_clusters - 1):
        seed_indices.append(int(max_similarity.argmin()))
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
        max_similarity[seed_indices[-1]] = 1
    return refine_centroids(unit_vectors, unit_vectors[seed_indices])
