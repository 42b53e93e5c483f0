"""Outlier-resistant centroid initialization for k-means.

A long document is far from all others, so an initialization that favours distant documents yields
singleton clusters. Instead, a seeded, fixed-size sample is clustered by direction, and the cluster
means become the initial centroids (Cutting et al., 1992; Bradley and Fayyad, 1998). Clustering runs
on hashed sketches, so its cost is independent of corpus and vocabulary size. Each cluster being
split has its own sample and its own task, and no sample is collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluicebox.operators.sampling import sample_exact

SAMPLED_DOCUMENTS = 1000
SKETCH_WIDTH = 1024
# Number of restarts, candidates sampled per centre, and Lloyd iterations.
ATTEMPTS, DRAWS, ROUNDS = 4, 8, 10
# Weight of a vector's norm relative to its direction: just enough to separate scalar multiples.
LENGTH_WEIGHT = 1e-2
ZERO_DISTANCE_TOLERANCE = 1e-12


def _distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    squared_norms = [
        np.einsum("ij,ij->i", matrix, matrix) for matrix in (centres, points)
    ]
    distances = squared_norms[0][:, None] - 2 * centres @ points.T + squared_norms[1]
    return np.where(distances < ZERO_DISTANCE_TOLERANCE, 0.0, distances)


def _greedy_kmeans_plus_plus(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Cluster with greedy k-means++ (Arthur and Vassilvitskii, 2007); return WSSE and labels."""
    centres = points[[rng.integers(len(points))]]
    min_distances = _distances(centres, points)[0]
    while len(centres) < k and min_distances.any():
        candidates = points[
            rng.choice(len(points), DRAWS, p=min_distances / min_distances.sum())
        ]
        candidate_distances = np.minimum(_distances(candidates, points), min_distances)
        best = candidate_distances.sum(axis=1).argmin()
        centres = np.vstack([centres, candidates[best]])
        min_distances = candidate_distances[best]
    for _ in range(ROUNDS):
        distances = _distances(centres, points)
        cluster_ids, labels = np.unique(distances.argmin(axis=0), return_inverse=True)
        membership = np.eye(len(cluster_ids))[:, labels]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return distances.min(axis=0).sum(), labels


def _sketch_documents(sample: pa.RecordBatch) -> np.ndarray:
    """Return L2-normalized document sketches, with a final column for the scaled log norm."""
    terms, weights = (
        sample[name].flatten().to_numpy() for name in ("indices", "signed")
    )
    sketches = np.zeros((len(sample), SKETCH_WIDTH))
    np.add.at(
        sketches,
        (sample["indices"].value_parent_indices(), terms % SKETCH_WIDTH),
        weights,
    )
    norms = np.linalg.norm(sketches, axis=1, keepdims=True)
    normalized = sketches / np.where(norms > 0, norms, 1)
    return np.hstack([normalized, LENGTH_WEIGHT * np.log1p(norms)])


def _compute_group_centroids(
    sample: pa.RecordBatch, labels: np.ndarray, first_id: int
) -> pa.Table:
    """Compute each group's centroid. A group with no terms gets a null term so it is not lost."""
    term_labels = labels[sample["indices"].value_parent_indices()]
    sizes = np.bincount(labels)
    empty = np.setdiff1d(labels, term_labels)
    entries = {
        "cluster_id": first_id + np.append(term_labels, empty),
        "term": pa.concat_arrays(
            [sample["indices"].flatten(), pa.nulls(len(empty), pa.int64())]
        ),
        "weight": np.append(
            sample["weights"].flatten() / sizes[term_labels], np.zeros(len(empty))
        ),
    }
    grouped = pa.table(entries).group_by(["cluster_id", "term"], use_threads=False)
    return grouped.aggregate([("weight", "sum")]).rename_columns(
        {"weight_sum": "weight"}
    )


def init_centroids_by_parent(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """Initialize up to ``k`` centroids per ``parent``, with ids starting at ``parent * k``."""

    def init_centroids(table: pa.Table) -> pa.Table:
        (sample,) = table.sort_by("doc_id").combine_chunks().to_batches()
        parent = sample["parent"][0].as_py()
        points = _sketch_documents(sample)
        rng = np.random.default_rng([seed % 2**64, parent])
        runs = [_greedy_kmeans_plus_plus(points, k, rng) for _ in range(ATTEMPTS)]
        _, labels = min(runs, key=lambda run: round(run[0], 9))
        return _compute_group_centroids(sample, labels, parent * k)

    strata_cols = ["parent"] if "parent" in vectors.columns else []
    sample = sample_exact(
        vectors, "doc_id", max(SAMPLED_DOCUMENTS, 8 * k), seed, strata_cols
    )
    signed = "zip_with(indices, weights, (term, x) -> IF(xxhash64(term) < 0, -x, x)) AS signed"
    parent = "parent" if strata_cols else "0L AS parent"
    groups = sample.selectExpr(parent, "doc_id", "indices", "weights", signed).groupBy(
        "parent"
    )
    return groups.applyInArrow(
        init_centroids, "cluster_id bigint, term bigint, weight double"
    )
