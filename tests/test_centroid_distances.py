"""Tests for distances to many centroids against a dense NumPy reference on synthetic vectors."""

import numpy as np
import pytest

from sluicebox.operators.centroids import PANEL_WIDTH, centroid_distances
from sluicebox.operators.features import Features
from sluicebox.operators.vector_spaces import BroadcastSpace, JoinSpace, unpivot
from tests.support import collect_sorted

DIMENSION = 30


def make_sparse_matrix(num_rows: int, seed: int) -> np.ndarray:
    """Generate a random matrix of mostly zeros, with an all-zero first row."""
    rng = np.random.default_rng(seed)
    shape = (num_rows, DIMENSION)
    matrix = rng.integers(1, 5, shape) * (rng.random(shape) < 0.1)
    matrix[:1] = 0
    return matrix.astype(float)


def as_vectors(table, ids, matrix: np.ndarray, id_col: str):
    rows = [
        (i, v.nonzero()[0].tolist(), v[v != 0].tolist()) for i, v in zip(ids, matrix)
    ]
    return table(rows, f"{id_col} bigint, indices array<bigint>, weights array<double>")


def as_entries(table, ids, matrix: np.ndarray, id_col: str):
    return unpivot(as_vectors(table, ids, matrix, id_col), id_col)


@pytest.mark.parametrize("k", [0, 1, PANEL_WIDTH, PANEL_WIDTH + 1, 300])
def test_computes_distance_to_every_centroid(table, k):
    documents = make_sparse_matrix(20, 1)
    centroids = make_sparse_matrix(k, 2)
    ids = range(-7, 3 * k - 7, 3)
    centroids[:, 0] = 0
    weights_df = as_entries(table, range(20), documents, "doc_id")
    actual = collect_sorted(
        centroid_distances(weights_df, as_entries(table, ids, centroids, "cluster_id"))
    )
    expected = [
        list(zip(((centroids - vector) ** 2).sum(axis=1), ids)) for vector in documents
    ]
    assert actual == list(enumerate(expected))


def test_aggregate_count_does_not_grow_with_cluster_count(table):
    def count_aggregates(k: int) -> int:
        weights_df = as_entries(table, range(5), make_sparse_matrix(5, 1), "doc_id")
        centroids_df = as_entries(
            table, range(k), make_sparse_matrix(k, 2), "cluster_id"
        )
        plan = (
            centroid_distances(weights_df, centroids_df)
            ._jdf.queryExecution()
            .optimizedPlan()
        )
        return plan.toString().count("sum(")

    assert PANEL_WIDTH < count_aggregates(2 * PANEL_WIDTH) == count_aggregates(1000)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("kind", [BroadcastSpace, JoinSpace])
def test_assignment_considers_only_children_of_parent_cluster(table, kind):
    # Parent clusters 1, 2 and 40 are each missing one child.
    ids = np.setdiff1d(np.arange(2, 82), [2, 5, 81])
    documents = make_sparse_matrix(200, 3)
    centroids = make_sparse_matrix(len(ids), 4)
    vectors_df = as_vectors(table, range(200), documents, "doc_id")
    with_parent_df = vectors_df.selectExpr("*", "1 + doc_id % 40 AS parent")
    with kind(
        Features(vectors=with_parent_df, vocabulary=None, dimension=DIMENSION)
    ).cached() as space:
        child_centroids = space.load(
            as_entries(table, ids.tolist(), centroids, "cluster_id")
        )
        actual = collect_sorted(space.assign(child_centroids))
    expected = []
    for doc_id, vector in enumerate(documents):
        child_mask = ids >> 1 == 1 + doc_id % 40
        dist2, cluster = min(
            zip(((centroids[child_mask] - vector) ** 2).sum(axis=1), ids[child_mask])
        )
        expected.append((doc_id, cluster, dist2))
    assert actual == expected
