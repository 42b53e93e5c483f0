"""Test shared-list top-k search and triplet mining against brute force, using synthetic vectors."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sluicebox.llm import hard_negatives, shared_lists
from sluicebox.llm.hard_negatives import MiningConfig, mine_hard_negatives
from sluicebox.llm.shared_lists import (
    HIGHEST,
    LOWEST,
    TopKRequest,
    VectorBatch,
    TopKAccumulator,
)
from tests.llm import brute_force
from tests.llm.corpora import make_corpus
from tests.support import collect_sorted, override_settings

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def run_and_verify_walk(
    batch: VectorBatch, anchor_indices: np.ndarray, cluster_offsets: list[int]
) -> TopKAccumulator:
    """Find each anchor's top four same-label matches and check them against brute-force scoring."""
    anchors = VectorBatch(*(column[anchor_indices] for column in batch))
    score_bounds = (
        np.full((len(anchor_indices), 1), bound) for bound in (LOWEST, HIGHEST)
    )
    accumulator = TopKAccumulator(
        TopKRequest(anchors, np.array(cluster_offsets), True, *score_bounds, count=4)
    )
    for indices in np.array_split(np.arange(len(batch.ids)), 2):
        accumulator.visit(VectorBatch(*(column[indices] for column in batch)))
    expected = []
    for anchor_id, label, vector in zip(*anchors):
        scores = batch.components @ vector
        ranked = np.lexsort((batch.ids, -scores))
        top_k = ranked[
            (batch.labels[ranked] == label) & (batch.ids[ranked] != anchor_id)
        ][:4]
        expected += [(anchor_id, 0, batch.ids[i], scores[i]) for i in top_k]
    assert list(zip(*accumulator.results())) == expected
    return accumulator


def test_search_terminates_early_for_tight_clusters():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 16)).repeat(1_000, axis=0)
    components = ((centres + rng.normal(0, 0.1, centres.shape)) * 100).astype(np.int64)
    batch = VectorBatch(
        rng.permutation(20_000), rng.integers(2, size=20_000), components
    )
    accumulator = run_and_verify_walk(
        batch, np.arange(0, 10_000, 100), list(range(0, 101, 10))
    )
    assert accumulator.pairs_scored < 0.15 * 100 * 20_000


def test_skips_scoring_excess_duplicates_and_other_labels():
    rng = np.random.default_rng(0)
    components = rng.integers(-99, 100, (9_000, 8))
    labels = np.arange(9_000) // 3
    components[:3_000], labels[:3_000] = components[0], 0
    batch = VectorBatch(rng.permutation(9_000), labels, components)
    assert (
        run_and_verify_walk(batch, np.arange(0, 9_000, 300), [0, 10, 30]).pairs_scored
        <= 10 * 10 + 20 * 60
    )


@pytest.mark.parametrize("unit", [1, 2**29 - 1])
@pytest.mark.parametrize("seed", range(10))
def test_early_termination_preserves_ties_and_large_norm_vectors(
    monkeypatch, seed, unit
):
    monkeypatch.setattr(shared_lists, "FIRST_STRIDE", 1)
    monkeypatch.setattr(shared_lists, "LAST_STRIDE", 2)
    rng = np.random.default_rng(seed)
    components = rng.integers(-3, 4, (120, 2)) * unit + rng.integers(2, size=(120, 2))
    batch = VectorBatch(rng.permutation(120), rng.integers(3, size=120), components)
    run_and_verify_walk(batch, np.arange(30), [*range(20), 22, 25, 30])


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    random_points = rng.normal(size=(200, 5)) * rng.choice([0.01, 0.5, 1], (200, 1))
    points = [
        *random_points.tolist(),
        *[random_points[0].tolist()] * 100,
        *[[0.0] * 5] * 15,
    ]
    return [(i - 20, point, int(rng.integers(4))) for i, point in enumerate(points)]


def test_triplets_match_brute_force(spark, vectors):
    triplets_df = mine_hard_negatives(
        make_corpus(spark, vectors, VECTOR_SCHEMA), col("vec_id") % 10 == 0
    )
    assert (
        collect_sorted(triplets_df)
        == brute_force.hard_negatives(vectors, range(-20, 295, 10))
        != []
    )


def test_results_are_independent_of_batch_and_block_size(
    spark, vectors, as_if_large, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "WAVE_CELLS", 20 * 12)
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 1)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 5)
    df = make_corpus(spark, vectors, VECTOR_SCHEMA)
    config = MiningConfig(easiest=-0.33, hardest=1.1)
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        triplets = collect_sorted(
            mine_hard_negatives(df, col("vec_id") % 10 == 0, config)
        )
    assert triplets == brute_force.hard_negatives(
        vectors, range(-20, 295, 10), (-33, 110)
    )


def test_handles_invalid_rows_duplicates_and_empty_input(spark):
    valid_rows = [
        (0, [1.0, 1.0], 0),
        (1, [1.0], 0),
        (2, [0.5, 0.25, 9], 1),
        (3, [], 1),
        (4, [0.5], 2),
    ]
    invalid_vectors = [None, [None, 0.6], [np.nan, 0.6], [np.inf, 0.0], [1e300, 0.0]]
    invalid_rows = [
        *((i, vector, 1) for i, vector in enumerate(invalid_vectors, 5)),
        (10, [0.7], None),
        (None, [0.7], 1),
    ]
    df = make_corpus(
        spark, [*valid_rows, *valid_rows, (4, [0.6], 2), *invalid_rows], VECTOR_SCHEMA
    )
    triplets = collect_sorted(mine_hard_negatives(df, lit(True)))
    assert triplets == brute_force.hard_negatives(valid_rows, range(5))
    assert triplets[:2] == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 4, 65536, 32768)]
    assert collect_sorted(mine_hard_negatives(df.limit(0), lit(True))) == []
