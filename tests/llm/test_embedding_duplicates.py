"""Near duplicates of vectors, against the cosines of all pairs."""

import numpy as np
import pytest

from sluicebox.llm import embedding_duplicates as module
from sluicebox.llm import ragged
from sluicebox.llm.embedding_duplicates import embedding_duplicates
from sluicebox.llm.pivot_cells import fit_pivots
from sluicebox.llm.queries import duplicate_embeddings
from sluicebox.llm.rotation_codes import RotationQuantizer, normalize_rows
from sluicebox.sources import tables
from tests.llm import brute_force
from tests.llm.corpora import make_corpus, read_parquet_rows
from tests.support import collect_sorted

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_edge_case_vectors() -> list[tuple]:
    draws = np.random.default_rng(5)
    centres = normalize_rows(draws.normal(size=(30, 48)))
    # Noise of this size puts many cosines on either side of the threshold.
    near = centres[draws.zipf(1.6, 400) % 30] + draws.normal(size=(400, 48)) * 0.04
    near[:80] = (
        centres[1] + draws.normal(size=(80, 48)) * np.linspace(0.002, 0.03, 80)[:, None]
    )
    arc = [[np.cos(step * 0.3), np.sin(step * 0.3)] for step in range(12)]
    odd = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [2.0],
        [-1.0],
    ]
    labelled = [(vector, int(row % 5 == 0)) for row, vector in enumerate(near.tolist())]
    labelled += [
        (vector, 0) for vector in [*[centres[1].tolist()] * 50, *arc, *odd, *odd]
    ]
    labelled += [([1.0, 0.0], None)] * 2
    return [(vec_id, *row) for vec_id, row in enumerate(labelled, start=-3)]


def test_agrees_with_all_pairs(spark):
    vectors = make_edge_case_vectors()
    expected = brute_force.embedding_duplicates(vectors)
    assert (
        collect_sorted(embedding_duplicates(make_corpus(spark, vectors, VECTOR_SCHEMA)))
        == expected
    )


@pytest.mark.parametrize(("crowd", "miss"), [(1_000, 1e-5), (8, 0)])
def test_cells_and_tiles_count_every_link_once(
    spark, as_if_large, monkeypatch, crowd, miss
):
    monkeypatch.setattr(module, "BLOCK_VECTORS", 15)
    monkeypatch.setattr(module, "CROWD", crowd)
    # On a circle, every link points straight across the borders of its cells and cores.
    turns = np.random.default_rng(0).uniform(0, 2.5, 120) ** 2
    circle = [
        (1_000 + at, [np.cos(turn), np.sin(turn), 0.0], 7)
        for at, turn in enumerate(turns)
    ]
    vectors = make_edge_case_vectors() + circle
    expected = brute_force.embedding_duplicates(vectors)
    assert (
        collect_sorted(
            embedding_duplicates(make_corpus(spark, vectors, VECTOR_SCHEMA), miss=miss)
        )
        == expected
    )


def test_huge_groups_of_near_copies_are_not_paired(spark, monkeypatch):
    tiled, real = [], module.map_visits
    monkeypatch.setattr(
        module, "map_visits", lambda *a: tiled.append(a[0].count()) or real(*a)
    )
    monkeypatch.setattr(module, "BLOCK_VECTORS", 1_000)
    near = "transform(sequence(1, 16), i -> IF(i % 5 < id % 5, -i, i) + hash(id, i) / 1e11)"
    copies = spark.range(60_000).selectExpr(
        "id AS vec_id", f"{near} AS embedding", "0 AS label"
    )
    edge = [*map(float, range(1, 16)), 5.0]
    far = [1.0] + [0.0] * 15
    others = make_corpus(spark, [(-1, edge, 0), (-2, far, 0)], VECTOR_SCHEMA).select(
        *copies.columns
    )
    found = (
        embedding_duplicates(copies.union(others))
        .groupBy("n_links", "component_id")
        .count()
    )
    groups = [(11_999, first, 12_000) for first in range(1, 5)]
    assert collect_sorted(found) == [(0, -2, 1), *groups, (12_000, -1, 12_001)]
    # Each code goes to one tile, and only the group beside the stray fetches its vectors.
    assert tiled[0] < 60_100 and tiled[1] < 12_100


@pytest.mark.parametrize(
    ("border", "recall", "visited"), [(1, 1, 0.5), (0.25, 0.97, 0.06)]
)
def test_links_at_the_threshold_meet_in_few_cells(border, recall, visited):
    draws = np.random.default_rng(0)
    reach = np.arccos(0.93)
    first, across = (normalize_rows(draws.normal(size=(3_000, 64))) for _ in range(2))
    across = normalize_rows(
        across - first * (first * across).sum(axis=1, keepdims=True)
    )
    pivots = fit_pivots(
        normalize_rows(draws.normal(size=(3_000, 64))), reach, most=100, per_cell=30
    )
    ends = (first, np.cos(reach) * first + np.sin(reach) * across)
    a, b = (pivots.place(units, reach, border) for units in ends)

    def visits(own, other) -> np.ndarray:
        return (
            ragged.segment_sums(
                own.visits == other.cell[ragged.owners(own.offsets)], own.offsets
            )
            > 0
        )

    assert ((a.cell == b.cell) | visits(a, b) | visits(b, a)).mean() >= recall
    assert len(pivots.centres) == 100 and len(a.visits) < visited * 100 * 3_000


def test_estimates_are_unbiased_and_within_their_bound():
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (0.93, np.sqrt(1 - 0.93**2))
    estimates = []
    for seed in range(400):
        coder = RotationQuantizer(64, seed)
        codes, factors = coder.encode(pair[:1])
        estimates.append(
            coder.estimate(codes, factors, pair[1:] @ coder.rotation).item()
        )
        assert 0.6 < coder.lowest_estimate(factors, 0.93, 1e-5).item() < estimates[-1]
    assert np.mean(estimates) == pytest.approx(0.93, abs=0.006)


def test_extreme_lengths_null_ids_and_repeated_rows(spark):
    vectors = [
        (1, [1e300, 1e300], 0),
        *[(2, [1e-300, 1e-300], 0)] * 2,
        (None, [1.0, 1.0], 0),
    ]
    expected = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
    ]
    assert (
        collect_sorted(embedding_duplicates(make_corpus(spark, vectors, VECTOR_SCHEMA)))
        == expected
    )
    assert (
        collect_sorted(embedding_duplicates(make_corpus(spark, [], VECTOR_SCHEMA)))
        == []
    )


def test_the_query_agrees_with_all_pairs(spark, table, medium_dir, tmp_path):
    vectors = read_parquet_rows(
        medium_dir, "embeddings", "vec_id", "embedding", "label"
    )
    noise = np.random.default_rng(0).normal(0, 0.05, (100, 64))
    for (vec_id, vector, label), shift in zip(vectors[:100], noise):
        vectors.append((-1 - vec_id, np.float32(vector + shift).tolist(), label))
    table(vectors, tables.EMBEDDINGS).write.parquet(
        tables.table_path(tmp_path, "embeddings")
    )
    expected = brute_force.embedding_duplicates(vectors)
    assert collect_sorted(duplicate_embeddings(spark, str(tmp_path))) == expected
    assert 20 < sum(not kept for *_, kept in expected) < 80
