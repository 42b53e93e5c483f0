"""Tests that a sweep over cluster counts assigns each document once per iteration."""

from sluicebox.operators import features, kmeans
from tests.support import assert_same_rows


def test_sweep_counts_reassignments_only_to_confirm_convergence(table):
    points_df = table(
        [(n, [float(n * n)]) for n in range(12)], "id bigint, point array<double>"
    )
    vectors = features.dense_features(points_df, "id", "point", 1)
    sweep_result = kmeans.lloyd_sweep(vectors, [1, 2])[1]
    baseline = kmeans.lloyd_kmeans(vectors, 2)
    assert_same_rows(sweep_result.assignment, baseline.assignment)
    assert [step.moved for step in sweep_result.trace] == [None] * (
        len(sweep_result.trace) - 1
    ) + [0]
    assert 2 < len(sweep_result.trace) <= len(baseline.trace) + 1
