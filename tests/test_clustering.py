"""Tests for broadcast and join-based k-means, learned variants, checkpoint recovery and reports."""

import json
import random

import numpy as np
import pytest

from sluicebox import cli
from sluicebox.jobs import clustering as jobs
from sluicebox.operators import (
    centroids,
    cluster_profiles,
    features,
    kmeans,
    skew,
    vector_spaces,
)
from sluicebox.operators.starts import init_centroids_by_parent
from sluicebox.plans import clustering as queries
from sluicebox.session import estimate_size_bytes
from sluicebox.sources.store import Store
from sluicebox.sources.tables import CENTROIDS, CORPUS, read_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted,
    override_settings,
    read_report_text,
)


def as_matrix(vectors: features.Features) -> np.ndarray:
    """Collect sparse vectors into a dense matrix with rows ordered by ID."""
    sparse_rows = collect_sorted(vectors.vectors)
    matrix = np.zeros((len(sparse_rows), vectors.dimension))
    for row, (_, indices, weights) in zip(matrix, sparse_rows):
        row[indices] = weights
    return matrix


@pytest.fixture(scope="module")
def counts(spark, awkward_dir) -> features.Features:
    return features.text_features(
        read_table(spark, awkward_dir, "review_texts"), "counts"
    )


@pytest.fixture(scope="module")
def start(spark, awkward_dir):
    return read_table(spark, awkward_dir, "start_centroids")


@pytest.fixture(scope="module")
def three_topics(table) -> features.Features:
    rng = random.Random(2)
    texts = [
        " ".join(f"t{i % 3}w{rng.randrange(4)}" for _ in range(60)) for i in range(45)
    ]
    return features.text_features(table(list(enumerate(texts)), CORPUS), "tfidf")


def test_tfidf_computes_both_weight_variants(table):
    weights_df = features.tfidf(
        table(list(enumerate(["a a b", "a c", "c d e e"])), CORPUS)
    )
    first_doc_weights = [
        row[4:] for row in collect_sorted(weights_df.filter("doc_id = 0"))
    ]
    assert np.round(first_doc_weights, 6).tolist() == [
        [1.386294, 0.575364],
        [1.098612, 0.693147],
    ]


@pytest.mark.parametrize(
    ("second_term", "wsse", "clusters"),
    [
        ("b", 4, [(1, 2, 2, ["a"]), (2, 2, 2, ["b"])]),
        ("a", 12, [(1, 4, 12, ["a", "b"]), (2, 0, 0, [])]),
    ],
)
def test_ties_resolve_to_first_cluster_and_report_is_padded(
    table, second_term, wsse, clusters
):
    corpus_df = table(list(enumerate(["a", "a a a", "b", "b b b"])), CORPUS)
    initial_centroids = table([(3, "a", 1.0), (8, second_term, 1.0)], CENTROIDS)
    vectors = features.text_features(corpus_df, "counts")
    model = kmeans.refine_centroids(vectors, initial_centroids, 1).renumbered()
    report = kmeans.cluster_report(model, 2, "K-Means").first()
    assert (report.WSSE, [tuple(cluster) for cluster in report.clusters]) == (
        wsse,
        clusters,
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_fallback_matches_broadcast_clusters(counts, start, monkeypatch):
    # At this limit the model is broadcast, but partial sums are aggregated before being collected.
    monkeypatch.setattr(vector_spaces, "MAX_MODEL_CELLS", 5 * counts.dimension)
    broadcast_model = kmeans.refine_centroids(counts, start, 3)
    monkeypatch.setattr(vector_spaces, "MAX_MODEL_CELLS", 1)
    join_model = kmeans.refine_centroids(counts, start, 3)
    assert_same_rows(join_model.assignment, broadcast_model.assignment)
    assert_same_rows(
        *(
            model.centroids.filter("weight != 0")
            for model in (join_model, broadcast_model)
        )
    )
    assert join_model.trace == [
        pytest.approx(iteration) for iteration in broadcast_model.trace
    ]


def test_resumed_run_matches_uninterrupted_run(
    spark, medium_dir, tmp_path, monkeypatch
):
    vectors = features.text_features(
        read_table(spark, medium_dir, "review_texts"), "counts"
    )
    initial_centroids = read_table(spark, medium_dir, "start_centroids")
    baseline = kmeans.refine_centroids(vectors, initial_centroids, 5)
    assert baseline.trace[-1].moved > 0
    step_calls = []
    original_step = vector_spaces.BroadcastSpace.step

    def fail_on_fourth_step(*args):
        step_calls.append(None)
        if len(step_calls) == 4:
            raise InterruptedError
        return original_step(*args)

    def run():
        return jobs.resumable_kmeans(
            vectors, initial_centroids, Store(spark, str(tmp_path)), 5, save_every=2
        )

    monkeypatch.setattr(vector_spaces.BroadcastSpace, "step", fail_on_fourth_step)
    with pytest.raises(InterruptedError):
        run()
    for _ in range(2):
        assert_same_rows(run(), baseline.assignment)
    assert len(step_calls) == 4 + 3
    assert_same_rows(
        Store(spark, str(tmp_path)).read(jobs.CENTROIDS), baseline.centroids
    )


@pytest.mark.parametrize("limit", [1 << 24, 1], ids=["broadcast", "joins"])
@pytest.mark.parametrize("fit", [kmeans.kmeans, kmeans.bisecting_kmeans])
def test_recovers_synthetic_topics(three_topics, monkeypatch, fit, limit):
    monkeypatch.setattr(vector_spaces, "MAX_MODEL_CELLS", limit)
    labels = [
        row[1] for row in collect_sorted(fit(three_topics, k=3, max_iter=4).assignment)
    ]
    assert sorted(labels[:3]) == [1, 2, 3]
    assert labels == labels[:3] * 15


@pytest.mark.parametrize(
    "query", [queries.kmeans_learned_report, queries.bisecting_kmeans_report]
)
def test_learned_clusters_reduce_variance_with_broadcast_or_join(
    spark, medium_dir, monkeypatch, query
):
    broadcast_df = query(spark, medium_dir)
    monkeypatch.setattr(vector_spaces, "MAX_MODEL_CELLS", 1)
    joined_df = query(spark, medium_dir)
    assert_same_rows(joined_df, broadcast_df)

    corpus_df = read_table(spark, medium_dir, "review_texts")
    matrix = as_matrix(features.text_features(corpus_df, "tfidf"))
    _, labels, distances, totals = map(np.array, zip(*collect_sorted(joined_df)))
    assert np.bincount(labels)[1:].min() >= 10
    assert (
        len(set(zip(map(bytes, matrix), labels)))
        == len(set(map(bytes, matrix)))
        < len(matrix)
    )
    assert set(labels) == set(range(1, 9))
    means = np.array(
        [matrix[labels == cluster].mean(axis=0) for cluster in range(1, 9)]
    )
    distances_to_means = (
        (matrix**2).sum(1)[:, None] - 2 * matrix @ means.T + (means**2).sum(1)
    )
    within_cluster_sse = distances_to_means[np.arange(len(labels)), labels - 1].sum()

    assert totals == pytest.approx(distances.sum())
    assert 1 - 1e-9 <= distances.sum() / within_cluster_sse <= 1.05
    assert distances.sum() <= 0.99 * ((matrix - matrix.mean(axis=0)) ** 2).sum()
    if query is queries.kmeans_learned_report:
        assert np.mean(distances_to_means.argmin(axis=1) + 1 == labels) >= 0.9


@pytest.mark.parametrize("fit", [kmeans.kmeans, kmeans.bisecting_kmeans])
@pytest.mark.parametrize(
    ("texts", "clusters"),
    [([], 0), (["", " "], 1), (["a", "a", "a a", "a a a", ""], 4)],
)
def test_one_cluster_per_distinct_vector_when_fewer_than_k(table, fit, texts, clusters):
    model = fit(
        features.text_features(table(list(enumerate(texts)), CORPUS), "counts"), k=6
    )
    assert model.ids == list(range(1, clusters + 1))
    assert [row[2] for row in collect_sorted(model.assignment)] == [0] * len(texts)


def test_large_vocabulary_join_avoids_single_partition(spark, medium_dir, monkeypatch):
    corpus_df = read_table(spark, medium_dir, "review_texts")
    hot_term_dfs = []
    original_common_terms = skew.common_terms
    expected = features.count_vectors(corpus_df).toArrow()
    monkeypatch.setattr(
        skew,
        "common_terms",
        lambda *args: hot_term_dfs.append(original_common_terms(*args))
        or hot_term_dfs[0],
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        vectors_df = features.count_vectors(corpus_df)
        plan = get_executed_plan(vectors_df)
        assert_same_rows(vectors_df, expected)
    assert (
        0 < estimate_size_bytes(hot_term_dfs[0]) <= 20 << 10
        and "BroadcastHashJoin" in plan
    )
    assert "SinglePartition" not in plan and "TakeOrdered" not in plan
    # The texts are tokenised once and reused for both the vocabulary and the vectors.
    assert "review_texts" not in plan and "split(" not in plan


def test_silhouettes_match_brute_force(spark, awkward_dir, counts, start):
    weights_df = features.word_counts(read_table(spark, awkward_dir, "review_texts"))
    assignment_df = centroids.assign_clusters(weights_df, start)
    labelled_df = centroids.with_clusters(weights_df, assignment_df)
    centroids_df = centroids.compute_centroids(
        labelled_df, centroids.cluster_sizes(assignment_df)
    )
    actual = collect_sorted(
        cluster_profiles.silhouettes(weights_df, assignment_df, centroids_df)
    )
    matrix = as_matrix(counts)
    labels = np.array([row[1] for row in actual])
    for vector, (_, label, score) in zip(matrix, actual, strict=True):
        distances = ((matrix - vector) ** 2).sum(axis=1)
        a = distances[labels == label].sum() / (np.sum(labels == label) - 1)
        b = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        assert score == pytest.approx((b - a) / max(a, b))


@pytest.mark.parametrize(
    ("options", "title"),
    [
        (["lloyd", "--feature-kind", "counts"], "K-Means"),
        (["cluster", "--algorithm", "kmeans"], "K-Means"),
        (["cluster"], "Bisecting K-Means"),
    ],
)
def test_cli_writes_valid_json_report_padded_to_k(spark, tmp_path, options, title):
    (tmp_path / "in.txt").write_text('a "q"\na "q"\nb\\ c d\n')
    paths = [str(tmp_path / "in.txt"), str(tmp_path / "out")]
    cli.main([*options, *paths, "--k", "4", "--max-iter", "3"], spark)
    report = json.loads(read_report_text(tmp_path / "out"))
    assert (report["algorithm"], report["WSSE"]) == (title, 0)
    assert [cluster["id"] for cluster in report["clusters"]] == [1, 2, 3, 4]
    summaries = sorted(
        (cluster["size"], cluster["terms"]) for cluster in report["clusters"]
    )
    assert summaries == [(0, []), (0, []), (1, ["b\\", "c", "d"]), (2, ['"q"', "a"])]


@pytest.mark.parametrize(
    "options", [["lloyd", "--feature-kind"], ["cluster", "--algorithm"]]
)
def test_rejects_unknown_options_before_reading_input(spark, options):
    with pytest.raises(ValueError, match="unknown"):
        cli.main([*options, "other", "missing-input", "missing-output"], spark)


def test_init_centroids_by_parent_triggers_no_spark_jobs(spark):
    column_exprs = "id AS doc_id", "id DIV 4 AS parent", "array(id % 2) AS indices"
    vectors_df = spark.range(4 * 200).selectExpr(
        *column_exprs, "array(1D + id % 4) AS weights"
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    initial_centroids = init_centroids_by_parent(vectors_df, 2, seed=1)
    assert set(get_job_ids()) <= job_ids_before
    actual = collect_sorted(
        initial_centroids.selectExpr("cluster_id DIV 2", "term", "weight")
    )
    assert actual == [
        (parent, term, 2.0 + term) for parent in range(200) for term in (0, 1)
    ]
    assert initial_centroids.select("cluster_id").distinct().count() == 400
