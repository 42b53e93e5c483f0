"""Tests for gradient-boosted trees, document statistics and held-out quality scores."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from sluicebox.llm.boosting import fit_forest, sigmoid
from sluicebox.llm.quality import fit_quality, score_quality, text_statistics
from sluicebox.llm.queries import quality_scores
from sluicebox.llm.training import sample_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id bigint, label int"


def test_forest_learns_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.4)).astype(int)
    forest = fit_forest(
        features[:2000], labels[:2000], trees=80, depth=3, rate=0.3, seed=0
    )
    assert ((forest.predict(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.97

    def traverse(sample: np.ndarray, tree: int, node: int = 0) -> float:
        if node >= 7:
            return forest.leaves[tree, node - 7]
        go_right = sample[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse(sample, tree, 2 * node + (2 if go_right else 1))

    logits = [
        forest.bias + sum(traverse(sample, tree) for tree in range(80))
        for sample in features[:20]
    ]
    assert forest.predict(features[:20]) == pytest.approx(sigmoid(np.array(logits)))


def reference_boosting(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int
) -> np.ndarray:
    """Fit boosted trees with exhaustive split search and return training row probabilities."""
    logits = np.full(len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    rng = np.random.default_rng(0)

    def compute_leaf_value(mask: np.ndarray) -> float:
        return (labels - probs)[mask].sum() / ((probs * (1 - probs))[mask].sum() + 1)

    def compute_gain(*masks: np.ndarray) -> float:
        return sum(
            compute_leaf_value(mask) * (labels - probs)[mask].sum() for mask in masks
        )

    def grow_tree(mask: np.ndarray, remaining_depth: int) -> None:
        splits = (
            features[:, feature] <= value
            for feature in sampled_features
            for value in features[:, feature]
        )
        child_masks = max(
            ([mask & split, mask & ~split] for split in splits),
            key=lambda pair: compute_gain(*pair),
        )
        if (
            not remaining_depth
            or compute_gain(*child_masks) - compute_gain(mask) < 1e-3
        ):
            logits[mask] += 0.15 * compute_leaf_value(mask)
            return
        for child_mask in child_masks:
            grow_tree(child_mask, remaining_depth - 1)

    for _ in range(trees):
        probs, sampled_features = (
            sigmoid(logits),
            rng.permutation(len(features.T))[: len(features.T) // 2],
        )
        grow_tree(np.ones(len(labels), bool), depth)
    return sigmoid(logits)


def test_scores_match_reference_boosting(spark):
    noisy_texts = (
        make_random_text(5 + n, n).replace("a ", "A!\n", n % 7) for n in range(60)
    )
    texts = [text.replace("i", "1", n % 3) for n, text in enumerate(noisy_texts)]
    labels = [int((n % 7 > 2) != (n % 3 == 0) or n > 50) for n in range(60)]
    docs = make_corpus(spark, list(enumerate(texts)))
    model = fit_quality(
        docs,
        make_corpus(spark, list(enumerate(labels)), LABEL_SCHEMA),
        trees=4,
        depth=2,
    )
    features = np.column_stack(list(text_statistics(pa.array(texts)).values()))
    expected = reference_boosting(features, np.array(labels), trees=4, depth=2)
    assert [
        score for _, score in collect_sorted(score_quality(docs, model))
    ] == pytest.approx(expected)


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(pa.array(["", "Go go 42!\nGo go 42!\n", "42!"]))
    assert all(values[0] == 0 for values in stats.values())
    expected = {"upper_case": 0.1, "digits": 0.2, "words": 6, "words_per_line": 3}
    expected |= {"echoed_words": 1 / 3, "repeated_words": 2 / 3, "repeated_lines": 0.5}
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert stats["echoed_words"][2] == 0


def test_query_accuracy_on_held_out_labels(spark, medium_dir):
    true_labels = dict(read_parquet_rows(medium_dir, "labels", "doc_id", "quality"))
    scored = quality_scores(spark, medium_dir).collect()
    assert sorted((row.doc_id,) for row in scored) == read_parquet_rows(
        medium_dir, "documents", "doc_id"
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.97
    )


def test_handles_edge_case_rows(spark):
    texts = [
        make_random_text(60, seed).replace(" ", " " if seed % 2 else "$$ ")
        for seed in range(60)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (None, texts[1]),
        (1, texts[1]),
    ]
    docs = make_corpus(spark, [*enumerate(texts), *edge_case_rows])
    labels = [
        *((n, n % 2) for n in range(40)),
        (1, 1),
        (None, 0),
        (100, None),
        (101, 7),
        (999, 0),
    ]
    scored = collect_sorted(
        score_quality(docs, fit_quality(docs, make_corpus(spark, labels, LABEL_SCHEMA)))
    )
    scores = dict(scored)
    assert len(scored) == len(texts) + len(edge_case_rows) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert [round(scores[n]) for n in range(40, 60)] == [0, 1] * 10
    assert scores[100] == scores[101] and scores[None] == scores[1]


def test_handles_empty_training_set(spark):
    model = fit_quality(make_corpus(spark, []), make_corpus(spark, [], LABEL_SCHEMA))
    assert collect_sorted(score_quality(make_corpus(spark, [(1, "a")]), model)) == [
        (1, 0.5)
    ]
    assert collect_sorted(score_quality(make_corpus(spark, []), model)) == []


def test_label_sample_size_is_bounded(spark):
    labels = make_corpus(spark, [(n // 2, n % 2) for n in range(200)], LABEL_SCHEMA)
    sample = dict(collect_sorted(sample_labels(labels, 30, seed=0)))
    assert len(sample) == 30 and set(sample.values()) == {1}
