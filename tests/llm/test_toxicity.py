"""Tests for maximal segments, their null distribution and held-out toxicity scoring. Insults are synthetic."""

import math
from collections import Counter
from dataclasses import replace
from itertools import accumulate, combinations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sluicebox.llm import word_odds
from sluicebox.llm.queries import toxicity_scores
from sluicebox.llm.segments import ChanceSegments, maximal_segments, p_values
from sluicebox.llm.toxicity import fit_toxicity, score_toxicity
from sluicebox.llm.word_odds import WordOdds
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted

LABEL_SCHEMA = "doc_id bigint, label int"


def reference_best_segments(prefix_sums: list[int], low: int, high: int) -> list[tuple]:
    """Find the shortest highest-scoring segment, then recurse on both sides of it."""
    spans = combinations(range(low, high + 1), 2)
    score, _, a, b = max(
        [(prefix_sums[b] - prefix_sums[a], a - b, a, b) for a, b in spans],
        default=[0] * 4,
    )
    if score <= 0:
        return []
    return [
        *reference_best_segments(prefix_sums, low, a),
        (a, b, score),
        *reference_best_segments(prefix_sums, b, high),
    ]


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert maximal_segments(positive_steps) == reference_best_segments(
        prefix_sums, 0, len(scores)
    )


def test_segment_p_values_are_uniform_under_null_hypothesis():
    rng = np.random.default_rng(0)
    doc_scores = [rng.exponential(0.5, count) for count in rng.poisson(20, 4000)]
    null_model = ChanceSegments.fit(
        sum(map(len, doc_scores)), sum(map(sum, doc_scores)), 300 * len(doc_scores)
    )
    actual = p_values(
        null_model.surprise(np.array([max(scores) for scores in doc_scores]), 300)
    )
    assert [(actual <= p).mean() for p in (0.05, 0.5)] == pytest.approx(
        [0.05, 0.5], abs=0.02
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_random_text(60, seed) + (" grumbo snarf" if seed % 5 == 0 else "")
        for seed in range(300)
    ]
    duplicate_text = f"{make_random_text(60, seed=999)} teapot grumbo"
    docs = make_corpus(
        spark,
        [*enumerate([*texts, *[duplicate_text] * 150]), (0, texts[0]), (None, "snarf")],
    )
    labels = [(n, int(n % 5 == 0 or n >= 300)) for n in range(450)]
    return fit_toxicity(
        docs, make_corpus(spark, [*labels, (0, 1), (None, 1), (1, None)], LABEL_SCHEMA)
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"{make_random_text(9000, seed=1)} “Grumbo” ba SNARF… {make_random_text(9000, seed=2)} snarf grumbo grumbo"
    (row,) = score_toxicity(make_corpus(spark, [(1, text)]), model).collect()
    # The last word is excluded because it repeats the previous word.
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (9000, 9003),
        (18003, 18005),
    ]
    assert row.score > 0.5 and all(passage.p_value <= 0.05 for passage in row.passages)


def test_edge_cases_and_words_from_duplicated_text_are_not_flagged(spark, model):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "teapot teapot"]),
        *[(None, "snarf grumbo")] * 2,
    ]
    scored = collect_sorted(score_toxicity(make_corpus(spark, docs), model))
    assert len(scored) == len(docs)
    assert all(
        (0.5 < score < 1) == (doc_id is None) == bool(passages)
        for doc_id, score, _, passages in scored
    )


def test_detects_unseen_inflections_of_insults(spark):
    insults = [f" gräbl{n} snärf{n}" if n % 5 == 0 else "" for n in range(300)]
    docs = make_corpus(
        spark,
        [(n, make_random_text(60, n) + insult) for n, insult in enumerate(insults)],
    )
    labels = make_corpus(
        spark,
        [(n, int(bool(insult))) for n, insult in enumerate(insults)],
        LABEL_SCHEMA,
    )
    unseen_docs = [
        (0, f"{make_random_text(60, 998)} gräben snärt"),
        (1, f"{make_random_text(60, 999)} Gräblest snärfing"),
    ]
    scored = score_toxicity(make_corpus(spark, unseen_docs), fit_toxicity(docs, labels))
    assert collect_sorted(scored.selectExpr("doc_id", "score > 0.5")) == [
        (0, False),
        (1, True),
    ]


def reference_log_odds(examples: list[tuple[str, int]]) -> Counter:
    """Compute log-odds for each word and stem, giving every text a weight of one. Stem keys are 1-tuples."""
    token_counts = [Counter(), Counter()]
    class_totals = [1, 1]
    odds = Counter()
    for text, label in examples:
        words = set(text.split())
        token_counts[label].update([*words, *((word[:5],) for word in words)])
        class_totals[label] += len(words)
    prior = class_totals[1] / sum(class_totals)
    for token in token_counts[0] | token_counts[1]:
        toxic = token_counts[1][token] + 4 * prior
        clean = token_counts[0][token] + 4 * (1 - prior)
        raw = math.log(toxic / prior) - math.log(clean / (1 - prior))
        odds[token] = math.copysign(
            max(abs(raw) - 1.5 * math.sqrt(1 / toxic + 1 / clean), 0), raw
        )
    return odds


def reference_scores(text: str, odds: Counter, calibration) -> list[float]:
    """Return a flat list of the score, the evidence, and each passage's start, end and score."""
    words = text.split()
    null_model = calibration.chance
    evidence = 0
    passages = []
    scores = [max(odds[word], odds[word[:5],], key=abs) - 0.75 for word in words]
    masked_scores = [
        score * (word != prev_word)
        for score, word, prev_word in zip(scores, words, ["", *words])
    ]
    for start, end, score in reference_best_segments(
        [0, *accumulate(masked_scores)], 0, len(words)
    ):
        e_value = null_model.density * len(words) * math.exp(-null_model.decay * score)
        if 1 - math.exp(-e_value) <= 0.05:
            evidence = evidence - math.log(e_value)
            passages = [*passages, start, end, score]
    logit = calibration.line[0] + calibration.line[1] * math.log(1 + evidence)
    return [1 / (1 + math.exp(-logit)), evidence, *passages]


@pytest.mark.parametrize("broadcast_tokens", [0, 500_000])
def test_texts_with_shared_footer_match_unweighted_reference(
    spark, monkeypatch, broadcast_tokens
):
    monkeypatch.setattr(word_odds, "MAX_BROADCAST_TOKENS", broadcast_tokens)
    insults = [
        f"grumbo{n % 3} ba x{n % 140}y" if n % 5 == 0 else "" for n in range(1_000)
    ]
    texts = [
        f"{make_random_text(20, n)} {insult} {make_random_text(20, seed=-5_000)}"
        for n, insult in enumerate(insults)
    ]
    labels = [int(bool(insult)) for insult in insults]
    docs = make_corpus(spark, list(enumerate(texts)))
    fitted_model = fit_toxicity(
        docs, make_corpus(spark, list(enumerate(labels)), LABEL_SCHEMA)
    )
    odds = reference_log_odds(list(zip(texts, labels)))
    assert fitted_model.odds.table.filter("odds[4] != 0").count() == np.count_nonzero(
        [*odds.values()]
    )
    for n, score, evidence, passages in collect_sorted(
        score_toxicity(docs, fitted_model)
    ):
        actual = [
            score,
            evidence,
            *(value for passage in passages for value in passage[:3]),
        ]
        assert actual == pytest.approx(
            reference_scores(texts[n], odds, fitted_model.calibration)
        )
        assert (score >= 0.5) == labels[n]


def test_join_and_broadcast_scoring_match_on_edge_cases(
    spark, model, as_if_large, monkeypatch
):
    docs = make_corpus(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "snarf grumbo")] * 30]
    )
    monkeypatch.setattr(word_odds, "MAX_BROADCAST_TOKENS", 0)
    join_model = replace(model, odds=WordOdds(model.odds.table))
    assert collect_sorted(score_toxicity(docs, join_model)) == collect_sorted(
        score_toxicity(docs, model)
    )


def test_handles_empty_training_and_scoring_data(spark):
    model = fit_toxicity(make_corpus(spark, []), make_corpus(spark, [], LABEL_SCHEMA))
    assert (
        0
        < score_toxicity(make_corpus(spark, [(1, "grumbo")]), model).first().score
        < 0.5
    )
    assert collect_sorted(score_toxicity(make_corpus(spark, []), model)) == []


def test_toxicity_query_is_accurate_on_held_out_labels(spark, medium_dir):
    labels = dict(read_parquet_rows(medium_dir, "labels", "doc_id", "toxic"))
    scored = toxicity_scores(spark, medium_dir).collect()
    assert sorted((row.doc_id,) for row in scored) == read_parquet_rows(
        medium_dir, "documents", "doc_id"
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored)
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
