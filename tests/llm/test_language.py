"""Tests for language identification: character n-grams, FTRL, calibration and held-out accuracy."""

import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from sluicebox.llm import ragged
from sluicebox.llm.ftrl import Ftrl, calibration_sums, fit_temperature, softmax
from sluicebox.llm.language import (
    fit_languages,
    count_ngrams,
    identify_languages,
    filter_by_language_score,
)
from sluicebox.llm.queries import document_languages
from sluicebox.llm.tables import SCHEMAS
from sluicebox.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted

DOC_SCHEMA = "doc_id bigint, text string, lang string"
# Three synthetic languages, two of which share an alphabet.
SYLLABLES = {"aa": "ka ti ro mu se", "bb": "ak it or um es", "cc": "жа ли до бу"}


def make_examples(count: int, first_seed: int = 0) -> list[tuple]:
    seeds = range(first_seed, first_seed + count)
    pairs = [(seed, lang) for seed in seeds for lang in SYLLABLES]
    return [
        (doc_id, make_random_text(12, seed, syllables=SYLLABLES[lang]), lang)
        for doc_id, (seed, lang) in enumerate(pairs)
    ]


def dense(model) -> np.ndarray:
    weights = np.zeros((len(model.idf), len(model.languages)))
    weights[ragged.owners(model.cells.offsets), model.cells.classes] = model.weights
    return weights


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(900, "kati", None), (901, None, "dd"), (902, "123", "dd")]
    return fit_languages(
        make_corpus(
            spark, [*make_examples(25), *make_examples(5), *ignored_rows], DOC_SCHEMA
        ),
        bits=14,
    )


def test_counts_ngrams_of_padded_lowercase_words():
    _, counts, offsets = count_ngrams(pa.array(["", "Été, 42 été!", "b"]), 30)
    for row, padded in enumerate([" ", " été été ", " b "]):
        ngrams = Counter(
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts[offsets[row] : offsets[row + 1]]) == sorted(
            ngrams.values()
        )


def test_long_text_ngram_counts_are_consistent_across_hash_sizes():
    (fine_buckets, counts, _), coarse_result = (
        count_ngrams(pa.array([make_random_text(200, 1)]), bits) for bits in (30, 8)
    )
    assert (
        np.bincount(fine_buckets >> 22, counts).tolist()
        == np.bincount(*coarse_result[:2]).tolist()
    )


def test_identifies_language_of_unseen_texts(spark, model):
    unseen = make_examples(10, first_seed=100)
    predictions = collect_sorted(
        identify_languages(make_corpus(spark, unseen, DOC_SCHEMA), model)
    )
    assert model.languages == list(SYLLABLES)
    assert [row[1] for row in predictions] == [row[2] for row in unseen]
    assert all(0.6 < row[2] <= 1 for row in predictions)


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mixed_text = make_random_text(
        300, 1, syllables=SYLLABLES["aa"][:5]
    ) + make_random_text(9000, 2, syllables=SYLLABLES["cc"])
    docs = make_corpus(
        spark,
        [(None, mixed_text), *enumerate(EDGE_CASE_TEXTS), (99, "жали"), (99, "жали")],
    )
    predictions = collect_sorted(identify_languages(docs, model))
    assert [row[0] for row in predictions if row[1:] == ("und", 0.0)] == [0, 1, 2, 4]
    assert (
        predictions[0][1] == predictions[-1][1] == "cc"
        and predictions[-1] == predictions[-2]
    )
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert collect_sorted(filtered.select("doc_id")) == [
        row[:1] for row in predictions if row[2] >= 0.5
    ]


def test_model_is_partition_invariant_and_l1_increases_sparsity(spark, model):
    docs = make_corpus(
        spark, [*make_examples(5), *make_examples(25)], DOC_SCHEMA
    ).repartition(7)
    assert np.allclose(
        dense(fit_languages(docs, bits=14)), dense(model), rtol=0, atol=1e-4
    )
    sparse_model = fit_languages(docs, bits=14, learner=Ftrl(l1=0.1))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    assert fit_temperature(calibration_sums(3 * logits, labels)) == pytest.approx(
        3, rel=0.1
    )


def test_handles_empty_and_single_language_corpora(spark):
    docs = make_corpus(spark, [(1, "kati", "aa")], DOC_SCHEMA)
    empty_docs = make_corpus(spark, [], DOC_SCHEMA)
    assert collect_sorted(identify_languages(docs, fit_languages(empty_docs))) == [
        (1, "und", 0.0)
    ]
    single_language_model = fit_languages(docs, bits=10)
    assert collect_sorted(identify_languages(docs, single_language_model)) == [
        (1, "aa", 1.0)
    ]
    assert collect_sorted(identify_languages(empty_docs, single_language_model)) == []


def reference_features(texts: list[str]) -> list[dict[str, float]]:
    padded = [f" {text} " for text in texts]
    term_freqs = [
        Counter(text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1))
        for text in padded
    ]
    doc_freqs = Counter(ngram for counts in term_freqs for ngram in counts)
    idf = {
        ngram: 1 + math.log((1 + len(texts)) / (1 + n))
        for ngram, n in doc_freqs.items()
    }
    tfidf = [
        {ngram: (1 + math.log(n)) * idf[ngram] for ngram, n in counts.items()}
        for counts in term_freqs
    ]
    return [
        {ngram: x / math.hypot(*vector.values()) for ngram, x in vector.items()}
        for vector in tfidf
    ]


def reference_ftrl(examples: list[tuple[dict, str]], learner: Ftrl):
    """Train FTRL one example at a time and return a function that predicts class probabilities."""
    weight_keys = {(ngram, lang) for features, lang in examples for ngram in features}
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(key: tuple) -> float:
        thresholded = math.copysign(max(abs(z[key]) - learner.l1, 0), z[key])
        return -thresholded / (
            (learner.smoothing + math.sqrt(n[key])) / learner.rate + learner.l2
        )

    def predict_proba(features: dict) -> dict[str, float]:
        logits = [
            sum(x * compute_weight((ngram, lang)) for ngram, x in features.items())
            for lang in SYLLABLES
        ]
        return dict(zip(SYLLABLES, np.exp(logits) / np.exp(logits).sum()))

    for features, label in examples:
        for lang, prob in predict_proba(features).items():
            for key in weight_keys.intersection((ngram, lang) for ngram in features):
                gradient = features[key[0]] * (prob - (lang == label))
                sigma = (
                    math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
                ) / learner.rate
                z[key] += gradient - sigma * compute_weight(key)
                n[key] += gradient**2
    return predict_proba


def test_scores_match_reference_tfidf_and_ftrl(spark):
    examples = make_examples(3)
    learner = Ftrl(l1=0.02, l2=0.05, epochs=2, shards=1)
    docs = make_corpus(spark, examples, DOC_SCHEMA)
    vectors = reference_features([text for _, text, _ in examples])
    label_expr = "int(array_position(array('aa', 'bb', 'cc'), lang) - 1)"
    sort_exprs = (
        f"xxhash64(xxhash64(text), {label_expr}, {epoch})"
        for epoch in range(learner.epochs)
    )
    training_order = [
        n
        for sort_expr in sort_exprs
        for _, n in collect_sorted(docs.selectExpr(sort_expr, "doc_id"))
    ]
    predict_proba = reference_ftrl(
        [(vectors[n], examples[n][2]) for n in training_order], learner
    )
    predictions = collect_sorted(
        identify_languages(docs, fit_languages(docs, bits=20, learner=learner))
    )
    for (_, lang, score), expected in zip(
        predictions, map(predict_proba, vectors), strict=True
    ):
        assert lang == max(expected, key=expected.get)
        assert score == pytest.approx(expected[lang], abs=1e-5)


def test_query_and_pipeline_stage_handle_200_languages(spark, table, tmp_path):
    rng = random.Random(0)
    syllables = [c + v for c in "bdfgklmnprstvz" for v in "aeiouäöü"]
    language_syllables = [" ".join(rng.sample(syllables, 5)) for _ in range(200)]
    texts = [
        make_random_text(20, n, syllables=language_syllables[n % 200])
        for n in range(3_000)
    ]
    records = [(n, text, f"l{n % 200}", None, None) for n, text in enumerate(texts)]
    docs = table(records, SCHEMAS["documents"])
    docs.write.parquet(table_path(tmp_path, "documents"))
    predictions = document_languages(spark, str(tmp_path)).filter("held_out").collect()
    assert (
        np.mean([row.lang_pred == f"l{row.doc_id % 200}" for row in predictions])
        >= 0.99
    )
    assert corpus_pipeline.identify_language(spark, docs, "").count() >= 0.99 * len(
        records
    )


def test_query_accuracy_on_held_out_documents(spark, medium_dir):
    true_labels = dict(read_parquet_rows(medium_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
