"""Detect toxic passages as maximal-scoring segments of word log-odds.

Words are scored as in ``word_odds``, and a linear scan finds every maximal segment, so a short
insult is not diluted by a long text. Statistically significant segments are reported as passages,
and the sum of their surprisals is the document's evidence of toxicity. The null distribution and
the mapping from evidence to probability are fitted on out-of-fold scores. Labelled texts are read
once; all fitting uses their materialized tokens.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from sluicebox.llm import ragged
from sluicebox.llm.boosting import sigmoid
from sluicebox.llm.kernels import apply_column_kernel, apply_text_kernel
from sluicebox.llm.minhash import MinHash, signature_matrix
from sluicebox.llm.segments import ChanceSegments, maximal_segments, p_values
from sluicebox.llm.training import join_labelled_texts, sample_labels
from sluicebox.llm.word_odds import FOLDS, WordOdds, to_token_lists, tokenise
from sluicebox.llm.words import Words, mix_hash, shingles
from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import materialize, materialize_with_cleanup, release

# Subtracted from each word's score so benign text ends a segment and weak words cannot start one.
WORD_PENALTY = 0.75
SIGNIFICANCE_LEVEL = 0.05
# Weights are rounded to multiples of this so their sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-24
NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=5, threshold=0.8)

PROFILE_SCHEMA = "kinship bigint, signature array<bigint>, tokens array<bigint>"
PREDICTION_SCHEMA = """score double, evidence double,
    passages array<struct<start bigint, end bigint, score double, p_value double>>"""


def _find_segments(words: Words, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal segments as (start, end, score) rows, with per-text offsets."""
    scores = odds - WORD_PENALTY
    # Consecutive repeats of a word add no evidence.
    scores[words.echoes()] = 0
    segments_by_text: list[list] = [[] for _ in words.offsets[1:]]
    for text_idx in np.flatnonzero(ragged.segment_sums(scores > 0, words.offsets)):
        text_scores = scores[words.offsets[text_idx] : words.offsets[text_idx + 1]]
        positive_idx = np.flatnonzero(text_scores > 0)
        prefix_sums = np.concatenate([[0], np.cumsum(text_scores)])
        gains = zip(
            positive_idx.tolist(),
            prefix_sums[positive_idx].tolist(),
            prefix_sums[positive_idx + 1].tolist(),
        )
        segments_by_text[text_idx] = maximal_segments(gains)
    rows = np.array([row for segments in segments_by_text for row in segments]).reshape(
        -1, 3
    )
    return rows, ragged.lengths_to_offsets(
        [len(segments) for segments in segments_by_text]
    )


def _score_segments(words: Words, odds: np.ndarray) -> list:
    segments, offsets = _find_segments(words, odds)
    return [ragged.to_lists(segments[:, 2], offsets), np.diff(words.offsets)]


def _compute_surprisals(
    null_model: ChanceSegments,
    scores: np.ndarray,
    offsets: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Return each segment's surprisal, or 0 if not significant. ``words`` holds per-text counts."""
    surprisals = null_model.surprise(scores, words[ragged.owners(offsets)])
    return np.where(p_values(surprisals) <= SIGNIFICANCE_LEVEL, surprisals, 0)


@dataclass(frozen=True)
class Calibration:
    """Null distribution of segment scores and linear map from log evidence to toxicity log-odds."""

    chance: ChanceSegments
    line: tuple[float, float]

    def judge(self, words: Words, odds: np.ndarray) -> Sequence:
        """Return each text's toxicity probability, evidence and significant passages."""
        segments, offsets = _find_segments(words, odds)
        surprisals = _compute_surprisals(
            self.chance, segments[:, 2], offsets, np.diff(words.offsets)
        )
        evidence = ragged.segment_sums(surprisals, offsets)
        significant = surprisals > 0
        start, end, score = segments[significant].T
        columns = [
            start.astype(int),
            end.astype(int),
            score,
            p_values(surprisals[significant]),
        ]
        passages = pa.StructArray.from_arrays(
            columns, ["start", "end", "score", "p_value"]
        )
        passage_lists = ragged.to_lists(
            passages,
            ragged.lengths_to_offsets(ragged.segment_sums(significant, offsets)),
        )
        return [
            sigmoid(self.line[0] + self.line[1] * np.log1p(evidence)),
            evidence,
            passage_lists,
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Word log-odds and calibration fitted by ``fit_toxicity``."""

    odds: WordOdds
    calibration: Calibration


def _profile_texts(texts: pa.Array) -> list:
    """Compute the ``PROFILE_SCHEMA`` columns.

    ``kinship`` is a non-negative blocking key that a text shares with most of its near-duplicates.
    """
    words = tokenise(texts)
    hashes, offsets = shingles(words, 5)
    min_hashes = np.zeros(len(texts), np.uint64)
    has_shingles = np.diff(offsets) > 0
    min_hashes[has_shingles] = np.minimum.reduceat(hashes, offsets[:-1][has_shingles])
    _, _, signatures, _ = NEAR_DUPLICATE_MINHASH.sketch(texts)
    return [
        (mix_hash(min_hashes) >> 1).view(np.int64),
        signatures,
        to_token_lists(words),
    ]


def _are_near_duplicates(left: pa.Array, right: pa.Array) -> list[np.ndarray]:
    return [
        NEAR_DUPLICATE_MINHASH.may_link(signature_matrix(left), signature_matrix(right))
    ]


def _count_duplicates(sample: DataFrame) -> DataFrame:
    """Count the exact and near-duplicate ``rows`` per label for each duplicated ``text_hash``.

    A shared ``kinship`` key only identifies candidates. Distinct texts are grouped only if their
    MinHash signatures also match.
    """
    row_count = count("*").alias("rows")
    blocking_keys = ["label", "kinship"]
    first_doc = F.min(struct("doc_id", "text_hash", "signature")).alias("first")
    buckets = materialize(
        sample.groupBy(*blocking_keys).agg(first_doc, row_count).filter("rows > 1")
    )
    is_duplicate = apply_column_kernel(
        _are_near_duplicates, "near boolean", "signature", "first.signature"
    )["near"]
    canonical_hash = when(is_duplicate, col("first.text_hash")).otherwise(
        col("text_hash")
    )
    resolved = lookup_join(sample, buckets, blocking_keys, sizes=buckets).withColumn(
        "original", canonical_hash
    )
    text_counts = materialize(
        resolved.groupBy("label", "original", "text_hash").agg(row_count)
    )
    cluster_sizes = text_counts.groupBy("label", "original").agg(
        F.sum("rows").alias("rows")
    )
    return lookup_join(
        text_counts.drop("rows"),
        cluster_sizes,
        ["label", "original"],
        sizes=cluster_sizes,
    )


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit logistic regression on log evidence, adding one negative example and a small L2 penalty."""
    x = np.append(np.log1p(evidence), 0)
    y = np.append(labels, 0)
    weights = np.append(weights, 1)
    features = np.column_stack([np.ones_like(x), x])
    coef = np.zeros(2)
    ridge = 0.1
    for _ in range(50):
        predicted = sigmoid(features @ coef)
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (weights * (predicted - y)) + ridge * coef
        )
        coef -= step / max(1.0, np.abs(step).max() / 2)
    return float(coef[0]), float(coef[1])


def _calibrate(examples: DataFrame, odds: WordOdds) -> Calibration:
    schema = "scores array<double>, words bigint"
    passthrough_cols = ["label", "weight"]
    scored = materialize_with_cleanup(
        lambda: odds.scan_tokens(examples, _score_segments, schema).select(
            *passthrough_cols, "found.*"
        )
    )
    negative_totals = scored.filter("label = 0").selectExpr(
        "sum(weight * size(scores))",
        "sum(weight * aggregate(scores, 0D, (total, score) -> total + score))",
        "sum(weight * words)",
    )
    null_model = ChanceSegments.fit(*(total or 0 for total in negative_totals.first()))

    def compute_evidence(scores: pa.Array, words: pa.Array) -> list[np.ndarray]:
        values, offsets = ragged.from_lists(scores)
        return [
            ragged.segment_sums(
                _compute_surprisals(null_model, values, offsets, words.to_numpy()),
                offsets,
            )
        ]

    evidence_col = apply_column_kernel(
        compute_evidence, "evidence double", "scores", "words"
    )["evidence"]
    with_evidence = scored.withColumn("evidence", evidence_col)
    weight_totals = with_evidence.groupBy("evidence", "label").sum("weight").toArrow()
    release(scored)
    ordered = weight_totals.sort_by([("evidence", "ascending"), ("label", "ascending")])
    return Calibration(
        null_model,
        _fit_logistic_regression(*(column.to_numpy() for column in ordered.columns)),
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 200_000, seed: int = 0
) -> ToxicityModel:
    """Fit a model that predicts the 0/1 ``label`` of each ``doc_id`` from the words in its ``text``.

    At most ``max_examples`` labels are sampled, and the model keeps every informative word and
    stem. Exact and near-duplicates share the weight of one text, so ordinary words in a heavily
    duplicated text do not appear toxic. Null labels and ids are ignored, and an id with conflicting
    labels counts as toxic. With no toxic examples (e.g. empty input), no text is classified as toxic.
    """
    labelled_docs = join_labelled_texts(docs, sample_labels(labels, max_examples, seed))
    profile_cols = {
        "text_hash": xxhash64("text"),
        "found": apply_text_kernel(_profile_texts, PROFILE_SCHEMA),
    }
    sample = materialize(
        labelled_docs.withColumns(profile_cols).select(
            "doc_id", "label", "text_hash", "found.*"
        )
    )
    duplicate_counts = materialize_with_cleanup(
        lambda: _count_duplicates(sample.drop("tokens"))
    )
    examples = lookup_join(
        sample, duplicate_counts, ["label", "text_hash"], "left", sizes=duplicate_counts
    ).select(
        "label",
        "tokens",
        (col("kinship") % FOLDS).alias("fold"),
        (F.round(1 / WEIGHT_UNIT / coalesce("rows", lit(1))) * WEIGHT_UNIT).alias(
            "weight"
        ),
    )
    odds = WordOdds.fit(examples)
    model = ToxicityModel(odds, _calibrate(examples, odds))
    release(sample, duplicate_counts)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, toxicity probability ``score``, ``evidence`` and ``passages`` for each row.

    Each passage has its word positions (zero-based, end-exclusive), summed log-odds and p-value.
    When overlapping segments tie, the shortest is returned. Words are lowercased runs of letters and
    digits, and ``text`` is never truncated. Null or empty texts get no passages and the zero-evidence
    score. Rows with null or duplicate ids are scored normally, other columns are not read, and empty
    input returns no rows.
    """
    predictions = model.odds.scan_texts(
        docs.select("doc_id", "text"), model.calibration.judge, PREDICTION_SCHEMA
    )
    return predictions.select("doc_id", "found.*")
