"""Document quality scoring using boosted trees trained on text statistics."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluicebox.llm import ragged
from sluicebox.llm.boosting import Forest, fit_forest
from sluicebox.llm.kernels import apply_text_kernel
from sluicebox.llm.training import join_labelled_texts, sample_labels
from sluicebox.llm.words import NOT_ALPHANUMERIC, count_words, shingles, split_words

# Byte classes whose frequencies are features. All other bytes, mostly symbols, form one more class.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()-",
    "beyond_ascii": bytes(range(128, 256)),
}
BYTE_TO_CLASS = bytes(
    next(
        (i for i, members in enumerate(BYTE_CLASSES.values()) if byte in members),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_ratio(
        np.diff(offsets - ragged.distinct(hashes, offsets)[1]), np.diff(offsets)
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute dictionary-free length, character and repetition features; all 0 for empty text."""
    data, offsets = ragged.to_bytes(texts)
    names = [*BYTE_CLASSES, "symbols"]
    classes = np.frombuffer(data.tobytes().translate(BYTE_TO_CLASS), np.uint8)
    counts = np.array(
        [np.bincount(classes[a:b], minlength=len(names)) for a, b in pairwise(offsets)]
    )

    words = split_words(texts)
    lines = split_words(texts, b"\n\r")
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)

    def word_mean(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(ragged.segment_sums(values, words.offsets), n_words)

    return {
        **dict(zip(names, _safe_ratio(counts.T, np.diff(offsets)))),
        "words": n_words,
        "words_per_line": _safe_ratio(n_words, n_lines),
        "word_length": word_mean(words.lengths),
        "word_length_variance": word_mean(words.lengths**2)
        - word_mean(words.lengths) ** 2,
        "single_characters": word_mean(words.lengths == 1),
        "short_words": word_mean((words.lengths == 2) | (words.lengths == 3)),
        "long_words": word_mean(words.lengths > 20),
        "alphanumeric_runs": _safe_ratio(count_words(texts, NOT_ALPHANUMERIC), n_words),
        "echoed_words": word_mean(words.echoes()),
        "repeated_words": _duplicate_fraction(words.hashes, words.offsets),
        "repeated_pairs": _duplicate_fraction(*shingles(words, 2)),
        "repeated_phrases": _duplicate_fraction(*shingles(words, 5)),
        "repeated_lines": _duplicate_fraction(lines.hashes, lines.offsets),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _build_feature_column(texts: pa.Array) -> list[pa.Array]:
    return [ragged.matrix_to_lists(_build_feature_matrix(texts))]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.15,
    seed: int = 0,
) -> Forest:
    """Train a model to predict the 0/1 ``label`` of each ``doc_id`` from its ``text`` statistics.

    At most ``max_examples`` labels are sampled, and only their features are collected to the
    driver. For duplicate ids, the lexicographically smallest feature vector is used. Null labels
    and ids are ignored. With no labelled text (e.g. empty tables), the model always scores 0.5.
    Ties between splits go to the first feature in the tree's seeded order, then to the lowest bin.
    """
    texts = join_labelled_texts(docs, sample_labels(labels, max_examples, seed))
    features = texts.withColumn(
        "row", apply_text_kernel(_build_feature_column, "row array<double>")["row"]
    )
    examples = (
        features.groupBy("doc_id", "label")
        .agg({"row": "min"})
        .toArrow()
        .sort_by("doc_id")
    )
    values, _ = ragged.from_lists(examples["min(row)"].combine_chunks())
    matrix = values.reshape(max(len(examples), 1), -1)
    return fit_forest(
        matrix, examples["label"].to_numpy(), trees, depth, learning_rate, seed
    )


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability of label 1 for its full text.

    Null text is scored as an empty string. Rows with null or duplicate ids are scored normally.
    Only ``doc_id`` and ``text`` are read, and empty input returns no rows.
    """
    score = apply_text_kernel(
        lambda texts: [model.predict(_build_feature_matrix(texts))], "score double"
    )
    return docs.select("doc_id", score["score"].alias("score"))
