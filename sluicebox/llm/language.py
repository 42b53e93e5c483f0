"""Language identification using sparse logistic regression on character n-gram TF-IDF features."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from sluicebox.functions.hashing import uniform_draw
from sluicebox.llm import ragged
from sluicebox.llm.ftrl import Cells, Ftrl, calibration_sums, fit_temperature, softmax
from sluicebox.llm.kernels import (
    broadcast_model,
    clean_text,
    apply_text_kernel,
    text_slices,
)
from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import literal_table, materialize, release

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# One in this many examples is held out for temperature calibration.
CALIBRATION_SHARE = 5
# An odd number close to 2^32 divided by the golden ratio.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE = ord(" ")


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased, space-padded words, and per-text offsets."""
    data, _ = ragged.to_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    char_map = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    char_map[code_points] = SPACE
    for code_point in np.flatnonzero(char_map).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    offsets = ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    padded = np.insert(char_map[code_points], np.repeat(offsets, 2)[1:-1], SPACE)
    offsets += 2 * np.arange(len(offsets))
    keep_mask = padded != SPACE
    keep_mask[1:] |= padded[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    return padded[keep_mask], ragged.lengths_to_offsets(
        ragged.segment_sums(keep_mask, offsets)
    )


def count_ngrams(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams, hashed to ``bits`` bits, with counts and offsets."""
    code_points, text_offsets = _letters(texts)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    hashes_by_length = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[shift:]
        ) * HASH_MULTIPLIER
        hashes_by_length.append(hashes >> (32 - bits))

    def count_span(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        span_ngrams = [
            ngrams[start : max(end - shift, 0)]
            for shift, ngrams in enumerate(hashes_by_length)
        ]
        if end - start < 1 << bits:
            return np.unique(np.concatenate(span_ngrams), return_counts=True)
        # For very long texts, bincount is faster and uses less memory than sorting.
        histogram = sum(
            np.bincount(ngrams, minlength=1 << bits) for ngrams in span_ngrams
        )
        return np.flatnonzero(histogram).astype(np.uint32), histogram[histogram > 0]

    features, counts = zip(
        *(count_span(*span) for span in pairwise(text_offsets.tolist()))
    )
    offsets = ragged.lengths_to_offsets(
        [len(text_features) for text_features in features]
    )
    return np.concatenate(features).view(np.int32), np.concatenate(counts), offsets


def tfidf_rows(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, values and offsets of L2-normalised TF-IDF rows with sublinear TF."""
    features, counts, offsets = count_ngrams(texts, len(idf).bit_length() - 1)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(ragged.segment_sums(values**2, offsets))
    return features, values / np.repeat(norms, np.diff(offsets)), offsets


@dataclass(frozen=True)
class LanguageModel:
    """Sparse n-gram weights per language. The space unigram, in every row, is the intercept."""

    languages: list[str]
    idf: np.ndarray
    cells: Cells
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits, with one row per text and one column per language."""
        features, values, offsets = tfidf_rows(texts, self.idf)
        logits = np.zeros((len(texts), len(self.languages)))
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            cell_ids, cell_values = self.cells.of_row(
                features[start:end], values[start:end]
            )
            logits[row] = self.cells.by_class(
                cell_ids, cell_values * self.weights.take(cell_ids)
            )
        return logits

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's most likely language and its probability. Ties go to the first."""
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        probs = softmax(self.logits(texts) / self.temperature)
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        predicted = np.array(self.languages)[probs.argmax(axis=1)]
        return [
            np.where(has_letter, predicted, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        ]


def _compute_partial_counts(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's language and hash, then n-gram document frequencies with null ``lang``."""
    doc_freq = np.zeros(1 << bits, np.int64)
    names = ["lang", "key", "documents"]
    for batch in batches:
        for rows in text_slices(batch["text"]):
            np.add.at(doc_freq, count_ngrams(batch["text"][rows], bits)[0], 1)
        yield pa.record_batch(
            [batch["lang"], batch["draw"], np.ones(len(batch), np.int64)], names
        )
    seen = np.flatnonzero(doc_freq)
    yield pa.record_batch(
        [pa.nulls(len(seen), pa.string()), seen, doc_freq[seen]], names
    )


def _compute_corpus_stats(
    labelled_df: DataFrame, bits: int
) -> tuple[np.ndarray, list[tuple[str, int]]]:
    """Compute smoothed IDF weights and the distinct text count per language in one pass."""
    schema_ddl = "lang string, key bigint, documents bigint"
    partial_counts_df = labelled_df.mapInArrow(
        partial(_compute_partial_counts, bits), schema_ddl
    )
    counts_df = partial_counts_df.groupBy("lang", "key").agg(
        F.sum("documents").alias("documents")
    )
    grouped = counts_df.groupBy("lang", expr("IF(lang IS NULL, key, 0) AS feature"))
    totals = grouped.agg(expr("sum(IF(lang IS NULL, documents, 1)) AS texts")).toArrow()
    ngrams = totals.filter(totals["lang"].is_null())
    languages = totals.drop_null().to_pydict()
    doc_freq = np.zeros(1 << bits)
    doc_freq[ngrams["feature"].to_numpy()] = ngrams["texts"].to_numpy()
    idf = (1 + np.log((1 + doc_freq.max()) / (1 + doc_freq))).astype(np.float32)
    return idf, sorted(zip(languages["lang"], languages["texts"]))


def _calibrate_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    model_bc = broadcast_model(holdout_df.sparkSession, model)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in text_slices(batch["text"])
        ):
            sums = calibration_sums(
                model_bc.value.logits(chunk["text"]), chunk["label"].to_numpy()
            )
            yield pa.record_batch([np.arange(len(sums)), sums], ["term", "total"])

    partial_sums_df = holdout_df.select("text", "label").mapInArrow(
        compute_partial_sums, "term bigint, total double"
    )
    sums = (
        partial_sums_df.groupBy("term")
        .sum("total")
        .toArrow()
        .sort_by("term")[1]
        .to_numpy()
    )
    model_bc.destroy()
    return fit_temperature(sums) if len(sums) else 1.0


def fit_languages(
    docs: DataFrame,
    examples_per_language: int = 3_000,
    bits: int = 18,
    learner: Ftrl = Ftrl(),
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no language or letters.

    Document frequencies are computed over all remaining rows. The weights and temperature are
    fitted on a hash-based sample averaging at most ``examples_per_language`` distinct texts per
    language. Any number of languages is supported: each adds 8 bytes to the model per n-gram in its
    sample, and feature hashing caps those at ``2**bits``. With no training data, such as an empty
    input, the model labels every text as undetermined.
    """
    valid_df = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\pL"))
    labelled_df = valid_df.select(
        "lang", clean_text().alias("text"), xxhash64("text").alias("draw")
    )
    idf, lang_counts = _compute_corpus_stats(labelled_df, bits)
    if not lang_counts:
        return LanguageModel(
            [], idf, Cells(np.zeros(len(idf) + 1, int), np.empty(0), 0), idf[:0]
        )

    fractions = [
        (lang, label, examples_per_language / n)
        for label, (lang, n) in enumerate(lang_counts)
    ]
    fractions = literal_table(
        docs.sparkSession, fractions, "lang string, label int, share double"
    )
    is_sampled = uniform_draw(seed, col("draw")) <= col("share")
    sampled_df = lookup_join(labelled_df, fractions, ["lang"]).filter(is_sampled)
    examples_df = materialize(sampled_df.dropDuplicates(["label", "draw"]))
    # Languages with very few texts skip the holdout and use all of them for training.
    has_enough_texts = col("share") < examples_per_language / CALIBRATION_SHARE
    is_holdout = has_enough_texts & (col("draw") % CALIBRATION_SHARE == 0)

    featurise = partial(tfidf_rows, idf=idf)
    fitted = learner.fit(
        examples_df.filter(~is_holdout), featurise, (len(idf), len(lang_counts))
    )
    model = LanguageModel([lang for lang, _ in lang_counts], idf, *fitted)
    model = replace(
        model, temperature=_calibrate_temperature(model, examples_df.filter(is_holdout))
    )
    release(examples_df)
    return model


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_bc = broadcast_model(docs.sparkSession, model)
    return apply_text_kernel(
        lambda texts: model_bc.value.predict(texts), "lang_pred string, score double"
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a calibrated ``score`` for each row's full ``text``.

    Text that is null or has no letters gets ``und`` with score 0. Ties go to the language that
    sorts first. Rows with null or duplicate ids are scored normally, other columns are not read,
    and empty input returns no rows.
    """
    prediction = _predict_language(docs, model).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, with all columns."""
    score = _predict_language(docs, model)["score"]
    return docs.filter((score >= min_score) & (score > 0))
