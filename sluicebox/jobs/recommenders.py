"""Prediction and evaluation of ratings, from unquoted ``user_id,business_id,stars`` files.

Malformed lines are skipped, or fail the job if it is run with ``strict``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.operators.als import als_fit, als_predict, als_recommend
from sluicebox.operators.blend import FOLDS, blend_recommenders
from sluicebox.operators.cold_start import COLD_KINDS
from sluicebox.operators.evaluation import error_histogram, join_ground_truth
from sluicebox.operators.item_cf import item_cf_fit, item_cf_predict, item_cf_recommend
from sluicebox.operators.list_quality import (
    get_relevant_pairs,
    compute_ranking_metrics,
    mean_ranking_metrics,
)
from sluicebox.operators.matrix import build_rating_matrix
from sluicebox.operators.ratings import distinct_pairs
from sluicebox.session import enable_shuffle_cleanup
from sluicebox.sources.readers import read_ratings, read_requests
from sluicebox.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_ids,
)
from sluicebox.sources.writers import write_evaluation, write_predictions

RECOMMENDERS = ("item_cf", "als")


def predict(recommender: str, train: DataFrame, test: DataFrame) -> DataFrame:
    """Train ``item_cf`` or ``als`` and return ``prediction`` and ``method`` for each test pair."""
    if recommender not in RECOMMENDERS:
        raise ValueError(
            f"unknown recommender {recommender!r}; choose from {RECOMMENDERS}"
        )
    matrix = build_rating_matrix(train)
    pairs = materialize_ids(distinct_pairs(test))
    if recommender == "als":
        return als_predict(als_fit(matrix), pairs)
    return item_cf_predict(item_cf_fit(matrix, pairs), pairs).drop("neighbours")


def _report_errors(test: DataFrame, predictions: DataFrame, path: str) -> DataFrame:
    is_cold_start = col("method").isin(*COLD_KINDS)
    histogram = materialize(
        error_histogram(
            join_ground_truth(test, predictions), {"cold_ratings": is_cold_start}
        )
    )
    write_evaluation(histogram, path)
    return histogram


def predict_ratings(
    spark: SparkSession,
    recommender: str,
    train_path: str,
    test_path: str,
    output_path: str,
    errors_path: str = "",
    strict: bool = False,
) -> DataFrame:
    """Write ``item_cf`` or ``als`` predictions for all test pairs, sorted by their ids.

    If ``errors_path`` is set, also evaluates the predictions and writes the error report there.
    """
    train = read_ratings(spark, train_path, strict)
    test = read_requests(spark, test_path, strict)
    predictions = materialize_ids(predict(recommender, train, test))
    write_predictions(predictions, output_path)
    if errors_path:
        _report_errors(test, predictions, errors_path)
    return predictions


def evaluate_ratings(
    spark: SparkSession,
    recommender: str,
    train_path: str,
    test_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Write the error histogram and RMSE of ``item_cf`` or ``als`` on the held-out ratings."""
    train = read_ratings(spark, train_path, strict)
    test = materialize_ids(read_ratings(spark, test_path, strict))
    return _report_errors(test, predict(recommender, train, test), output_path)


def write_blended_predictions(
    train: DataFrame, test: DataFrame, path: str, folds: int = FOLDS
) -> DataFrame:
    """Write the blended test predictions and return the full ``blend_recommenders`` result."""
    blended = blend_recommenders(train, test, folds)
    write_predictions(blended.filter("source = 'test'"), path)
    return blended


def blend_ratings(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    folds: int = FOLDS,
    strict: bool = False,
) -> DataFrame:
    """Write predictions for all test pairs using a cross-validated blend of both recommenders."""
    train = read_ratings(spark, train_path, strict)
    test = read_requests(spark, test_path, strict)
    return write_blended_predictions(train, test, output_path, folds)


def evaluate_rankings(
    train: DataFrame, test: DataFrame, output_path: str, length: int = 10
) -> DataFrame:
    """Return ranking metrics for both recommenders and write their means as CSV with a header."""

    def fit_and_evaluate() -> DataFrame:
        matrix = build_rating_matrix(train)
        recommendations = {
            "item_cf": item_cf_recommend(item_cf_fit(matrix), length),
            "als": als_recommend(als_fit(matrix), matrix, length),
        }
        return compute_ranking_metrics(
            materialize(get_relevant_pairs(train, test)), recommendations, length
        )

    with enable_shuffle_cleanup(train.sparkSession):
        metrics = materialize_with_cleanup(fit_and_evaluate)
    mean_ranking_metrics(metrics, RECOMMENDERS, length).write.csv(
        output_path, header=True
    )
    return metrics


def report_ranking_metrics(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    length: int = 10,
) -> DataFrame:
    """Write the mean top-k precision, recall and NDCG of both recommenders on held-out ratings."""
    train, test = (
        materialize(read_ratings(spark, path)) for path in (train_path, test_path)
    )
    return evaluate_rankings(train, test, output_path, length)
