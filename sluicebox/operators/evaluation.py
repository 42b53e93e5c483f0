"""Evaluate predictions against held-out ratings."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from sluicebox.functions.errors import ERROR_BUCKETS, error_bucket, rmse
from sluicebox.operators import als, item_cf
from sluicebox.operators.matrix import RatingMatrix
from sluicebox.operators.ratings import PAIR_KEYS, filter_valid_ratings, distinct_pairs
from sluicebox.operators.skew import lookup_join
from sluicebox.operators.tabular import union_all
from sluicebox.session import run_concurrently


def join_ground_truth(test_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join valid test ratings to their predictions by user and business, keeping duplicates."""
    return lookup_join(filter_valid_ratings(test_df), predictions, PAIR_KEYS)


def error_histogram(
    scored: DataFrame, subsets: Mapping[str, Column] | None = None
) -> DataFrame:
    """Build a histogram of the error between ``stars`` and ``prediction``.

    Returns one row per bucket, including empty buckets. ``ratings`` is the bucket's row count, and
    each entry in ``subsets`` adds a count of the rows matching its condition. ``scored`` and
    ``rmse`` are computed over all rows and repeated in every bucket.
    """
    stars = col("stars")
    prediction = col("prediction")
    conditions = {"ratings": lit(True), **(subsets or {})}

    def aggregate_bucket(label: str) -> Column:
        in_bucket = col("bucket") == label
        counts = [
            count_if(in_bucket & cond).alias(name) for name, cond in conditions.items()
        ]
        return struct(lit(label).alias("bucket"), *counts)

    summary = scored.withColumn("bucket", error_bucket(stars, prediction)).agg(
        array(*map(aggregate_bucket, ERROR_BUCKETS)).alias("buckets"),
        count("*").alias("scored"),
        rmse(stars, prediction).alias("rmse"),
    )
    return summary.selectExpr("inline(buckets)", "scored", "rmse")


def _append_null_row(scored: DataFrame) -> DataFrame:
    """Append an all-null row so empty input still yields a result. The metrics ignore it."""
    return union_all(scored, scored.sparkSession.range(0, 1, 1, 1).select())


def item_cf_errors(
    model: item_cf.ItemModel,
    test_df: DataFrame,
    thresholds: Sequence[int],
    percents: Sequence[int],
) -> DataFrame:
    """Compute the test RMSE for each combination of neighbour threshold and shrinkage percentage.

    Neighbour statistics are computed once and shared by all combinations.
    """
    min_neighbours = col("min_neighbours")
    percent = col("beta_percent")
    prediction = item_cf.predict_from_neighbours(
        model.overall_mean, min_neighbours, percent / 100
    )
    scored = join_ground_truth(
        test_df, item_cf.with_neighbour_stats(model, distinct_pairs(test_df))
    )
    return (
        _append_null_row(scored)
        .withColumn("min_neighbours", explode(lit(list(thresholds))))
        .withColumn("beta_percent", explode(lit(list(percents))))
        .groupBy(min_neighbours, percent)
        .agg(
            count("stars").alias("scored"),
            count_if(col("neighbours").between(1, min_neighbours - 1)).alias("shrunk"),
            rmse(col("stars"), prediction).alias("rmse"),
        )
    )


def compare_recommenders(matrix: RatingMatrix, test_df: DataFrame) -> DataFrame:
    """Compute the test RMSE of the global mean, item CF and ALS, per ``pair_kind`` and overall."""
    fit_fns = [partial(item_cf.item_cf_fit, requests=test_df), als.als_fit]
    item_model, als_model = run_concurrently(
        test_df.sparkSession, lambda fit: fit(matrix), fit_fns
    )
    als_predictions = als.als_predict(als_model, distinct_pairs(test_df))
    als_predictions = als_predictions.withColumnsRenamed(
        {"prediction": "by_als", "method": "kind"}
    )
    predictions = item_cf.item_cf_predict(item_model, als_predictions)
    stars = col("stars")
    return (
        _append_null_row(join_ground_truth(test_df, predictions))
        .withColumn("pair_kind", explode(array_compact(array("kind", lit("all")))))
        .groupBy("pair_kind")
        .agg(
            count(stars).alias("scored"),
            rmse(stars, lit(matrix.overall_mean)).alias("mean_rmse"),
            rmse(stars, col("prediction")).alias("item_cf_rmse"),
            rmse(stars, col("by_als")).alias("als_rmse"),
        )
    )
