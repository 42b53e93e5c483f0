"""A linear blend of item-based CF and ALS, learned by stacking (Wolpert, 1992; Breiman, 1996).

A recommender fits its training ratings far better than unseen ones, so weights learned from
in-sample predictions would favour whichever model overfits most. The weights are therefore fitted
on out-of-fold predictions of the training ratings.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, concat_ws, covar_pop, expr, lit, md5

from sluicebox.functions.hashing import digest_to_long
from sluicebox.operators.als import als_fit, als_predict
from sluicebox.operators.item_cf import item_cf_fit, item_cf_predict
from sluicebox.operators.matrix import build_rating_matrix
from sluicebox.operators.ratings import PAIR_KEYS, clean_ratings, distinct_pairs
from sluicebox.operators.tabular import union_all
from sluicebox.session import run_concurrently, enable_shuffle_cleanup
from sluicebox.sources.scratch import materialize, materialize_with_cleanup, release

FOLDS = 3
# Predictions whose variance is below this fraction of their mean square are treated as constant.
ROUNDING = 1e-14


class Blend(NamedTuple):
    """The blend coefficients; all None if there was no usable training data."""

    intercept: float | None = None
    item_cf_weight: float | None = None
    als_weight: float | None = None

    @classmethod
    def fit(cls, df: DataFrame) -> "Blend":
        """Regress ``stars`` on ``item_cf`` and ``als`` by least squares, skipping incomplete rows.

        Means and covariances are computed in one aggregation. If the two predictions are constant
        or collinear, the weights are not unique and the minimum-norm solution is used.
        """
        columns = ["item_cf", "als", "stars"]
        covariances = [covar_pop(a, b) for a in columns[:2] for b in columns]
        summary = df.dropna(subset=columns).agg(*map(avg, columns), *covariances)
        moments = np.array(summary.first(), float).reshape(3, 3)
        if not np.isfinite(moments).all():
            return cls()
        means = moments[0]
        gram = moments[1:, :2]
        cross_cov = moments[1:, 2]
        eigvals, eigvecs = np.linalg.eigh(gram)
        nonzero = eigvals > ROUNDING * (eigvals[-1] + means[:2] @ means[:2])
        weights = eigvecs[:, nonzero] @ (
            cross_cov @ eigvecs[:, nonzero] / eigvals[nonzero]
        )
        return cls(float(means[2] - weights @ means[:2]), *weights.tolist())

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the coefficients and the unclamped ``prediction`` from ``item_cf`` and ``als``."""
        coefficients = {
            name: lit(value).cast("double") for name, value in self._asdict().items()
        }
        blended = expr("intercept + item_cf_weight * item_cf + als_weight * als")
        return df.withColumns(coefficients).withColumn("prediction", blended)


def assign_rating_fold(num_folds: int = FOLDS) -> Column:
    """Assign each pair to a fold using the MD5 of ``user:business``."""
    return (digest_to_long(md5(concat_ws(":", *PAIR_KEYS))) % num_folds).cast("int")


def predict_item_cf_and_als(train: DataFrame, targets: DataFrame) -> DataFrame:
    """Fit on ``train`` only and add ``item_cf`` and ``als`` to the distinct pairs ``targets``."""
    matrix = build_rating_matrix(train)
    pairs = targets.select(*PAIR_KEYS)
    fit_tasks = [lambda: item_cf_fit(matrix, pairs), lambda: als_fit(matrix)]
    cf_model, als_model = run_concurrently(
        train.sparkSession, lambda fit: fit(), fit_tasks
    )
    cf_scores = item_cf_predict(cf_model, pairs).selectExpr(
        *PAIR_KEYS, "prediction AS item_cf"
    )
    joined = als_predict(als_model, targets).join(cf_scores, PAIR_KEYS)
    return joined.selectExpr(*targets.columns, "item_cf", "prediction AS als")


def blend_recommenders(
    train: DataFrame, test: DataFrame, num_folds: int = FOLDS
) -> DataFrame:
    """Return both models' predictions and their ``Blend`` for each training rating and test pair.

    Rows whose ``source`` is ``train`` are predicted out of fold, including means and fallbacks.
    ``test`` rows have no ``fold`` and use all training ratings; their stars are never read.
    """
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    ratings = materialize(
        clean_ratings(train).withColumn("fold", assign_rating_fold(num_folds))
    )
    test_pairs = materialize(distinct_pairs(test))

    def predict_held_out(fold: int | None) -> DataFrame:
        held_out = col("fold").eqNullSafe(fold)
        targets, source = (
            (test_pairs, "test")
            if fold is None
            else (ratings.filter(held_out), "train")
        )
        predicted = materialize_with_cleanup(
            lambda: predict_item_cf_and_als(ratings.filter(~held_out), targets)
        )
        return predicted.withColumn("source", lit(source))

    with enable_shuffle_cleanup(train.sparkSession):
        results = run_concurrently(
            train.sparkSession, predict_held_out, [*range(num_folds), None]
        )
    release(ratings, test_pairs)
    predictions = union_all(*results)
    return Blend.fit(predictions).apply(
        predictions.select("source", *PAIR_KEYS, "fold", "item_cf", "als")
    )
