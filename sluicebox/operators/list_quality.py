"""Ranking metrics for recommendation lists, using each user's liked businesses in the test set."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    element_at,
    expr,
    inline,
    least,
    lit,
    struct,
)

from sluicebox.functions.arrays import collect_in_order
from sluicebox.operators.ratings import PAIR_KEYS, filter_valid_ratings, distinct_pairs

LIKED_STARS = 4


def get_relevant_pairs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return highly rated test pairs that are not in ``train``, excluding cold-start users."""
    valid_train = filter_valid_ratings(train)
    relevant = filter_valid_ratings(test).filter(col("stars") >= LIKED_STARS)
    unseen_pairs = distinct_pairs(relevant).join(
        distinct_pairs(valid_train), PAIR_KEYS, "left_anti"
    )
    return unseen_pairs.join(
        valid_train.select("user_id").distinct(), "user_id", "left_semi"
    )


def compute_ranking_metrics(
    relevant_pairs: DataFrame, recommendations: Mapping[str, DataFrame], k: int
) -> DataFrame:
    """Compute each recommender's ``_list``, ``_hits`` and ``_ndcg`` per user in ``relevant_pairs``.

    ``recommendations`` maps each recommender's name to its ``(user_id, pos, business_id)`` rows,
    with positions from 1 to ``k``.
    """
    ideal_dcg_by_length = lit(
        list(accumulate(1 / math.log2(pos + 1) for pos in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcg_by_length, least("liked", lit(k)).cast("int"))
    user_metrics = relevant_pairs.groupBy("user_id").agg(count("*").alias("liked"))
    for name, recommended in recommendations.items():
        with_hits = recommended.join(
            relevant_pairs.withColumn("hit", lit(1)), PAIR_KEYS, "left"
        )
        list_metrics = with_hits.groupBy("user_id").agg(
            collect_in_order(col("pos"), col("business_id")).alias("listed"),
            count("hit").cast("int").alias("hits"),
            expr("sum(hit / log2(pos + 1)) AS gain"),
        )
        user_metrics = user_metrics.join(list_metrics, "user_id", "left").select(
            *user_metrics.columns,
            coalesce("listed", array()).alias(f"{name}_list"),
            coalesce("hits", lit(0)).alias(f"{name}_hits"),
            coalesce(col("gain") / ideal_dcg, lit(0.0)).alias(f"{name}_ndcg"),
        )
    return user_metrics


def mean_ranking_metrics(
    user_metrics: DataFrame, names: Sequence[str], k: int
) -> DataFrame:
    """Return the user count and mean ``precision``, ``recall`` and ``ndcg`` per ``recommender``."""
    means = [
        struct(
            lit(name).alias("recommender"),
            count("*").alias("users"),
            avg(col(f"{name}_hits") / k).alias("precision"),
            avg(col(f"{name}_hits") / col("liked")).alias("recall"),
            avg(f"{name}_ndcg").alias("ndcg"),
        )
        for name in names
    ]
    return user_metrics.agg(array(*means).alias("means")).select(inline("means"))
