"""Incremental mean ratings per business, and scoring of requests against a stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators.item_cf import ItemModel, item_cf_predict
from sluicebox.operators.ratings import (
    PAIR_KEYS,
    latest_ratings,
    merge_ratings,
    shrunk_means,
    drop_missing_ids,
)
from sluicebox.operators.tabular import union_all
from sluicebox.sources import tables
from sluicebox.sources.lines import RATING_LINE_FORMAT
from sluicebox.sources.store import MergeTable, Store, keep_latest_by_key
from sluicebox.streaming.runner import StreamSpec, run_micro_batches


def _merge_rating_counts(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("business_id", "stars").agg(F.sum("ratings").alias("ratings"))
    return counts.filter("ratings != 0")


def _merge_predictions(rows: DataFrame) -> DataFrame:
    prediction_aggs = [F.max(name).alias(name) for name in ("prediction", "neighbours")]
    return rows.groupBy(*PAIR_KEYS).agg(
        *prediction_aggs, F.sum("requests").alias("requests")
    )


CURRENT_RATINGS = MergeTable(
    "ratings",
    f"{tables.RATINGS}, line_id bigint",
    latest_ratings,
    bucketed_by=tuple(PAIR_KEYS),
)
# Counts per star value allow exact retraction of a rating, unlike a floating-point sum.
RATING_COUNTS = MergeTable(
    "tallies",
    "business_id string, stars double, ratings bigint",
    _merge_rating_counts,
    bucketed_by=("business_id",),
)
MEANS = MergeTable(
    "means",
    "business_id string, ratings bigint, mean_stars double, version int",
    keep_latest_by_key(["business_id"], "version"),
)
PREDICTIONS = MergeTable(
    "predictions",
    "user_id string, business_id string, prediction double, neighbours bigint, requests bigint",
    _merge_predictions,
)


def start_rating_means(spark: SparkSession, spec: StreamSpec) -> StreamingQuery:
    """Update each business's mean rating as rating lines arrive, in any order.

    A line that supersedes a stored rating adds the new value and retracts the old one, so the
    other ratings of a popular business are never re-aggregated. A batch reads only the buckets for
    its own pairs and businesses, and bucket size stays constant as the tables grow.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        stored_ratings = store.read(CURRENT_RATINGS, batch.select(*PAIR_KEYS))
        changes = merge_ratings(stored_ratings, batch).filter("outcome != 'kept'")
        changelog = changes.selectExpr(
            "business_id", "stack(2, stars, 1L, old_stars, -1L)"
        )
        deltas = _merge_rating_counts(
            changelog.toDF("business_id", "stars", "ratings").dropna()
        ).persist()
        try:
            stored_counts = store.read(RATING_COUNTS, batch.select("business_id"))
            means = (
                _merge_rating_counts(union_all(stored_counts, deltas))
                .groupBy("business_id")
                .agg(
                    F.sum("ratings").alias("ratings"),
                    expr("sum(stars * ratings) / sum(ratings) AS mean_stars"),
                    lit(store.version).alias("version"),
                )
            )
            store.write_all(
                {CURRENT_RATINGS: batch, RATING_COUNTS: deltas, MEANS: means}
            )
        finally:
            deltas.unpersist()

    ratings = RATING_LINE_FORMAT.valid_rows(spec.read(spark, tables.LINES)).drop(
        "file_name"
    )
    return run_micro_batches(ratings, spec, process_batch)


def read_business_means(store: Store) -> DataFrame:
    """Return the stored means with ``shrunk_mean``, which depends on the current global mean."""
    means = store.read(MEANS).drop("version")
    (global_mean,) = means.selectExpr(
        "sum(ratings * mean_stars) / sum(ratings)"
    ).first()
    return shrunk_means(means, global_mean)


def start_item_scoring(
    spark: SparkSession, spec: StreamSpec, model_path: str
) -> StreamingQuery:
    """Score each requested user-business pair with the item-based model at ``model_path``."""
    model = ItemModel.load(Store(spark, model_path))

    def process_batch(batch: DataFrame, store: Store) -> None:
        pairs = batch.groupBy(*PAIR_KEYS).agg(count("*").alias("requests"))
        store.write(PREDICTIONS, item_cf_predict(model, pairs))

    requests = drop_missing_ids(spec.read(spark, tables.RATINGS)).select(*PAIR_KEYS)
    return run_micro_batches(requests, spec, process_batch)
