"""Queries that replay a whole table through a streaming job and return its final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluicebox.operators.item_cf import item_cf_fit
from sluicebox.operators.matrix import build_rating_matrix
from sluicebox.sources.scratch import new_scratch_path
from sluicebox.sources.store import Store
from sluicebox.sources.tables import read_table, table_path
from sluicebox.streaming import baskets, clusters, feed, filters, ratings, reservoirs
from sluicebox.streaming.runner import replay

# Arrival-order sort key per table. Requests have no arrival order, so they are sorted by hash.
ARRIVAL_ORDER = {
    "posts": "arrival_id",
    "rating_lines": "line_id",
    "basket_lines": "line_id",
    "review_texts": "doc_id",
    "test_ratings": "hash(user_id, business_id, stars)",
}


def _replay(
    spark: SparkSession, data_dir: str, table: str, start: Callable, **options
) -> Store:
    sort_key = expr(ARRIVAL_ORDER[table])
    return replay(
        read_table(spark, data_dir, table), sort_key, partial(start, **options)
    )


def stream_reservoir_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top hashtags and mean text length in a uniform sample of 100 tracked posts."""
    store = _replay(spark, data_dir, "posts", reservoirs.start_reservoir_report)
    return reservoirs.read_latest_report(store)


def stream_reservoir_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 post deliveries per language."""
    store = _replay(spark, data_dir, "posts", reservoirs.start_language_samples)
    return store.read(reservoirs.LANGUAGE_SAMPLES)


def stream_bloom_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure a Bloom filter's accuracy at detecting previously seen hashtags."""
    return filters.read_latest_audit(
        _replay(spark, data_dir, "posts", filters.start_bloom_audit)
    )


def stream_bloom_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each hashtag as probably seen or definitely new, without storing the exact tag set."""
    return _replay(spark, data_dir, "posts", filters.start_bloom_verdicts).read(
        filters.VERDICTS
    )


def stream_post_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, deduplicating to one row per post and keeping late-arriving posts."""
    return _replay(spark, data_dir, "posts", feed.start_post_landing).read(
        feed.LANDED_POSTS
    )


def stream_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and hashtags received per ten-second window, with a running total of posts."""
    return feed.read_interval_counts(
        _replay(spark, data_dir, "posts", feed.start_interval_counts)
    )


def stream_first_seen_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's first occurrence and total occurrence count."""
    return _replay(spark, data_dir, "posts", feed.start_tag_registry).read(
        feed.TAG_REGISTRY
    )


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per event-time hour, with one hour of allowed lateness."""
    return feed.read_trending_hashtags(
        _replay(spark, data_dir, "posts", feed.start_trending_hashtags)
    )


def stream_heavy_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hashtags (about 1% or more of all occurrences) in bounded memory."""
    return feed.read_heavy_hashtags(
        _replay(spark, data_dir, "posts", feed.start_heavy_hashtags)
    )


def stream_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's mean rating after applying all rating inserts and updates."""
    store = _replay(spark, data_dir, "rating_lines", ratings.start_rating_means)
    return ratings.read_business_means(store)


def stream_item_cf_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an item-based CF model, then use it to score a stream of requests."""
    model_path = new_scratch_path(spark, "item-model")
    matrix = build_rating_matrix(read_table(spark, data_dir, "train_ratings"))
    item_cf_fit(matrix).save(Store(spark, model_path))
    store = _replay(
        spark,
        data_dir,
        "test_ratings",
        ratings.start_item_scoring,
        model_path=model_path,
    )
    return store.read(ratings.PREDICTIONS)


def stream_watched_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the support of each watched itemset across the streamed baskets."""
    path = table_path(data_dir, "watched_itemsets")
    store = _replay(
        spark, data_dir, "basket_lines", baskets.start_watched_support, watch_path=path
    )
    return baskets.read_watched_supports(store, path)


def stream_cluster_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running cluster size and error per fixed centroid, to monitor model drift."""
    path = table_path(data_dir, "start_centroids")
    start_query = clusters.start_cluster_errors
    store = _replay(spark, data_dir, "review_texts", start_query, centroids_path=path)
    return clusters.read_running_errors(store, path)


def stream_online_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clusters after updating centroids and vocabulary from all streamed reviews."""
    path = table_path(data_dir, "start_centroids")
    start_query = clusters.start_online_kmeans
    store = _replay(spark, data_dir, "review_texts", start_query, centroids_path=path)
    return clusters.read_online_clusters(store, path)
