"""Ingestion and monitoring of the live feed, with exact and approximate hashtag counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    min_by,
    struct,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.periods import SECONDS_PER_HOUR, period_index, period_start
from sluicebox.operators import posts
from sluicebox.operators.ordering import with_running_totals
from sluicebox.operators.tabular import union_all
from sluicebox.sources.store import MergeTable, Store, Table, keep_latest_by_key
from sluicebox.sources.tables import POSTS
from sluicebox.streaming.runner import StreamSpec, run_micro_batches, write_to

# Deliveries arriving more than this many seconds after their event time are excluded from trends.
MAX_LATENESS = SECONDS_PER_HOUR
# With this many counters, an estimate undercounts by at most 0.1% of all occurrences.
HEAVY_HITTER_COUNTERS = 1_000


def _deduplicate_posts(rows: DataFrame) -> DataFrame:
    delivery = struct("arrival_id", "ts", "text", "hashtags")
    merged = rows.groupBy("post_id").agg(
        min_by(delivery, "arrival_id").alias("first"),
        F.sum("deliveries").alias("deliveries"),
    )
    return merged.select("post_id", "first.*", "deliveries")


def _sum_hourly_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour", "tag").agg(F.sum("occurrences").alias("occurrences"))


LANDED_POSTS = MergeTable(
    "posts",
    "post_id bigint, arrival_id bigint, ts timestamp, text string, hashtags array<string>, "
    "deliveries bigint",
    _deduplicate_posts,
)
INTERVALS = MergeTable(
    "intervals",
    "interval_start timestamp, deliveries bigint, tags bigint",
    keep_latest_by_key(["interval_start"], "deliveries"),
)
TAG_REGISTRY = MergeTable(
    "registry",
    "tag string, first_arrival_id bigint, first_post_id bigint, first_received_at timestamp, "
    "occurrences bigint",
    keep_latest_by_key(["tag"], "occurrences"),
)
HOURLY_COUNTS = MergeTable(
    "counts",
    "hour bigint, tag string, occurrences bigint",
    _sum_hourly_counts,
    sorted_by="hour",
)
RANKINGS = MergeTable(
    "rankings",
    "hour bigint, version int, tags array<struct<pos: int, tag: string, occurrences: bigint>>",
    keep_latest_by_key(["hour"], "version"),
)
HEAVY_TAGS = Table("heavy_tags", "tag string, occurrences bigint")
TAG_TOTAL = Table("total", "occurrences bigint")


def start_post_landing(spark: SparkSession, spec: StreamSpec) -> StreamingQuery:
    """Deduplicate posts, keeping each post's first delivery and its delivery count.

    Duplicates are merged in the table rather than in streaming state, so they can be arbitrarily
    late.
    """
    deliveries = spec.read(spark, POSTS).withColumn("deliveries", lit(1))
    return run_micro_batches(deliveries, spec, write_to(LANDED_POSTS))


def start_interval_counts(
    spark: SparkSession,
    spec: StreamSpec,
    width: str = "10 seconds",
    disorder: str | None = None,
) -> StreamingQuery:
    """Count deliveries and hashtags per tumbling window of arrival time.

    ``disorder`` is a watermark delay, such as ``1 hour``, that must bound how far out of order the
    feed can be. It lets Spark evict closed windows; without it, the state keeps one small row per
    window.
    """
    feed = spec.read(spark, POSTS)
    if disorder:
        feed = feed.withWatermark("received_at", disorder)
    tag_count = expr("sum(nvl(array_size(array_compact(hashtags)), 0)) AS tags")
    windows = feed.groupBy(window("received_at", width))
    counts = windows.agg(count("*").alias("deliveries"), tag_count)
    counts = counts.selectExpr("window.start AS interval_start", "deliveries", "tags")
    return run_micro_batches(counts, spec, write_to(INTERVALS))


def read_interval_counts(store: Store) -> DataFrame:
    """Return the stored intervals with the cumulative delivery count as ``seen``."""
    intervals = store.read(INTERVALS)
    return with_running_totals(
        intervals, ["interval_start"], {"seen": col("deliveries")}
    )


def start_tag_registry(spark: SparkSession, spec: StreamSpec) -> StreamingQuery:
    """Record each hashtag's first delivery and total count. Tags are never evicted from state."""
    delivery_cols = ["arrival_id", "post_id", "received_at"]
    tags = posts.hashtag_occurrences(spec.read(spark, POSTS), *delivery_cols)
    first_values = [
        min_by(name, "arrival_id").alias(f"first_{name}") for name in delivery_cols
    ]
    registry = tags.groupBy("tag").agg(*first_values, count("*").alias("occurrences"))
    return run_micro_batches(registry, spec, write_to(TAG_REGISTRY))


def start_trending_hashtags(
    spark: SparkSession,
    spec: StreamSpec,
    k: int = posts.TOP_TAG_COUNT,
    max_lateness: int = MAX_LATENESS,
) -> StreamingQuery:
    """Rank the top ``k`` hashtags for each hour of event time.

    Lateness is computed per delivery from its event and arrival times. A watermark is unsuitable
    because one future-dated post would make it drop valid ones. Counts are stored in a table
    instead of streaming state, and a batch reads and ranks only the hours that it affects.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        counts = posts.hashtag_counts(batch, ["hour"])
        in_hour_range = col("hour").between(
            *batch.agg(F.min("hour"), F.max("hour")).first()
        )
        stored_counts = store.read(HOURLY_COUNTS, batch.select("hour")).filter(
            in_hour_range
        )
        totals = _sum_hourly_counts(union_all(stored_counts, counts))
        rankings = posts.top_k_by_occurrences(totals, k, ["hour"]).groupBy("hour")
        tags = collect_list(struct("pos", "tag", "occurrences")).alias("tags")
        version = lit(store.version).alias("version")
        store.write_all({HOURLY_COUNTS: counts, RANKINGS: rankings.agg(version, tags)})

    lateness = unix_micros("received_at") - unix_micros("ts")
    on_time = spec.read(spark, POSTS).filter(lateness <= max_lateness * 1_000_000)
    hourly = on_time.select(
        period_index(col("ts"), SECONDS_PER_HOUR).alias("hour"), "hashtags"
    )
    return run_micro_batches(hourly, spec, process_batch)


def read_trending_hashtags(store: Store) -> DataFrame:
    """Return ``(hour_start, pos, tag, occurrences)`` from the stored rankings."""
    hour_start = period_start(col("hour"), SECONDS_PER_HOUR).alias("hour_start")
    return store.read(RANKINGS).select(hour_start, inline("tags"))


def start_heavy_hashtags(
    spark: SparkSession, spec: StreamSpec, counters: int = HEAVY_HITTER_COUNTERS
) -> StreamingQuery:
    """Track heavy-hitter hashtags across the whole feed using a fixed number of counters."""

    def process_batch(batch: DataFrame, store: Store) -> None:
        counts = posts.hashtag_counts(batch)
        summary = posts.merge_heavy_hitters(store.read(HEAVY_TAGS), counts, counters)
        tags_per_post = batch.selectExpr(
            "array_size(array_compact(hashtags)) AS occurrences"
        )
        occurrence_sum = F.sum("occurrences").alias("occurrences")
        total = union_all(store.read(TAG_TOTAL), tags_per_post).agg(occurrence_sum)
        store.write_all({HEAVY_TAGS: summary, TAG_TOTAL: total})

    return run_micro_batches(
        spec.read(spark, POSTS).select("hashtags"), spec, process_batch
    )


def read_heavy_hashtags(
    store: Store, min_share: float = 0.01, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return every tag with at least ``min_share`` of all occurrences.

    Tags below that share may be included if they are within the error bound of the estimate.
    """
    total = store.read(TAG_TOTAL).agg(F.sum("occurrences")).scalar()
    counts = store.read(HEAVY_TAGS).toDF("tag", "estimated_occurrences")
    estimates = counts.withColumn("total", total)
    adjusted_share = min_share - 1 / (counters + 1)
    return estimates.filter(
        col("estimated_occurrences") >= adjusted_share * col("total")
    )
