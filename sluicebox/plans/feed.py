"""Batch queries on an archived post feed: hashtags, samples and Bloom filters."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sluicebox.functions.text import matched_keywords, text_length
from sluicebox.jobs import tag_filters
from sluicebox.operators import bloom, posts
from sluicebox.operators.bloom import BloomLayout
from sluicebox.sources.store import create_scratch_store
from sluicebox.sources.tables import read_table

AUDITED_SAMPLE_SIZES = (100, 1_000, 10_000)
STANDARD_FILTER = BloomLayout()
SMALL_FILTER = BloomLayout(4_096)
SWEPT_FILTERS = [
    BloomLayout(num_bits, bloom.HASH_SEEDS[:num_hashes], num_shards)
    for num_bits, num_hashes, num_shards in product(
        (4_096, 65_536, 1_000_000, 16_000_000), (1, 2, 3), (1, 16)
    )
]


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _read_hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.hashtag_occurrences(_read_posts(spark, data_dir), "arrival_id")


def tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records on tracked topics with their matched keywords and text length."""
    return posts.filter_keywords(_read_posts(spark, data_dir)).select(
        "arrival_id",
        "post_id",
        matched_keywords(col("text"), posts.TRACKED_TOPICS).alias("keywords"),
        text_length(col("text")).alias("text_length"),
    )


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's hashtags, extracting them from the text if ``hashtags`` is null."""
    tagged_posts = posts.with_text_hashtags(_read_posts(spark, data_dir))
    occurrences = posts.hashtag_occurrences(tagged_posts, "arrival_id", "source")
    return occurrences.select("arrival_id", "tag_pos", "tag", "source")


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent hashtags in the feed, using exact counts."""
    return posts.top_hashtags(_read_posts(spark, data_dir))


def distinct_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct hashtag counts to forecast filter saturation."""
    return posts.daily_distinct_tags(_read_posts(spark, data_dir))


def seeded_post_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 distinct posts, mergeable across archives."""
    sample = posts.sample_distinct_posts(_read_posts(spark, data_dir))
    return sample.select("pos", "post_id", "arrival_id", "text")


def reservoir_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reservoir sample statistics as of the end of each hour in the archive."""
    return posts.reservoir_history(_read_posts(spark, data_dir))


def reservoir_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each sample size estimates the top hashtags and mean text length."""
    return posts.audit_sample_sizes(_read_posts(spark, data_dir), AUDITED_SAMPLE_SIZES)


def bloom_filter_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a portable Bloom filter of all hashtags and return its 64-bit words."""
    filter_words = tag_filters.store_filter(
        _read_posts(spark, data_dir), create_scratch_store(spark, "filter")
    )
    return filter_words.selectExpr(
        "int(word_index) AS word_index", "bits", "bit_count(bits) AS set_bits"
    )


def bloom_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted membership per occurrence for the standard and small filters."""
    layouts = {"predicted": STANDARD_FILTER, "predicted_small": SMALL_FILTER}
    return bloom.bloom_seen_before(_read_hashtag_occurrences(spark, data_dir), layouts)


def bloom_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count both filters' cumulative correct and incorrect predictions after each hashtag."""
    return bloom.running_accuracy(
        _read_hashtag_occurrences(spark, data_dir), [SMALL_FILTER, STANDARD_FILTER]
    )


def bloom_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false positives across bit, hash and shard counts to help size a Bloom filter."""
    accuracy = bloom.bloom_accuracy(
        _read_hashtag_occurrences(spark, data_dir), SWEPT_FILTERS
    )
    return accuracy.withColumn("filter_bits", col("filter_bits").cast("int"))


def bloom_daily_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each day's definitely new hashtags by probing saved filters from earlier days."""
    return tag_filters.probe_daily_filters(
        _read_posts(spark, data_dir), create_scratch_store(spark, "filters")
    )
