"""Hashtag Bloom filters, stored with the layout needed to probe them."""

from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluicebox.functions.periods import utc_day
from sluicebox.operators.bloom import (
    BloomLayout,
    build_bloom_filters,
    probe_earlier_periods,
)
from sluicebox.operators.posts import hashtag_counts, hashtag_occurrences
from sluicebox.sources.scratch import literal_table, materialize
from sluicebox.sources.store import Store, Table

LAYOUT = Table("layout", "bits bigint, seeds array<int>, shards int")
WORDS = Table("words", "word_index bigint, bits bigint")
DAILY_WORDS = Table("daily_words", f"day date, {WORDS.schema}")


def _save_filter(
    store: Store, layout: BloomLayout, table: Table, bitset_words: DataFrame
) -> DataFrame:
    layout_df = literal_table(store.spark, [astuple(layout)], LAYOUT.schema)
    with store.commit():
        store.write_all({table: bitset_words, LAYOUT: layout_df})
    return store.read(table)


def load_layout(store: Store) -> BloomLayout:
    """Load the Bloom filter layout (size, seeds and shard count) from ``store``."""
    bits, seeds, shards = store.read(LAYOUT).first()
    return BloomLayout(bits, tuple(seeds), shards)


def store_filter(
    posts: DataFrame, store: Store, layout: BloomLayout = BloomLayout()
) -> DataFrame:
    """Store a Bloom filter of all hashtags in ``posts`` and return its non-zero bitset words."""
    return _save_filter(
        store, layout, WORDS, build_bloom_filters(hashtag_occurrences(posts), [layout])
    )


def probe_daily_filters(
    posts: DataFrame, store: Store, false_positive_rate: float = 0.01
) -> DataFrame:
    """Store one filter per UTC day and probe each day's tags against the union of earlier filters.

    All filters share one layout, sized for the distinct tags of all days, so they can be merged.
    """
    dated_posts = posts.withColumn("day", utc_day(col("received_at")))
    daily_counts = materialize(hashtag_counts(dated_posts, ["day"]))
    layout = BloomLayout.sized_for(
        daily_counts.select("tag").distinct().count(), false_positive_rate
    )
    bitset_words = _save_filter(
        store, layout, DAILY_WORDS, build_bloom_filters(daily_counts, [layout], ["day"])
    )
    return probe_earlier_periods(daily_counts, bitset_words, load_layout(store), "day")
