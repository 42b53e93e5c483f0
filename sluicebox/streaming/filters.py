"""Bloom filter membership tests for previously seen hashtags in the live feed.

The filter is a table of bit-array words whose size is fixed by the layout. Occurrences are
evaluated in batch order, and by ``arrival_id`` within a batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators import bloom
from sluicebox.operators.bloom import BloomLayout
from sluicebox.operators.posts import (
    TRACKED_TOPICS,
    filter_keywords,
    hashtag_occurrences,
)
from sluicebox.operators.tabular import union_all
from sluicebox.sources.store import AppendTable, Store, Table
from sluicebox.sources.tables import POSTS
from sluicebox.streaming.runner import StreamSpec, run_micro_batches

FILTERS = Table("filters", "filter int, word_index bigint, bits bigint")
VERDICTS = AppendTable(
    "verdicts",
    "arrival_id bigint, tag_pos int, tag string, shard int, predicted boolean, "
    "predicted_small boolean",
)
AUDITS = AppendTable(
    "audits",
    "occurrences bigint, distinct_tags bigint, correct bigint, incorrect bigint, "
    "false_negatives bigint, error_ratio double, fp_rate double",
)
AUDIT_COUNT_COLUMNS = ("occurrences", "distinct_tags", "incorrect", "false_negatives")


def _insert_tags(
    filters: DataFrame, tags: DataFrame, layouts: Mapping[str, BloomLayout]
) -> DataFrame:
    return bloom.merge_filters(
        union_all(filters, bloom.build_bloom_filters(tags, list(layouts.values())))
    )


def start_bloom_verdicts(
    spark: SparkSession,
    spec: StreamSpec,
    bits: int = 1_000_000,
    small_bits: int = 4_096,
    shards: int = 16,
) -> StreamingQuery:
    """Flag each hashtag as probably seen or definitely new, using a standard and a small filter."""
    standard, small = (BloomLayout(size, shards=shards) for size in (bits, small_bits))
    layouts = {"predicted": standard, "predicted_small": small}

    def process_batch(batch: DataFrame, store: Store) -> None:
        filters = store.read(FILTERS)
        predictions = bloom.bloom_seen_before(batch, layouts, filters)
        predictions = predictions.withColumn("shard", standard.shard(col("tag")))
        store.write_all(
            {VERDICTS: predictions, FILTERS: _insert_tags(filters, batch, layouts)}
        )

    return run_micro_batches(
        hashtag_occurrences(spec.read(spark, POSTS), "arrival_id"), spec, process_batch
    )


def _compute_audit_totals(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        *[f"nvl(sum({name}), 0) AS {name}" for name in AUDIT_COUNT_COLUMNS]
    ).selectExpr(
        "occurrences",
        "distinct_tags",
        "occurrences - incorrect AS correct",
        "incorrect",
        "false_negatives",
        "try_divide(incorrect, occurrences) AS error_ratio",
        "try_divide(incorrect, distinct_tags) AS fp_rate",
    )


def start_bloom_audit(
    spark: SparkSession,
    spec: StreamSpec,
    bits: int = 1_000_000,
    topics: Sequence[str] = TRACKED_TOPICS,
) -> StreamingQuery:
    """Compare a filter's predictions with ground truth and write running totals after each batch.

    The ground truth is an exact count per tag in Spark's state store: a tag is new if all its
    occurrences so far are in the current batch. Unlike the filter, that state grows with the
    number of distinct tags.
    """
    layouts = {"predicted": BloomLayout(bits)}

    def process_batch(batch: DataFrame, store: Store) -> None:
        filters = store.read(FILTERS)
        totals = batch.filter("total IS NOT NULL").select("tag", "total")
        first_occurrences = bloom.first_occurrences(batch.filter("total IS NULL"))
        # All three tables have a row per tag, so none is worth broadcasting through the driver.
        outcomes = (
            first_occurrences.join(totals.hint("merge"), "tag")
            .join(
                bloom.probe_first_occurrences(first_occurrences, layouts, filters).hint(
                    "merge"
                ),
                "first",
            )
            .withColumn("seen_before", col("total") > col("occurrences"))
            .selectExpr(
                "occurrences",
                "int(NOT seen_before) AS distinct_tags",
                "int(predicted != seen_before) AS incorrect",
                "int(seen_before AND NOT predicted) AS false_negatives",
            )
        )
        audit = _compute_audit_totals(union_all(store.last_part(AUDITS), outcomes))
        store.write_all(
            {AUDITS: audit, FILTERS: _insert_tags(filters, totals, layouts)}
        )

    tags = hashtag_occurrences(
        filter_keywords(spec.read(spark, POSTS), topics), "arrival_id"
    )
    running_counts = tags.groupBy("tag").agg(count("*").alias("total"))
    return run_micro_batches(union_all(tags, running_counts), spec, process_batch)


def read_latest_audit(store: Store) -> DataFrame:
    """Return the latest audit as a single row. All counts are zero before the first hashtag."""
    return _compute_audit_totals(store.last_part(AUDITS))
