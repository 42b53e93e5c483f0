"""Keyword filters, hashtag statistics and sample reports for a feed with one row per delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nvl2,
    posexplode,
    when,
    xxhash64,
)

from sluicebox.functions.periods import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_index,
    period_start,
)
from sluicebox.functions.text import extract_hashtags, mentions, text_length
from sluicebox.operators.ordering import cumulative_merge, top_k, with_running_totals
from sluicebox.operators.sampling import sample_exact
from sluicebox.operators.skew import lookup_join
from sluicebox.operators.tabular import union_all, with_overall_aggregates
from sluicebox.sources.scratch import literal_table, materialize

# All tracked topics, and the subset used for reservoir sampling.
TRACKED_TOPICS = ("anime", "manga", "cartoons", "tv", "books")
SAMPLED_TOPICS = ("anime", "manga", "cartoons")

RESERVOIR_SIZE = 100
RESERVOIR_SEED = 42
TOP_TAG_COUNT = 5
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error under 1%.
SKETCH_PRECISION = 14


def filter_keywords(
    posts: DataFrame, keywords: Sequence[str] = TRACKED_TOPICS
) -> DataFrame:
    """Return the deliveries whose text contains any of ``keywords`` as a whole word."""
    return posts.filter(mentions(col("text"), keywords))


def with_text_hashtags(posts: DataFrame) -> DataFrame:
    """Fill null ``hashtags`` from the text, and set ``source`` to ``feed`` or ``text``."""
    return posts.withColumns(
        {
            "source": nvl2("hashtags", lit("feed"), lit("text")),
            "hashtags": coalesce("hashtags", extract_hashtags(col("text"))),
        }
    )


def hashtag_occurrences(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode non-null hashtags into rows of ``columns``, a one-based ``tag_pos`` and ``tag``."""
    tags = posexplode(array_compact("hashtags")).alias("tag_pos", "tag")
    return posts.select(*columns, tags).withColumn("tag_pos", col("tag_pos") + 1)


def hashtag_counts(posts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Count the ``occurrences`` of each tag, overall or per group."""
    occurrences = posts.select(*group, explode("hashtags").alias("tag")).filter(
        "tag IS NOT NULL"
    )
    return occurrences.groupBy(*group, "tag").agg(count("*").alias("occurrences"))


def top_k_by_occurrences(
    counts: DataFrame, k: int = TOP_TAG_COUNT, group: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent tags from ``hashtag_counts``, breaking ties by code point."""
    return top_k(counts, [desc("occurrences"), "tag"], k, group)


def top_hashtags(posts: DataFrame, k: int = TOP_TAG_COUNT) -> DataFrame:
    """Return ``(pos, tag, occurrences)`` for the ``k`` most frequent tags."""
    return top_k_by_occurrences(hashtag_counts(posts), k).select(
        "pos", "tag", "occurrences"
    )


def daily_distinct_tags(posts: DataFrame) -> DataFrame:
    """Count ``occurrences`` and estimate daily and cumulative distinct tags for each UTC day."""
    tags = hashtag_occurrences(
        posts, period_index(col("received_at"), SECONDS_PER_DAY).alias("day")
    )
    sketch = hll_sketch_agg(xxhash64("tag"), SKETCH_PRECISION).alias("sketch")
    daily_sketches = materialize(
        tags.groupBy("day").agg(count("*").alias("occurrences"), sketch)
    )

    def merge_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
        return sketches.groupBy(*keys).agg(hll_union_agg("sketch").alias("sketch"))

    cumulative_sketches = cumulative_merge(
        daily_sketches, "day", merge_sketches
    ).withColumnRenamed("sketch", "so_far")
    return daily_sketches.join(cumulative_sketches, "day").select(
        date_from_unix_date(col("day").cast("int")).alias("day"),
        "occurrences",
        hll_sketch_estimate("sketch").alias("day_tags"),
        hll_sketch_estimate("so_far").alias("tags_so_far"),
    )


def sample_distinct_posts(
    posts: DataFrame, size: int = RESERVOIR_SIZE, seed: int = RESERVOIR_SEED
) -> DataFrame:
    """Sample deduplicated posts, returning the first delivery of each with its ``pos``.

    Redeliveries do not increase a post's sampling probability. Only ids are shuffled; the other
    columns are joined back for the sampled rows.
    """
    first_deliveries = posts.groupBy("post_id").agg(
        F.min("arrival_id").alias("arrival_id")
    )
    sampled_ids = sample_exact(first_deliveries, "post_id", size, seed).drop("post_id")
    return lookup_join(posts, sampled_ids, ["arrival_id"])


def reservoir_sample(
    posts: DataFrame,
    previous_sample: DataFrame | None = None,
    size: int = RESERVOIR_SIZE,
    seed: int = RESERVOIR_SEED,
    group: Sequence[str] = (),
) -> DataFrame:
    """Sample deliveries overall or per group, adding ``pos`` and the total number ``seen``.

    If ``previous_sample`` is given, the result covers both the earlier and the new deliveries.
    """
    candidates = posts.withColumn("seen", lit(1))
    if previous_sample is not None:
        previous_rows = previous_sample.withColumn(
            "seen", when(col("pos") == 1, col("seen"))
        ).drop("pos")
        candidates = union_all(candidates, previous_rows)
    sample = sample_exact(candidates.drop("seen"), "arrival_id", size, seed, group)
    totals = candidates.groupBy(*group).agg(F.sum("seen").alias("seen"))
    # Each window partition is small: just the group's sample and one row with its total.
    seen = F.max("seen").over(Window.partitionBy(*group))
    return union_all(sample, totals).withColumn("seen", seen).filter("pos IS NOT NULL")


def with_length(posts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``length``, which is all that a sample report needs."""
    return posts.withColumn("length", text_length(col("text"))).drop("text")


def reservoir_report(
    sample: DataFrame, group: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Summarise samples with the given ``aggregates``, ``avg_length`` and the five ``top_tags``.

    ``top_tags`` entries are formatted as ``tag:count``; ``hot_tags`` lists them without counts.
    """
    tags = flatten(collect_list("hashtags")).alias("tag")
    summary = sample.groupBy(*group).agg(
        *aggregates, avg("length").alias("avg_length"), tags
    )
    summary_columns = summary.drop("tag").columns
    tag_counts = (
        summary.withColumn("tag", explode_outer("tag"))
        .groupBy(*summary.columns)
        .count()
    )
    ranked_tags_expr = "sort_array(collect_list(struct(-count, tag, count)) FILTER (WHERE tag IS NOT NULL))"
    return (
        tag_counts.groupBy(*summary_columns)
        .agg(F.slice(expr(ranked_tags_expr), 1, TOP_TAG_COUNT).alias("hot"))
        .withColumn("top_tags", expr("transform(hot, t -> t.tag || ':' || t.count)"))
        .select(*summary_columns, "top_tags", col("hot.tag").alias("hot_tags"))
    )


def reservoir_history(
    posts: DataFrame, size: int = RESERVOIR_SIZE, seed: int = RESERVOIR_SEED
) -> DataFrame:
    """Compute the reservoir report as of the end of each hour, without iterating over the hours."""

    def sample_per_group(df: DataFrame, keys: list[str]) -> DataFrame:
        return sample_exact(df, "arrival_id", size, seed, keys)

    hour = period_index(col("received_at"), SECONDS_PER_HOUR)
    deliveries = with_length(
        posts.select(hour.alias("hour"), "arrival_id", "hashtags", "text")
    )
    hourly_samples = materialize(
        sample_per_group(deliveries, ["hour"]).withColumn("received_in", col("hour"))
    )
    new_entry_count = (
        count_if(col("received_in") == col("hour")).cast("int").alias("entered")
    )
    reports = reservoir_report(
        cumulative_merge(hourly_samples, "hour", sample_per_group),
        ["hour"],
        new_entry_count,
    )
    hourly_counts = deliveries.groupBy("hour").count()
    cumulative_counts = with_running_totals(
        hourly_counts, ["hour"], {"seen": col("count")}
    )
    hour_start = period_start(col("hour"), SECONDS_PER_HOUR).alias("hour_start")
    return reports.join(cumulative_counts, "hour").select(
        hour_start, "seen", "entered", "top_tags", "avg_length"
    )


def audit_sample_sizes(
    posts: DataFrame, sizes: Sequence[int], seed: int = RESERVOIR_SEED
) -> DataFrame:
    """Compare each sample size's report with the full feed on top-tag ``hits`` and mean length."""
    feed = with_length(posts.select("arrival_id", "hashtags", "text"))
    largest_sample = sample_exact(feed, "arrival_id", max(sizes), seed)
    # The placeholder row at position 0 ensures a report for every size, even if the feed is empty.
    samples = (
        union_all(largest_sample, literal_table(posts.sparkSession, [(0,)], "pos int"))
        .withColumn("sample_size", explode(lit(list(sizes))))
        .filter("pos <= sample_size")
    )
    sampled_count = count("arrival_id").alias("sampled")
    true_top_tags = top_hashtags(feed).agg(collect_list("tag")).scalar()
    return reservoir_report(samples, ["sample_size"], sampled_count).select(
        "sample_size",
        "sampled",
        "top_tags",
        F.size(array_intersect("hot_tags", true_top_tags)).alias("hits"),
        "avg_length",
        feed.agg(avg("length")).scalar().alias("true_avg_length"),
    )


def merge_heavy_hitters(
    summary: DataFrame, counts: DataFrame, num_counters: int
) -> DataFrame:
    """Merge exact ``(tag, occurrences)`` counts into a summary of at most ``num_counters`` tags.

    The largest evicted count is subtracted from each retained count, so counts are underestimated
    by at most 1 / (num_counters + 1) of all occurrences (Misra and Gries, 1982; Agarwal et al.,
    2012).
    """
    merged_counts = (
        union_all(summary, counts)
        .groupBy("tag")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    decrement = expr(f"max(IF(pos > {num_counters}, occurrences, 0)) AS cut")
    top_counts = with_overall_aggregates(
        top_k_by_occurrences(merged_counts, num_counters + 1), decrement
    )
    return top_counts.selectExpr("tag", "occurrences - cut AS occurrences").filter(
        "occurrences > 0"
    )
