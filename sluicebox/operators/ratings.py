"""Cleaning, indexing and summarising of ``(user_id, business_id, stars)`` ratings.

Tables about users and businesses alike are keyed by ``(kind, owner_id)`` and called owner tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from sluicebox.functions.numbers import is_finite
from sluicebox.functions.text import is_non_empty
from sluicebox.operators.ordering import with_group_position
from sluicebox.operators.skew import lookup_join, estimate_key_sizes
from sluicebox.operators.tabular import union_all
from sluicebox.sources.scratch import materialize

PAIR_KEYS = ["user_id", "business_id"]
OWNER_KEYS = ["kind", "owner_id"]
OWNER_KINDS = ("user", "business")


def drop_missing_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a missing ``user_id`` or ``business_id``."""
    return df.filter(is_non_empty(col("user_id")) & is_non_empty(col("business_id")))


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Keep rows that have both ids and a finite ``stars`` value."""
    return drop_missing_ids(df).filter(is_finite(col("stars")))


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs, ignoring rows with missing ids."""
    return drop_missing_ids(df).select(*PAIR_KEYS).distinct()


def clean_ratings(df: DataFrame) -> DataFrame:
    """Drop invalid rows and average duplicates, leaving one rating per pair."""
    return filter_valid_ratings(df).groupBy(*PAIR_KEYS).agg(avg("stars").alias("stars"))


def explode_by_owner(df: DataFrame) -> DataFrame:
    """Unpivot each row into a user row and a business row: ``(kind, owner_id, other_id, ...)``."""
    stack_expr = (
        "stack(2, 'user', user_id, business_id, 'business', business_id, user_id)"
    )
    return df.selectExpr(
        f"{stack_expr} AS (kind, owner_id, other_id)", *df.drop(*PAIR_KEYS).columns
    )


def filter_by_kind(owners: DataFrame, kind: str) -> DataFrame:
    """Filter an owner table to one kind, keyed by ``user_id`` or ``business_id``."""
    filtered = owners.filter(col("kind") == kind).drop("kind")
    return filtered.withColumnRenamed("owner_id", f"{kind}_id")


def rating_counts(owners: DataFrame, kind: str) -> DataFrame:
    """Return the rating count (``rows``) per user or business index, for hot key detection."""
    return filter_by_kind(owners, kind).selectExpr(
        f"idx AS {kind}_id", "ratings AS rows"
    )


def overall_mean(ratings: DataFrame) -> float | None:
    """Return the mean of all ratings, or None if there are none."""
    return ratings.agg(avg("stars")).first()[0]


def owner_means(ratings: DataFrame, kind: str, *extra_cols: str) -> DataFrame:
    """Compute ``rating_means`` for one kind, keeping ``extra_cols`` that depend only on its id."""
    aggregates = [F.count("*").alias("ratings"), avg("stars").alias("mean_stars")]
    grouped = ratings.groupBy(col(f"{kind}_id").alias("owner_id"), *extra_cols).agg(
        *aggregates
    )
    return grouped.select(lit(kind).alias("kind"), "*")


def rating_means(ratings: DataFrame) -> DataFrame:
    """Build an owner table with the count (``ratings``) and ``mean_stars`` of every owner."""
    return union_all(*(owner_means(ratings, kind) for kind in OWNER_KINDS))


def shrunk_mean(count: Column, mean: Column, global_mean: Column) -> Column:
    """Average ``mean`` with ``global_mean`` if ``count`` is 1, as one rating is weak evidence."""
    return when(count == 1, (global_mean + mean) / 2).otherwise(mean)


def shrunk_means(means: DataFrame, global_mean: float | None) -> DataFrame:
    """Add ``shrunk_mean`` to a table that has ``ratings`` and ``mean_stars``."""
    shrunk = shrunk_mean(col("ratings"), col("mean_stars"), lit(global_mean))
    return means.withColumn("shrunk_mean", shrunk)


def rating_histories(ratings: DataFrame, page_size: int = 1000) -> DataFrame:
    """Collect each owner's ratings into pages of ``page_size``, ordered by ``other_id``.

    Only the few multi-page histories need row numbers. These come from a distributed sort, so no
    task ever buffers more than one page of an owner.
    """
    entries = explode_by_owner(ratings)
    multi_page_owners = materialize(
        entries.groupBy(*OWNER_KEYS).count().filter(col("count") > page_size)
    )
    single_page_entries = lookup_join(
        entries, multi_page_owners, OWNER_KEYS, "left_anti"
    ).withColumn("pos", lit(0))
    multi_page_entries = lookup_join(
        entries, multi_page_owners, OWNER_KEYS, "left_semi"
    )
    numbered = with_group_position(
        multi_page_entries, OWNER_KEYS, ["other_id"], start=0
    )
    return (
        union_all(single_page_entries, numbered)
        .groupBy(
            *OWNER_KEYS, expr(f"CAST(pos DIV {page_size} + 1 AS int)").alias("page")
        )
        .agg(sort_array(collect_list(struct("other_id", "stars"))).alias("entries"))
        .selectExpr(
            *OWNER_KEYS,
            "page",
            "entries.other_id AS other_ids",
            "entries.stars AS stars",
        )
    )


def union_with_source(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables, adding a ``source`` column set to ``train`` or ``test``."""
    return union_all(
        train.withColumn("source", lit("train")), test.withColumn("source", lit("test"))
    )


def distinct_keys(df: DataFrame) -> DataFrame:
    """Build an owner table of distinct ids, with ``train_rows`` and ``test_rows`` by ``source``."""
    counts = [
        count_if(col("source") == s).alias(f"{s}_rows") for s in ("train", "test")
    ]
    return (
        explode_by_owner(df)
        .filter(is_non_empty(col("owner_id")))
        .groupBy(*OWNER_KEYS)
        .agg(*counts)
    )


def build_id_dictionary(owners: DataFrame) -> DataFrame:
    """Add a zero-based ``idx`` per kind to an owner table, in code-point order of the ids."""
    return with_group_position(owners, ["kind"], ["owner_id"], "idx", start=0)


def encode_ids(
    df: DataFrame, dictionary: DataFrame, inverse: bool = False
) -> DataFrame:
    """Add ``user_idx`` and ``business_idx``, or decode them back to ids if ``inverse`` is set.

    Rows with a key missing from the dictionary are dropped.
    """
    encoded = df
    for kind in OWNER_KINDS:
        id_mapping = filter_by_kind(dictionary, kind).selectExpr(
            f"{kind}_id", f"idx AS {kind}_idx"
        )
        join_keys = [f"{kind}_idx" if inverse else f"{kind}_id"]
        encoded = lookup_join(
            encoded, id_mapping, join_keys, sizes=estimate_key_sizes(df, join_keys)
        )
    return encoded


def most_rated(ratings: DataFrame, limit: int) -> list[str]:
    """Return the ids of the ``limit`` most rated businesses, breaking ties by lowest id."""
    counts = (
        ratings.groupBy("business_id").count().orderBy(desc("count"), "business_id")
    )
    return [row.business_id for row in counts.take(limit)]


def common_raters(ratings: DataFrame, business_ids: list[str]) -> DataFrame:
    """Return the common raters and their stars for each pair from a short list of businesses."""
    filtered = ratings.filter(col("business_id").isin(business_ids))
    a, b = (
        filtered.selectExpr(
            "user_id", f"business_id AS business_{s}", f"stars AS stars_{s}"
        )
        for s in "ab"
    )
    co_rated = a.join(b, "user_id").filter("business_a < business_b")
    return co_rated.select("business_a", "business_b", "user_id", "stars_a", "stars_b")


def latest_ratings(deliveries: DataFrame) -> DataFrame:
    """Return the ``stars`` and ``line_id`` of the latest record for each pair."""
    return deliveries.groupBy(*PAIR_KEYS).agg(
        max_by("stars", "line_id").alias("stars"), F.max("line_id").alias("line_id")
    )


def merge_ratings(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert incoming ratings into ``existing``, adding ``old_stars`` and ``outcome`` per pair.

    Each stored rating keeps its source ``line_id``, so replaying an older file cannot overwrite a
    newer rating.
    """
    old = existing.selectExpr(
        *PAIR_KEYS, "stars AS old_stars", "line_id AS old_line_id"
    )
    keep_existing = col("line_id").isNull() | (col("line_id") < col("old_line_id"))
    outcome = when(keep_existing, "kept").when(col("old_stars").isNull(), "inserted")
    return old.join(latest_ratings(deliveries), PAIR_KEYS, "full").select(
        *PAIR_KEYS,
        when(keep_existing, col("old_stars")).otherwise(col("stars")).alias("stars"),
        greatest("line_id", "old_line_id").alias("line_id"),
        "old_stars",
        outcome.otherwise("replaced").alias("outcome"),
    )
