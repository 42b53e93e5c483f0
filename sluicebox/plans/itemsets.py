"""Frequent itemset queries on words that co-occur in reviews.

Unless stated otherwise, minimum support is 1% of baskets or 10 baskets, whichever is greater.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from sluicebox.functions.arrays import format_itemset
from sluicebox.jobs.itemsets import (
    write_basket_recommendations,
    count_watchlist_support,
    estimate,
    mine_frequent_itemsets,
    refresh_itemsets,
    store_itemsets,
    store_rules,
)
from sluicebox.operators import baskets, itemsets, patterns
from sluicebox.operators.baskets import RelativeSupport, count_baskets
from sluicebox.sources.scratch import materialize, new_scratch_path
from sluicebox.sources.store import create_scratch_store
from sluicebox.sources.tables import read_table

SUPPORT = RelativeSupport()
PAIR_SUPPORT = RelativeSupport(Fraction(1, 10))
CHUNKS = 4
CHUNKED_SUPPORT = RelativeSupport(minimum=40)
SWEPT_PERCENTS = (1, 2, 5, 10)


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_words")


def _mine_frequent_itemsets(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    """Return the frequent itemsets and the total basket count."""
    pairs = _pairs(spark, data_dir)
    num_baskets = count_baskets(pairs)
    return mine_frequent_itemsets(pairs, SUPPORT.of(num_baskets)), num_baskets


def review_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket per review containing all of its distinct words."""
    return baskets.build_baskets(_pairs(spark, data_dir)).withColumn(
        "basket_size", size("words")
    )


def frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent words with their absolute and relative support."""
    pairs = _pairs(spark, data_dir)
    num_baskets = count_baskets(pairs)
    min_support = SUPPORT.of(num_baskets)
    words = baskets.frequent_items(
        baskets.build_mining_baskets(pairs, min_support), min_support
    )
    return words.withColumn("share", col("support") / num_baskets)


def frequent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine word pairs at 0.1% minimum support, which is too costly for mining all itemset sizes."""
    pairs = _pairs(spark, data_dir)
    min_support = PAIR_SUPPORT.of(count_baskets(pairs))
    return itemsets.frequent_pairs(
        baskets.build_mining_baskets(pairs, min_support), min_support
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of all sizes with their support, numbered in report order."""
    frequent_df, _ = _mine_frequent_itemsets(spark, data_dir)
    return patterns.order_itemsets(frequent_df).select(
        "pos", "words", "set_size", "support"
    )


def levelwise_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets level-wise, which suits thresholds that yield very large results."""
    pairs = _pairs(spark, data_dir)
    min_support = SUPPORT.of(count_baskets(pairs))
    return itemsets.levelwise_itemsets(
        baskets.build_mining_baskets(pairs, min_support), min_support
    )


def chunked_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine locally frequent itemsets in four chunks (SON) and flag the globally frequent ones."""
    pairs = _pairs(spark, data_dir)
    min_support = CHUNKED_SUPPORT.of(count_baskets(pairs))
    mining_baskets = baskets.build_mining_baskets(pairs, min_support // CHUNKS)
    return itemsets.son_itemsets(mining_baskets, min_support, CHUNKS)


def itemset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate level-wise candidates from unions of frequent itemsets and flag the frequent ones."""
    frequent_df = materialize(_mine_frequent_itemsets(spark, data_dir)[0])
    candidates = itemsets.generate_candidates(frequent_df).join(
        frequent_df, "words", "left"
    )
    return candidates.selectExpr(
        "words",
        "size(words) AS set_size",
        "frequent_subsets",
        "isnotnull(support) AS is_frequent",
    )


def watched_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the support of each watchlist itemset, including infrequent ones."""
    watchlist = read_table(spark, data_dir, "watched_itemsets")
    return count_watchlist_support(_pairs(spark, data_dir), watchlist).select(
        "set_id",
        format_itemset(col("words")).alias("itemset"),
        size("words").alias("set_size"),
        "support",
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules with a single-word consequent and at least 50% confidence."""
    frequent_df, num_baskets = _mine_frequent_itemsets(spark, data_dir)
    return patterns.association_rules(materialize(frequent_df), num_baskets)


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets and flag the maximal ones.

    The support of every frequent itemset can be derived from the closed itemsets.
    """
    frequent_df, _ = _mine_frequent_itemsets(spark, data_dir)
    return patterns.closed_itemsets(materialize(frequent_df))


def itemset_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count itemsets by size and support threshold, mining only once at the lowest threshold."""
    pairs = _pairs(spark, data_dir)
    num_baskets = count_baskets(pairs)
    thresholds = {
        percent: RelativeSupport(percent).of(num_baskets) for percent in SWEPT_PERCENTS
    }
    frequent_df = mine_frequent_itemsets(pairs, min(thresholds.values()))
    return patterns.count_by_threshold(frequent_df, thresholds, "support_percent")


def frequent_itemsets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets from a bounded-size sample of complete baskets."""
    pairs = _pairs(spark, data_dir)
    min_support = SUPPORT.of(count_baskets(pairs))
    return estimate(pairs, min_support).withColumn(
        "threshold", lit(min_support).cast("long")
    )


def frequent_itemsets_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming lines and report which itemsets are still, newly or no longer frequent."""
    store = create_scratch_store(spark, "itemsets")
    store_itemsets(_pairs(spark, data_dir), store, SUPPORT)
    return refresh_itemsets(read_table(spark, data_dir, "basket_lines"), store, SUPPORT)


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend additional words for each incoming review using saved association rules."""
    pairs = _pairs(spark, data_dir)
    store = create_scratch_store(spark, "rules")
    store_rules(pairs, store, SUPPORT)
    lines = read_table(spark, data_dir, "basket_lines")
    return write_basket_recommendations(
        lines, pairs, store, new_scratch_path(spark, "suggestions")
    )
