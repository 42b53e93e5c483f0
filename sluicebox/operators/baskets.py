"""Baskets: the set of distinct words of each review, built from ``(review, word)`` pairs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, sort_array

from sluicebox.functions.hashing import uniform_draw
from sluicebox.functions.text import is_non_empty
from sluicebox.operators.skew import lookup_join
from sluicebox.operators.tabular import count_by
from sluicebox.sources.scratch import materialize


@dataclass(frozen=True)
class RelativeSupport:
    """A support threshold given as a percentage of the baskets, with an absolute minimum."""

    percent: int | Fraction = 1
    minimum: int = 10

    def of(self, num_baskets: int) -> int:
        """Return the absolute threshold for ``num_baskets``, rounded up in exact arithmetic."""
        return max(self.minimum, math.ceil(Fraction(self.percent * num_baskets, 100)))


def filter_valid_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the pairs whose ``review`` and ``word`` are both non-empty."""
    return pairs.filter(is_non_empty(col("review")) & is_non_empty(col("word")))


def count_baskets(pairs: DataFrame) -> int:
    """Count the distinct reviews that have at least one word."""
    return filter_valid_pairs(pairs).select("review").distinct().count()


def build_baskets(pairs: DataFrame) -> DataFrame:
    """Return ``(review, words)`` with each review's distinct words in code-point order."""
    words = sort_array(collect_set("word")).alias("words")
    return filter_valid_pairs(pairs).groupBy("review").agg(words)


def extract_itemset_words(itemsets: DataFrame) -> DataFrame:
    """Return each distinct ``word`` and a copy, ``wanted``, that is null if a left join misses."""
    words = itemsets.select(explode("words").alias("word")).distinct()
    return words.withColumn("wanted", col("word"))


def build_counting_baskets(pairs: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Build every basket, keeping only the words in ``itemsets`` to bound its size."""
    joined = lookup_join(
        filter_valid_pairs(pairs), extract_itemset_words(itemsets), ["word"], "left"
    )
    return joined.groupBy("review").agg(collect_set("wanted").alias("words"))


def build_mining_baskets(
    pairs: DataFrame, min_support: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build and materialize baskets, pruning words too rare to be in a frequent itemset.

    A word's row count is an upper bound on its support and needs no deduplication. At most
    rows / ``min_support`` words remain, so baskets stay small even if one review dominates.
    """
    pairs = filter_valid_pairs(pairs)
    candidates = materialize(
        pairs.groupBy("word").count().filter(col("count") >= min_support)
    )
    pruned = lookup_join(pairs, candidates, ["word"], "left_semi")
    return materialize(
        pruned.groupBy(*group_cols, "review").agg(collect_set("word").alias("words"))
    )


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one row per ``word``."""
    return baskets.withColumn("word", explode("words")).drop("words")


def frequent_items(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return ``(word, support)`` for the words that appear in at least ``min_support`` baskets."""
    return count_by(explode_baskets(baskets), "word", "support").filter(
        col("support") >= min_support
    )


def sample_baskets(pairs: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Return the pairs of a uniform, deterministic sample of whole baskets."""
    return pairs.filter(uniform_draw(seed, col("review")) <= fraction)
