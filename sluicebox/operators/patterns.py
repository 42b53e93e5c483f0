"""Ordering, reports, association rules and closed itemsets from a full frequent itemset table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from sluicebox.functions.arrays import format_itemset
from sluicebox.functions.numbers import lookup
from sluicebox.operators.itemsets import with_subsets
from sluicebox.operators.ordering import with_position
from sluicebox.operators.skew import lookup_join
from sluicebox.operators.support import find_containing_baskets
from sluicebox.sources.scratch import materialize


def order_itemsets(itemsets: DataFrame) -> DataFrame:
    """Add ``set_size`` and a row number ``pos``, ordered by size and then lexicographically."""
    return with_position(
        itemsets.withColumn("set_size", size("words")), ["set_size", "words"]
    )


def format_itemset_lines(itemsets: DataFrame) -> DataFrame:
    """Return ``(set_size, itemsets, line)`` per size, with ``line`` formatted ``(a, b), (a, c)``.

    Each line is a single string, so this only suits results small enough to read. For millions of
    itemsets, write the output of ``order_itemsets`` as a table instead.
    """
    sorted_itemsets = sort_array(collect_list("words"))
    return itemsets.groupBy(size("words").alias("set_size")).agg(
        count("*").alias("itemsets"),
        array_join(transform(sorted_itemsets, format_itemset), ", ").alias("line"),
    )


def count_by_threshold(
    itemsets: DataFrame, thresholds: Mapping[int, int], key_column: str
) -> DataFrame:
    """Count the itemsets of each size that meet each support threshold, keyed by ``key_column``."""
    return (
        itemsets.withColumn(key_column, explode(lit(list(thresholds))))
        .withColumn("threshold", lookup(thresholds, col(key_column)).cast("long"))
        .filter("support >= threshold")
        .groupBy(key_column, size("words").alias("set_size"), "threshold")
        .agg(count("*").alias("itemsets"))
    )


def association_rules(
    itemsets: DataFrame, num_baskets: int, min_confidence: float = 0.5
) -> DataFrame:
    """Generate ``antecedent -> consequent`` rules with their support, confidence and lift."""
    rules = with_subsets(itemsets.filter("size(words) > 1")).selectExpr(
        "subset AS antecedent", "word AS consequent", "support"
    )
    antecedents = itemsets.selectExpr(
        "words AS antecedent", "support AS antecedent_support"
    )
    consequents = itemsets.filter("size(words) = 1").select(
        col("words")[0].alias("consequent"),
        (col("support") / num_baskets).alias("share"),
    )
    confident_rules = (
        lookup_join(rules, antecedents, ["antecedent"])
        .withColumn("confidence", col("support") / col("antecedent_support"))
        .filter(col("confidence") >= min_confidence)
    )
    return lookup_join(confident_rules, consequents, ["consequent"]).selectExpr(
        *rules.columns, "confidence", "confidence / share AS lift"
    )


def suggest_words(basket_items: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply ``rules`` to suggest new words for baskets given as distinct ``(review, word)`` rows.

    Each suggestion includes the number of matching ``rules`` and their maximum ``confidence``.
    """
    consequents = collect_list(struct(col("consequent").alias("word"), "confidence"))
    antecedents = rules.groupBy(col("antecedent").alias("words")).agg(
        consequents.alias("outcomes")
    )
    return (
        find_containing_baskets(basket_items, materialize(antecedents))
        .select("review", inline("outcomes"))
        .groupBy("review", "word")
        .agg(count("*").alias("rules"), F.max("confidence").alias("confidence"))
        .join(basket_items, ["review", "word"], "left_anti")
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the itemsets that have no superset with equal support.

    ``is_maximal`` flags those with no frequent superset. Support never increases with itemset size,
    so only supersets with one extra word need to be checked.
    """
    supersets = with_subsets(itemsets).groupBy(col("subset").alias("words"))
    max_superset_support = supersets.agg(F.max("support").alias("superset_support"))
    return (
        itemsets.join(max_superset_support, "words", "left")
        .filter("NOT support <=> superset_support")
        .selectExpr("words", "support", "superset_support IS NULL AS is_maximal")
    )
