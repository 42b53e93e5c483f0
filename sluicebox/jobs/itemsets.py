"""Frequent itemset and association rule mining on the words in reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lit,
    pmod,
    when,
)

from sluicebox.functions.arrays import to_itemset
from sluicebox.operators.baskets import (
    RelativeSupport,
    explode_baskets,
    build_counting_baskets,
    build_mining_baskets,
    count_baskets,
    sample_baskets,
    filter_valid_pairs,
)
from sluicebox.operators.itemsets import frequent_itemsets, itemsets_by_part
from sluicebox.operators.patterns import (
    association_rules,
    format_itemset_lines,
    suggest_words,
)
from sluicebox.operators.skew import HotKeys, lookup_join, estimate_key_sizes
from sluicebox.operators.support import count_support
from sluicebox.operators.tabular import union_all
from sluicebox.sources.lines import BASKET_LINE_FORMAT
from sluicebox.sources.readers import read_basket_pairs
from sluicebox.sources.scratch import materialize
from sluicebox.sources.store import AppendTable, Store, Table
from sluicebox.sources.writers import write_itemsets

# A review's basket is the union of its rows. This keeps updates append-only and lets a basket
# that is too large for one task be split across rows.
BASKETS = AppendTable("baskets", "review string, words array<string>")
FREQUENT_SETS = Table("frequent_sets", "words array<string>, support bigint")
RULES = Table(
    "rules",
    "antecedent array<string>, consequent string, support bigint, confidence double, lift double",
)

OLD, NEW = 0, 1
# Expected sample support of an itemset at the threshold; a 25% error is six standard deviations.
SAMPLED_SUPPORT = 800


def mine_frequent_itemsets(pairs: DataFrame, support: int) -> DataFrame:
    """Return ``(words, support)`` for every itemset that occurs in at least ``support`` reviews."""
    return frequent_itemsets(build_mining_baskets(pairs, support), support)


def estimate(pairs: DataFrame, support: int) -> DataFrame:
    """Return ``(words, estimated_support)`` from a basket sample sized by ``SAMPLED_SUPPORT``."""
    sampled_support = min(support, SAMPLED_SUPPORT)
    sampled_itemsets = mine_frequent_itemsets(
        sample_baskets(pairs, sampled_support / support), sampled_support
    )
    scaled_support = col("support").cast("double") * support / sampled_support
    return sampled_itemsets.select("words", scaled_support.alias("estimated_support"))


def count_watchlist_support(pairs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Normalize the ``words`` of each watchlist itemset and add its exact ``support``."""
    normalized = watchlist.withColumn("words", to_itemset(col("words")))
    candidates = normalized.select("words").distinct()
    support_counts = count_support(
        build_counting_baskets(pairs, candidates), candidates
    ).drop("part")
    return normalized.join(support_counts, "words", "left").fillna(0, "support")


def report_itemsets(
    spark: SparkSession,
    input_path: str,
    support: int,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Mine headerless ``review,word`` files and write one line of frequent itemsets per size.

    Malformed lines are skipped, or fail the job if ``strict`` is set.
    """
    pairs = materialize(read_basket_pairs(spark, input_path, strict))
    lines = materialize(format_itemset_lines(mine_frequent_itemsets(pairs, support)))
    write_itemsets(lines, output_path)
    return lines


def _append_new_words(pairs: DataFrame, store: Store) -> DataFrame:
    pairs = filter_valid_pairs(pairs).select("review", "word")
    existing_pairs = explode_baskets(store.read(BASKETS, pairs.select("review")))
    new_pairs = pairs.join(existing_pairs, pairs.columns, "left_anti")
    hot_keys = HotKeys(estimate_key_sizes(pairs, ["review"]), ["review"])
    salted_groups = hot_keys.with_splits(new_pairs).groupBy(
        "review", pmod(F.hash("word"), "_splits")
    )
    return store.write(BASKETS, salted_groups.agg(collect_set("word").alias("words")))


def store_itemsets(
    pairs: DataFrame, store: Store, support: RelativeSupport = RelativeSupport()
) -> DataFrame:
    """Append ``(review, word)`` pairs to the stored baskets and save their frequent itemsets."""
    with store.commit():
        baskets = store.read(BASKETS).union(_append_new_words(pairs, store))
        threshold = support.of(baskets.select("review").distinct().count())
        return store.write(
            FREQUENT_SETS, mine_frequent_itemsets(explode_baskets(baskets), threshold)
        )


def _count_support_before_and_after(
    old_baskets: DataFrame,
    added_baskets: DataFrame,
    old_itemsets: DataFrame,
    threshold: int,
) -> DataFrame:
    """Mine the merged baskets and count pre- and post-merge support of new and old itemsets."""
    (min_old_support,) = old_itemsets.agg(F.min("support")).first()
    combined = union_all(
        old_baskets.withColumn("state", lit(OLD)),
        added_baskets.withColumn("state", lit(NEW)),
    )
    partial_baskets = build_mining_baskets(
        explode_baskets(combined),
        min(min_old_support or threshold, threshold),
        ["state"],
    )
    merged_baskets = partial_baskets.groupBy("review").agg(
        flatten(collect_list("words")).alias("words")
    )
    snapshots = union_all(
        partial_baskets.filter(col("state") == OLD), materialize(merged_baskets)
    ).fillna(NEW, "state")
    return itemsets_by_part(
        snapshots, col("state"), {NEW: threshold}, also=[old_itemsets]
    )


def refresh_itemsets(
    lines: DataFrame, store: Store, support: RelativeSupport = RelativeSupport()
) -> DataFrame:
    """Merge ``review,word`` lines into the baskets and replace the frequent itemsets in one commit.

    Words already in a basket are skipped, so the merge is idempotent. Returns each itemset with
    its status (``kept``, ``gained`` or ``lost``) and its exact support before and after the merge.
    """
    old_baskets = store.read(BASKETS)
    old_itemsets = store.read(FREQUENT_SETS)
    with store.commit():
        added_baskets = _append_new_words(BASKET_LINE_FORMAT.valid_rows(lines), store)
        threshold = support.of(
            old_baskets.union(added_baskets).select("review").distinct().count()
        )
        support_counts = materialize(
            _count_support_before_and_after(
                old_baskets, added_baskets, old_itemsets, threshold
            )
            .groupBy("words")
            .agg(
                expr(f"sum(IF(part = {OLD}, support, 0)) AS old_support"),
                expr(f"sum(IF(part = {NEW}, support, 0)) AS new_support"),
            )
        )
        is_frequent = col("new_support") >= threshold
        frequent = support_counts.filter(is_frequent).withColumnRenamed(
            "new_support", "support"
        )
        store.write(FREQUENT_SETS, frequent)

    was_frequent = col("support").isNotNull()
    status = when(~is_frequent, "lost").when(was_frequent, "kept").otherwise("gained")
    comparison = support_counts.join(old_itemsets, "words", "left").filter(
        was_frequent | is_frequent
    )
    return comparison.select(*support_counts.columns, status.alias("status"))


def store_rules(
    pairs: DataFrame,
    store: Store,
    support: RelativeSupport = RelativeSupport(),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules from ``(review, word)`` pairs and save them to ``store``."""
    num_baskets = count_baskets(pairs)
    frequent = materialize(mine_frequent_itemsets(pairs, support.of(num_baskets)))
    return store.save(RULES, association_rules(frequent, num_baskets, min_confidence))


def write_basket_recommendations(
    lines: DataFrame, existing_pairs: DataFrame, store: Store, output_path: str
) -> DataFrame:
    """Recommend words for each incoming review using the stored rules and write them to Parquet.

    A review's basket combines its incoming ``review,word`` lines and its ``existing_pairs`` rows.
    """
    incoming_pairs = materialize(
        BASKET_LINE_FORMAT.valid_rows(lines).select("review", "word").distinct()
    )
    reviews = materialize(incoming_pairs.select("review").distinct())
    matched_pairs = lookup_join(
        filter_valid_pairs(existing_pairs), reviews, ["review"], "left_semi"
    )
    merged_pairs = materialize(
        incoming_pairs.union(matched_pairs.select("review", "word")).distinct()
    )
    suggestions = suggest_words(merged_pairs, store.read(RULES))
    suggestions.write.parquet(output_path)
    return store.spark.read.schema(suggestions.schema).parquet(output_path)
