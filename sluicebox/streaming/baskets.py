"""Incremental support counts for watched itemsets over a stream of growing baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sluicebox.functions.arrays import to_itemset
from sluicebox.operators.baskets import extract_itemset_words
from sluicebox.operators.support import count_support
from sluicebox.operators.tabular import union_all
from sluicebox.session import fits_broadcast
from sluicebox.sources import tables
from sluicebox.sources.lines import BASKET_LINE_FORMAT
from sluicebox.sources.scratch import literal_table, materialize
from sluicebox.sources.store import Store, Table
from sluicebox.streaming.runner import StreamSpec, run_micro_batches

# The empty itemset is always counted; its support is the number of baskets.
SUPPORTS = Table("supports", "words array<string>, support bigint")
WORD_SALT_BUCKETS = 16


def _read_watch_list(spark: SparkSession, path: str) -> DataFrame:
    watch_list = spark.read.schema(tables.WATCH_LIST).parquet(path)
    return watch_list.withColumn("words", to_itemset(col("words")))


def _join_watched_words(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Left-join ``pairs`` to the watched ``words``, broadcasting them if they fit.

    Otherwise every join key is salted, because a stream cannot be sampled for skewed keys.
    """
    if fits_broadcast(words):
        return pairs.join(broadcast(words), "word", "left")
    replicated = words.withColumn(
        "salt", expr(f"explode(sequence(0L, {WORD_SALT_BUCKETS - 1}L))")
    )
    salted = pairs.withColumn("salt", pmod(xxhash64("line_id"), lit(WORD_SALT_BUCKETS)))
    return salted.join(replicated, ["word", "salt"], "left")


def _aggregate_baskets(pairs: DataFrame) -> DataFrame:
    """Return a stream of updated baskets, running line counts and negated counts for this batch.

    Summing the counts gives the line count of previous batches, which identifies the new words.
    """
    baskets = pairs.groupBy("review").agg(
        collect_set("word").alias("words"), count("*").alias("review_lines")
    )
    word_counts = pairs.groupBy("review", "word").agg(count("*").alias("word_lines"))
    negated_counts = pairs.selectExpr("*", "-1L AS review_lines", "-1L AS word_lines")
    return union_all(baskets, word_counts, negated_counts)


def _build_basket_changelog(batch: DataFrame) -> DataFrame:
    """Return each updated basket's new state (``sign`` 1) and any previous state (``sign`` -1)."""
    sums = [F.sum(name).alias(name) for name in ("word_lines", "review_lines")]
    new_words = collect_list(when(col("word_lines") == 0, col("word")))
    previous_words = when(
        F.sum("review_lines") > 0, array_except(F.max("words"), new_words)
    )
    return (
        batch.groupBy("review", "word")
        .agg(*sums, F.max("words").alias("words"))
        .groupBy("review")
        .agg(F.max("words").alias("after"), previous_words.alias("before"))
        .selectExpr("stack(2, 1, after, -1, before) AS (sign, words)")
        .filter("words IS NOT NULL")
    )


def start_watched_support(
    spark: SparkSession, spec: StreamSpec, watch_path: str
) -> StreamingQuery:
    """Count the baskets that contain each itemset in the static watch list at ``watch_path``.

    Spark's state store keeps each review's watched words. A batch counts only the baskets that it
    updates, before and after the update, and adds the delta to the stored support counts.
    """
    empty_set = literal_table(spark, [([],)], "words array<string>")
    itemsets = materialize(
        _read_watch_list(spark, watch_path).select("words").union(empty_set).distinct()
    )

    def process_batch(batch: DataFrame, store: Store) -> None:
        counts = count_support(_build_basket_changelog(batch), itemsets, col("sign"))
        deltas = counts.selectExpr("words", "part * support AS support")
        supports = union_all(store.read(SUPPORTS), deltas).groupBy("words")
        store.write(SUPPORTS, supports.agg(F.sum("support").alias("support")))

    pairs = BASKET_LINE_FORMAT.valid_rows(spec.read(spark, tables.LINES))
    joined = _join_watched_words(pairs, materialize(extract_itemset_words(itemsets)))
    watched_pairs = joined.selectExpr("review", "wanted AS word")
    return run_micro_batches(_aggregate_baskets(watched_pairs), spec, process_batch)


def read_watched_supports(store: Store, watch_path: str) -> DataFrame:
    """Return ``(set_id, support, baskets)`` for every entry of the watch list."""
    supports = store.read(SUPPORTS)
    basket_count = (
        supports.filter("size(words) = 0").selectExpr("nvl(sum(support), 0)").scalar()
    )
    joined = _read_watch_list(store.spark, watch_path).join(supports, "words", "left")
    return joined.select("set_id", "support", basket_count.alias("baskets")).fillna(
        0, "support"
    )
