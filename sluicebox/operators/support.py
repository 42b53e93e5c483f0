"""Exact support counting: the number of baskets that contain each itemset."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from sluicebox.functions.arrays import is_subset
from sluicebox.operators.baskets import explode_baskets
from sluicebox.operators.skew import TILE_SIDE, lookup_join, estimate_key_sizes
from sluicebox.sources.scratch import broadcast, materialize

# Itemsets within both limits are broadcast and counted with bitmaps; otherwise a join is used.
MAX_BROADCAST_SETS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
# Number of baskets and itemsets per vectorized operation, which bounds task memory.
BASKETS_PER_BITMAP = 8192
SETS_PER_STEP = 2048


class _BitmapCounter:
    """Counts itemset support in a batch of baskets by intersecting per-word basket bitmaps."""

    def __init__(self, itemsets: pa.ListArray):
        self.itemsets = itemsets
        encoded = itemsets.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        sizes = itemsets.value_lengths().to_numpy()
        offsets = np.cumsum(sizes) - sizes
        self.steps = []
        for size in np.unique(sizes):
            same_size_rows = np.flatnonzero(sizes == size)
            for rows in np.array_split(
                same_size_rows, len(same_size_rows) // SETS_PER_STEP + 1
            ):
                self.steps.append(
                    (rows, codes[offsets[rows] + np.arange(size)[:, None]])
                )

    def count(self, baskets: pa.ListArray) -> np.ndarray:
        codes = pc.index_in(baskets.flatten(), self.vocabulary)
        basket_indices = (
            pc.list_parent_indices(baskets).filter(codes.is_valid()).to_numpy()
        )
        codes = codes.drop_null().to_numpy()
        # Words missing from this batch share the all-zero bitmap in slot 0.
        present = np.bincount(codes, minlength=len(self.vocabulary)) > 0
        slots = np.cumsum(present) * present
        bitmaps = np.zeros((present.sum() + 1, len(baskets) // 64 + 1), np.uint64)
        masks = 1 << (basket_indices % 64).astype(np.uint64)
        np.bitwise_or.at(bitmaps, (slots[codes], basket_indices // 64), masks)
        supports = np.full(len(self.itemsets), len(baskets))
        for rows, word_codes in self.steps:
            if len(word_codes):
                intersection = np.bitwise_and.reduce(bitmaps[slots[word_codes]])
                supports[rows] = np.bitwise_count(intersection).sum(axis=1)
        return supports


def collect_if_broadcastable(itemsets: DataFrame) -> pa.ListArray | None:
    """Collect the ``words`` column if it is small enough to broadcast; otherwise return None.

    Itemsets over the per-itemset byte budget are collected only once the total is known to fit.
    """
    size = expr(
        "aggregate(words, 4L, (bytes, word) -> bytes + 4 + nvl(octet_length(word), 0))"
    )
    words_if_small = when(
        size <= MAX_BROADCAST_BYTES // (MAX_BROADCAST_SETS + 1), col("words")
    )
    with_sizes = itemsets.select(words_if_small.alias("words"), size.alias("bytes"))
    words, sizes = with_sizes.limit(MAX_BROADCAST_SETS + 1).toArrow().columns
    if (
        len(words) > MAX_BROADCAST_SETS
        or pc.sum(sizes, min_count=0).as_py() > MAX_BROADCAST_BYTES
    ):
        return None
    if words.null_count > sizes.null_count:
        words = itemsets.select("words").toArrow()["words"]
    return words.combine_chunks()


def count_by_bitmaps(
    baskets: DataFrame, itemsets: pa.ListArray, part: Column
) -> DataFrame:
    """Compute ``count_support`` for collected itemsets, shuffling only the partial counts."""
    itemsets_bc = broadcast(baskets.sparkSession, itemsets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _BitmapCounter(itemsets_bc.value)
        supports = defaultdict(int)
        for batch in batches:
            for value in batch["part"].unique():
                words = batch["words"].filter(pc.equal(batch["part"], value))
                for start in range(0, len(words), BASKETS_PER_BITMAP):
                    supports[value.as_py()] += counter.count(
                        words.slice(start, BASKETS_PER_BITMAP)
                    )
        for value, counts in supports.items():
            nonzero = np.flatnonzero(counts)
            columns = [
                counter.itemsets.take(nonzero),
                np.full(len(nonzero), value),
                counts[nonzero],
            ]
            yield pa.record_batch(columns, ["words", "part", "support"])

    partial_counts = baskets.select(
        part.cast("long").alias("part"), "words"
    ).mapInArrow(count_partition, "words array<string>, part bigint, support bigint")
    return partial_counts.groupBy("words", "part").agg(
        F.sum("support").alias("support")
    )


def anchor_by_rarest_word(
    entries: DataFrame, itemsets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Key each non-empty itemset by its rarest word (``anchor``) and project the baskets to match.

    ``entries`` has distinct rows of basket key columns and one ``word``. Each basket yields one row
    per anchor it contains, where ``rest`` holds the words that an itemset with that anchor can use:
    those that occur in some itemset and are at least as frequent as the anchor.
    """
    items = itemsets.withColumn("word", explode("words"))
    key_cols = entries.drop("word").columns
    word_counts = entries.groupBy("word").agg(F.count("*").alias("rows"))
    sizes = materialize(
        word_counts.join(items.select("word").distinct(), "word", "left_semi")
    )
    rarest_word = F.min(struct(coalesce("rows", lit(0)), "word"))["word"].alias(
        "anchor"
    )
    items_with_counts = lookup_join(items, sizes, ["word"], "left")
    anchored = materialize(
        items_with_counts.groupBy(*itemsets.columns).agg(rarest_word)
    )
    anchors = anchored.selectExpr("anchor AS word", "true AS is_anchor").distinct()
    lookup = materialize(sizes.join(anchors, "word", "left"))

    sorted_words = expr("sort_array(collect_list((rows, word, is_anchor))) AS held")
    baskets = (
        lookup_join(entries, lookup, ["word"], sizes=sizes)
        .groupBy(*key_cols)
        .agg(sorted_words)
    )
    positions = baskets.selectExpr(
        *key_cols, "held.word AS held", "posexplode(held.is_anchor)"
    ).filter("col")
    suffix_exprs = ["held[pos] AS anchor", "slice(held, pos + 1, size(held)) AS rest"]
    return anchored, positions.selectExpr(*key_cols, *suffix_exprs)


def find_containing_baskets(entries: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Match distinct, non-empty ``itemsets`` to the keys of the baskets that contain them."""
    anchored, suffixes = anchor_by_rarest_word(entries, itemsets)
    sizes = estimate_key_sizes(
        entries.selectExpr("word AS anchor"), ["anchor"], TILE_SIDE
    )
    candidates = lookup_join(suffixes, anchored, ["anchor"], fans_out=True, sizes=sizes)
    return candidates.filter(is_subset(col("words"), col("rest"))).drop(
        "anchor", "rest"
    )


def _count_by_join(baskets: DataFrame, itemsets: DataFrame, part: Column) -> DataFrame:
    basket_id = monotonically_increasing_id().alias("basket")
    with_ids = materialize(
        baskets.select(basket_id, part.cast("long").alias("part"), "words")
    )
    matches = find_containing_baskets(
        explode_baskets(with_ids), itemsets.select("words")
    )
    supports = matches.groupBy("words", "part").agg(F.count("*").alias("support"))
    part_totals = with_ids.groupBy(
        F.slice("words", 1, 0).alias("words"), "part"
    ).count()
    return supports.union(
        part_totals.join(itemsets.filter("size(words) = 0"), "words", "left_semi")
    )


def count_support(
    baskets: DataFrame, itemsets: DataFrame, part: Column | None = None
) -> DataFrame:
    """Return ``(words, part, support)`` for the distinct ``itemsets`` with non-zero support.

    ``part`` is an integer column that groups baskets to be counted separately; it defaults to 0.
    """
    part = lit(0) if part is None else part
    collected_itemsets = collect_if_broadcastable(itemsets)
    if collected_itemsets is None:
        return _count_by_join(baskets, itemsets, part)
    return count_by_bitmaps(baskets, collected_itemsets, part)
