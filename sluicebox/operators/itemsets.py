"""Exact frequent-itemset mining over ``(review, words)`` baskets.

The default is the two-pass SON algorithm (Savasere, Omiecinski and Navathe, 1995). An itemset with
support s across c chunks has support of at least s / c in one of them, so mining bounded-size
chunks yields every frequent itemset as a candidate, and a second pass counts exact supports. When
a low threshold would produce too many candidates, mining falls back to level-wise Apriori, which
runs entirely on DataFrames.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    size,
    sqrt,
    xxhash64,
)

from sluicebox.functions.arrays import itemset_union
from sluicebox.functions.hashing import seeded_hash
from sluicebox.functions.numbers import lookup
from sluicebox.operators import support as counting
from sluicebox.operators.baskets import explode_baskets
from sluicebox.operators.skew import lookup_join, tiled_pairs
from sluicebox.operators.tabular import union_all
from sluicebox.session import get_shuffle_partitions
from sluicebox.sources.scratch import (
    literal_table,
    materialize,
    materialize_with_cleanup,
)

# Maximum total words per chunk, since a single task holds the whole chunk in memory.
MAX_CHUNK_WORDS = 2_000_000
# Chunks shrink to use idle cores, but stay large enough that itemsets are not frequent by chance.
MIN_CHUNK_WORDS = 50_000
MIN_CHUNK_SUPPORT = 10


def mine_chunk(
    baskets: pa.ListArray, min_support: int, max_size: int
) -> Iterator[list[str]]:
    """Mine one chunk's frequent itemsets by depth-first search over basket suffixes."""
    encoded = baskets.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    basket_ids = pc.list_parent_indices(baskets).to_numpy()
    counts = np.bincount(codes)
    # Sort words by ascending frequency so the most common prefixes have the shortest suffixes.
    sorted_codes = np.argsort(counts)[np.count_nonzero(counts < min_support) :]
    vocabulary = encoded.dictionary.take(sorted_codes).to_pylist()
    ranks = np.full(len(counts), -1)
    ranks[sorted_codes] = np.arange(len(vocabulary))
    entries = np.sort((basket_ids * len(vocabulary) + ranks[codes])[ranks[codes] >= 0])
    basket_ids, words = np.divmod(entries, max(len(vocabulary), 1))
    basket_ends = np.cumsum(np.bincount(basket_ids))[basket_ids]

    def extend_prefix(prefix: list[str], positions: np.ndarray) -> Iterator[list[str]]:
        supports = np.bincount(words[positions])
        frequent = np.flatnonzero(supports >= min_support)
        yield from (sorted([*prefix, vocabulary[word]]) for word in frequent)
        if len(frequent) < 2 or len(prefix) + 1 == max_size:
            return
        positions = positions[supports[words[positions]] >= min_support]
        by_word = np.split(
            positions[np.argsort(words[positions])], np.cumsum(supports[frequent])
        )
        for word, word_positions in zip(frequent, by_word):
            lengths = basket_ends[word_positions] - word_positions - 1
            offsets = np.repeat(
                basket_ends[word_positions] - np.cumsum(lengths), lengths
            )
            yield from extend_prefix(
                [*prefix, vocabulary[word]], offsets + np.arange(len(offsets))
            )

    return extend_prefix([], np.arange(len(words)))


def _chunk_count(words: int, min_support: int, cores: int) -> int:
    parallelism = min(cores, words // MIN_CHUNK_WORDS, min_support // MIN_CHUNK_SUPPORT)
    return max(1, parallelism, math.ceil(words / MAX_CHUNK_WORDS))


def _proposals(
    baskets: DataFrame,
    part: Column,
    thresholds: Mapping[int, int],
    max_size: int | None,
) -> DataFrame:
    """Return the itemsets frequent in any chunk; a null ``words`` signals too many candidates."""
    cores = baskets.sparkSession.sparkContext.defaultParallelism
    word_counts = dict(
        baskets.groupBy(part.alias("part")).agg(F.sum(size("words"))).collect()
    )
    num_chunks = {
        p: _chunk_count(word_counts.get(p, 0), s, cores) for p, s in thresholds.items()
    }
    chunk_offsets = dict(zip(num_chunks, accumulate(num_chunks.values(), initial=0)))
    local_supports = {
        p: math.ceil(support / num_chunks[p]) for p, support in thresholds.items()
    }
    max_candidates = counting.MAX_BROADCAST_SETS
    # At a local support of one, every subset of every basket would be a candidate.
    if any(local_supports[p] == 1 < num_chunks[p] for p in thresholds):
        return literal_table(baskets.sparkSession, [(None,)], "words array<string>")
    # Cap the depth: the subsets of a single itemset of this size already exceed max_candidates.
    max_depth = min(max_size or math.inf, max_candidates.bit_length() + 1)

    def mine_candidates(chunk: pa.Table) -> pa.Table:
        mined = mine_chunk(
            chunk["words"].combine_chunks(), chunk["support"][0].as_py(), max_depth
        )
        itemsets = list(islice(mined, max_candidates + 1))
        candidates = itemsets if len(itemsets) <= max_candidates else [None]
        return pa.table({"words": pa.array(candidates, pa.list_(pa.string()))})

    chunk_id = lookup(chunk_offsets, part) + pmod(
        xxhash64("review"), lookup(num_chunks, part)
    )
    num_tasks = min(
        max(sum(num_chunks.values()), 1), get_shuffle_partitions(baskets.sparkSession)
    )
    return (
        baskets.filter(part.isin(list(thresholds)))
        .select(
            chunk_id.cast("int"), lookup(local_supports, part).cast("long"), "words"
        )
        .toDF("chunk", "support", "words")
        .repartitionById(num_tasks, "chunk")
        .groupBy("chunk")
        .applyInArrow(mine_candidates, "words array<string>")
    )


def itemsets_by_part(
    baskets: DataFrame,
    part: Column,
    thresholds: Mapping[int, int],
    max_size: int | None = None,
    also: Sequence[DataFrame] = (),
) -> DataFrame:
    """Mine several groups of baskets at once, with a support threshold per ``part`` value.

    Returns ``(words, part, support, is_frequent)`` with an itemset's exact support in each group
    where it occurs. The result covers itemsets frequent in any group, the extra candidates in
    ``also``, and possibly a few others. A group without a threshold is counted but not mined.
    """
    if min(thresholds.values(), default=1) < 1:
        raise ValueError("support must be at least 1")

    def merge_candidates(*dfs: DataFrame) -> DataFrame:
        return union_all(*dfs, *also).select("words").distinct()

    candidates = counting.collect_if_broadcastable(
        merge_candidates(_proposals(baskets, part, thresholds, max_size))
    )
    if candidates is None or candidates.null_count:
        mined_dfs = [
            levelwise_itemsets(baskets.filter(part == part_id), min_support, max_size)
            for part_id, min_support in thresholds.items()
        ]
        supports = counting.count_support(
            baskets, materialize(merge_candidates(*mined_dfs)), part
        )
    else:
        supports = counting.count_by_bitmaps(baskets, candidates, part)
    return supports.withColumn(
        "is_frequent", col("support") >= lookup(thresholds, col("part"))
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Return ``(words, support)`` for itemsets that occur in at least ``min_support`` baskets."""
    supports = itemsets_by_part(baskets, lit(0), {0: min_support}, max_size)
    return supports.filter("is_frequent").select("words", "support")


def frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return ``(word_a, word_b, support)`` for word pairs in at least ``min_support`` baskets."""
    pairs = frequent_itemsets(baskets, min_support, max_size=2).filter(
        "size(words) = 2"
    )
    return pairs.selectExpr("words[0] AS word_a", "words[1] AS word_b", "support")


def son_itemsets(
    baskets: DataFrame, min_support: int, num_chunks: int, max_size: int | None = None
) -> DataFrame:
    """Run SON with a fixed number of chunks of any size and report the results of both phases.

    Returns every itemset that reaches ``min_support // num_chunks`` in some chunk, with the number
    of such ``chunks``, its global ``support`` and an ``is_frequent`` flag.
    """
    chunk_id = pmod(seeded_hash(0, col("review")), lit(num_chunks))
    thresholds = dict.fromkeys(range(num_chunks), max(min_support // num_chunks, 1))
    return (
        itemsets_by_part(baskets, chunk_id, thresholds, max_size)
        .groupBy("words")
        .agg(
            expr("int(count_if(is_frequent)) AS chunks"),
            F.sum("support").alias("support"),
        )
        .filter("chunks > 0")
        .withColumn("is_frequent", col("support") >= min_support)
    )


def with_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per ``word``, with the remaining words as ``subset``."""
    exploded = itemsets.withColumn("word", explode("words"))
    return exploded.withColumn("subset", expr("array_remove(words, word)"))


def generate_candidates(frequent: DataFrame) -> DataFrame:
    """Generate candidates of size k + 1 from pairwise unions of frequent itemsets of size k.

    ``frequent_subsets`` is the number of a candidate's size-k subsets that are in ``frequent``.
    """
    extensions = with_subsets(frequent).select("subset", "word")
    unions = tiled_pairs(extensions, ["subset"], "word").select(
        itemset_union(col("subset"), array("word_a", "word_b")).alias("words")
    )
    # Each pair of a candidate's m frequent subsets generates it, so it appears m (m - 1) / 2 times.
    subset_count = F.round((1 + sqrt(1 + 8 * count("*"))) / 2).cast("int")
    return unions.groupBy("words").agg(subset_count.alias("frequent_subsets"))


def levelwise_itemsets(
    baskets: DataFrame, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Compute the same result as ``frequent_itemsets`` using Apriori (Agrawal and Srikant, 1994).

    This takes one pass per itemset size, but has no limit on the number of itemsets.
    """
    basket_words = explode_baskets(baskets.select("review", "words"))
    levels = []

    def mine_next_level() -> DataFrame:
        if not levels:
            counts = basket_words.groupBy(array("word")).count()
        elif len(levels) == 1:
            frequent_words = levels[0].selectExpr("words[0] AS word")
            pruned = materialize(
                lookup_join(basket_words, frequent_words, ["word"], "left_semi")
            )
            pairs = tiled_pairs(pruned, ["review"], "word")
            counts = pairs.groupBy(array("word_a", "word_b")).count()
        else:
            candidates = generate_candidates(levels[-1]).filter(
                "frequent_subsets = size(words)"
            )
            counts = counting.count_support(baskets, materialize(candidates)).drop(
                "part"
            )
        return counts.toDF("words", "support").filter(col("support") >= min_support)

    while len(levels) != max_size and (not levels or levels[-1].count() > len(levels)):
        levels.append(materialize_with_cleanup(mine_next_level))
    return union_all(*levels)
