"""Bloom filters of tags (Bloom, 1970), stored as tables of 64-bit words.

Sequentially probing and inserting each occurrence has an exact set-based equivalent: the filter
reports an occurrence as new if and only if it is the first to set one of its bits. This takes two
grouped min aggregations, regardless of the number of occurrences or of tag skew.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, expr, lit, struct, try_divide

from sluicebox.functions.hashing import seeded_hash
from sluicebox.operators.ordering import with_position, with_running_totals
from sluicebox.operators.skew import lookup_join, repartition_if_small
from sluicebox.operators.tabular import union_all
from sluicebox.sources.scratch import literal_table

# The default hash seeds, and the seed that selects a tag's shard.
HASH_SEEDS = (69, 420, 1080)
SHARD_SEED = 0

# The sort key for occurrences.
ORDER_COLUMNS = ["arrival_id", "tag_pos"]
WORD_KEYS = ["filter", "word_index"]


@dataclass(frozen=True)
class BloomLayout:
    """A filter layout: total ``bits``, split into equal ``shards``, with one hash per seed."""

    bits: int = 1_000_000
    seeds: tuple[int, ...] = HASH_SEEDS
    shards: int = 1

    def __post_init__(self):
        if not self.seeds or not 1 <= self.shards <= self.bits:
            raise ValueError(
                "a filter needs a seed, a shard, and a bit for every shard"
            )

    @classmethod
    def sized_for(cls, num_keys: int, false_positive_rate: float) -> "BloomLayout":
        """Return the smallest word-aligned layout that meets the target rate for ``num_keys``."""
        num_hashes = math.ceil(-math.log2(false_positive_rate))
        bits = (
            -num_hashes
            * max(num_keys, 1)
            / math.log(1 - false_positive_rate ** (1 / num_hashes))
        )
        return cls(64 * math.ceil(bits / 64), tuple(range(1, num_hashes + 1)))

    def shard(self, key: Column) -> Column:
        """Return the shard that holds all the bits of ``key``."""
        return (seeded_hash(SHARD_SEED, key) % self.shards).cast("int")


def bloom_positions(tags: DataFrame, layouts: Sequence[BloomLayout]) -> DataFrame:
    """Return one row per bit of each ``tag``, with its ``filter``, ``word_index`` and ``mask``.

    ``filter`` is an index into ``layouts``. Each seed's hash is computed once for all layouts.
    """
    seeds = {SHARD_SEED}.union(*(layout.seeds for layout in layouts))
    hashed = tags.withColumns(
        {f"_h{seed}": seeded_hash(seed, col("tag")) for seed in seeds}
    )
    positions = []
    for index, layout in enumerate(layouts):
        shard_size = layout.bits // layout.shards
        start = (
            f"`_h{SHARD_SEED}` % {layout.shards} * {shard_size}"
            if layout.shards > 1
            else "0"
        )
        positions += [
            f"{index}, {start} + `_h{seed}` % {shard_size}" for seed in layout.seeds
        ]
    bits = hashed.selectExpr(
        *tags.columns, f"stack({len(positions)}, {', '.join(positions)})"
    )
    return bits.selectExpr(
        *tags.columns,
        "col0 AS filter",
        "col1 DIV 64 AS word_index",
        "1L << int(col1 % 64) AS mask",
    )


def merge_filters(words: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge filters with identical layouts by bitwise OR, given one table of their words."""
    return words.groupBy(*group_cols, *WORD_KEYS).agg(bit_or("bits").alias("bits"))


def build_bloom_filters(
    tags: DataFrame, layouts: Sequence[BloomLayout], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(filter, word_index, bits)`` for the non-zero words, overall or per group."""
    positions = bloom_positions(tags.select(*group_cols, "tag").distinct(), layouts)
    return merge_filters(positions.withColumnRenamed("mask", "bits"), group_cols)


def first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each tag's ``first`` position and its number of ``occurrences``."""
    first = F.min(struct(*ORDER_COLUMNS)).alias("first")
    return occurrences.groupBy("tag").agg(first, count("*").alias("occurrences"))


def _first_occurrence_per_bit(
    first_seen: DataFrame,
    layouts: Sequence[BloomLayout],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Return the ``first`` occurrence to set each bit not already set in ``initial_state``."""
    positions = bloom_positions(first_seen, layouts)
    first_per_bit = positions.groupBy(*WORD_KEYS, "mask").agg(
        F.min("first").alias("first")
    )
    if initial_state is None:
        return first_per_bit
    return lookup_join(first_per_bit, initial_state, WORD_KEYS, "left").filter(
        "nvl(bits, 0) & mask = 0"
    )


def probe_first_occurrences(
    first_seen: DataFrame,
    layouts: Mapping[str, BloomLayout],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Return whether each named filter reports a tag as seen at its ``first`` position.

    ``initial_state`` holds the filters' words before any of these occurrences. Later occurrences
    of a tag need no probe, because the first one has set all their bits.
    """
    first_per_bit = _first_occurrence_per_bit(
        first_seen, list(layouts.values()), initial_state
    ).select("first", "filter")
    seen_flags = [
        expr(f"count_if(filter = {i}) = 0").alias(name)
        for i, name in enumerate(layouts)
    ]
    return (
        union_all(first_seen.select("first"), first_per_bit)
        .groupBy("first")
        .agg(*seen_flags)
    )


def bloom_seen_before(
    occurrences: DataFrame,
    layouts: Mapping[str, BloomLayout],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add a seen flag per named filter, and the exact ``seen_before`` among these occurrences."""
    probed = probe_first_occurrences(
        first_occurrences(occurrences), layouts, initial_state
    )
    probed = probed.select("first.*", *layouts, lit(False).alias("seen_before"))
    joined = occurrences.join(probed, ORDER_COLUMNS, "left")
    flag_cols = ["seen_before", *layouts]
    return joined.fillna(True, flag_cols).select(*occurrences.columns, *flag_cols)


def exact_seen_before(occurrences: DataFrame) -> DataFrame:
    """Add ``seen_before``: whether an earlier occurrence has the same tag."""
    first_seen = first_occurrences(occurrences).select(
        "first.*", lit(False).alias("seen_before")
    )
    return occurrences.join(first_seen, ORDER_COLUMNS, "left").fillna(
        True, "seen_before"
    )


def running_accuracy(
    occurrences: DataFrame, layouts: Sequence[BloomLayout]
) -> DataFrame:
    """Count each filter's correct and incorrect results up to and including each occurrence."""
    filters = {f"filter_{index}": layout for index, layout in enumerate(layouts)}
    probed = bloom_seen_before(occurrences, filters).drop("tag")
    errors = {
        f"{name}_wrong": (col(name) != col("seen_before")).cast("int")
        for name in filters
    }
    running_totals = with_running_totals(
        probed, ORDER_COLUMNS, {"seq": lit(1), **errors}
    )
    stack_args = ", ".join(
        f"{layout.bits}, {name}_wrong" for name, layout in filters.items()
    )
    return running_totals.selectExpr(
        "*", f"stack({len(filters)}, {stack_args})"
    ).selectExpr(
        "col0 AS filter_bits",
        "seq",
        *ORDER_COLUMNS,
        "seq - col1 AS correct",
        "col1 AS incorrect",
        "col1 / seq AS error_ratio",
    )


def bloom_accuracy(occurrences: DataFrame, layouts: Sequence[BloomLayout]) -> DataFrame:
    """Return each layout's false positive count, error rates and final number of set bits."""
    first_seen = with_position(first_occurrences(occurrences), ["first"])
    num_tags, num_occurrences = first_seen.agg(count("*"), F.sum("occurrences")).first()
    # Each tag expands to many bit rows; a numeric position lets min() avoid a sort aggregate.
    numbered = repartition_if_small(first_seen, "tag").selectExpr("tag", "pos AS first")
    reported_new = (
        _first_occurrence_per_bit(numbered, layouts).groupBy("filter", "first").count()
    )
    metrics = reported_new.groupBy("filter").agg(
        (num_tags - count("*")).alias("false_positives"),
        F.sum("count").alias("set_bits"),
    )
    rows = [
        (i, layout.bits, len(layout.seeds), layout.shards)
        for i, layout in enumerate(layouts)
    ]
    layouts_df = literal_table(
        occurrences.sparkSession,
        rows,
        "filter int, filter_bits bigint, hashes int, shards int",
    )
    ratios = {
        "error_ratio": try_divide("false_positives", lit(num_occurrences or 0)),
        "fp_rate": try_divide("false_positives", lit(num_tags)),
    }
    return (
        layouts_df.join(metrics, "filter", "left")
        .drop("filter")
        .fillna(0)
        .withColumns(ratios)
    )


def probe_earlier_periods(
    tags: DataFrame, words: DataFrame, layout: BloomLayout, period: str
) -> DataFrame:
    """Add ``maybe_seen`` to distinct ``(period, tag)`` rows by probing earlier periods' filters.

    ``words`` holds one filter per period. Probes are unioned with the filter words and sorted
    before those of their own period, so a running OR merges only the earlier filters.
    """
    rows = union_all(
        bloom_positions(tags, [layout]), words.select(period, "word_index", "bits")
    )
    window = Window.partitionBy("word_index").orderBy(period, col("mask").isNull())
    earlier_bits = bit_or("bits").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        rows.withColumn("earlier", earlier_bits)
        .filter("mask IS NOT NULL")
        .groupBy(*tags.columns)
        .agg(expr("every(nvl(earlier, 0) & mask != 0) AS maybe_seen"))
    )
