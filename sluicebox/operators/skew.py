"""Skew-resistant joins and pair generation for data with hot keys."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from sluicebox.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from sluicebox.sources.scratch import (
    literal_table,
    materialize,
    release,
    ensure_materialized,
)

# Maximum number of keys whose split counts are broadcast. Any other has under 1/10,000 of the rows.
MAX_LISTED_KEYS = 10_000
# Target number of rows per salt value, and so per task, for a single join key.
ROWS_PER_SALT = 200_000
# Number of members along each side of a tile in a group's pair matrix.
TILE_SIDE = 500
# Target number of pairs per task, small enough to aggregate in memory.
PAIRS_PER_TASK = 1_000_000
# Sampling this many rows per split estimates the size of a hot key to within about 10%.
SAMPLED_ROWS_PER_SPLIT = 100
# Typical input split size, and the minimum input size that justifies a separate task.
SPLIT_BYTES = 128 << 20
MIN_TASK_BYTES = 64 << 10
# Minimum input size per task when the rows are about to fan out.
MIN_FAN_OUT_BYTES = 2 << 10


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an expensive pass if the input splits would leave most cores idle.

    Rows are hash-partitioned by ``keys``, or round-robin if none are given. Every action repeats
    the shuffle, so materialize the result if it is used more than once.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES)
    # Spark divides a small file into several splits, but one task reads its only row group.
    num_splits = max(
        len(df.inputFiles()), size_bytes // spark._jconf.filesMaxPartitionBytes(), 1
    )
    return df.repartition(num_tasks, *keys) if num_tasks >= 2 * num_splits else df


def fan_out_partition_count(df: DataFrame) -> int:
    """Return the number of partitions to use for rows that are about to fan out.

    Adaptive query execution only considers input size, so it would coalesce expensive partitions.
    """
    return min(
        get_shuffle_partitions(df.sparkSession),
        estimate_size_bytes(df) // MIN_FAN_OUT_BYTES + 1,
    )


def estimate_key_sizes(
    df: DataFrame,
    keys: Sequence[str],
    min_key_rows: int | None = None,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Estimate the ``rows`` per key from a sample, accurately for at least ``min_key_rows`` rows.

    If given, the row-wise transform ``expand`` is applied to the sample before keys are counted.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_SPLIT / (min_key_rows or ROWS_PER_SALT))
    sample = (
        expand(df.sample(fraction, 0))
        if expand
        else df.select(*keys).sample(fraction, 0)
    )
    return sample.groupBy(*keys).agg((F.count("*") / fraction).alias("rows"))


class HotKeys:
    """Split counts for hot keys, derived from the ``rows`` column of ``sizes``.

    Sizes only affect how work is distributed, so estimates are sufficient. When the work is linear
    in a key's row count, only the largest keys matter. With ``fans_out`` it is superlinear, so
    every key larger than a tile is split, with no limit on the number of keys.
    """

    def __init__(self, sizes: DataFrame, keys: Sequence[str], fans_out: bool = False):
        self.keys = list(keys)
        self._spark = sizes.sparkSession
        num_splits = ceil(
            col("rows") / (TILE_SIDE if fans_out else ROWS_PER_SALT)
        ).cast("int")
        hot_df = sizes.select(
            xxhash64(*keys).alias("_key"), num_splits.alias("_splits")
        )
        hot_df = hot_df.filter("_splits > 1")
        self._listed = dict(hot_df.orderBy(desc("_splits")).take(MAX_LISTED_KEYS))
        self._table = None
        if fans_out and len(self._listed) == MAX_LISTED_KEYS:
            self._table = materialize(
                hot_df.groupBy("_key").max("_splits").toDF("_group", "_tiles")
            )

    def __bool__(self) -> bool:
        return bool(self._listed)

    def with_splits(self, df: DataFrame) -> DataFrame:
        """Add a ``_splits`` column with the split count of each row's key."""
        if not self:
            return df.withColumn("_splits", lit(1))
        key_hash = xxhash64(*self.keys)
        if self._table is None:
            splits = literal_table(
                self._spark, [*self._listed.items()], "_key bigint, _splits int"
            )
            joined = df.join(broadcast(splits), key_hash == col("_key"), "left").drop(
                "_key"
            )
        else:
            sizes = self._table.selectExpr("_group", f"_tiles * {TILE_SIDE}L AS rows")
            keyed = df.withColumn("_group", key_hash)
            joined = lookup_join(keyed, self._table, ["_group"], "left", sizes=sizes)
            joined = joined.withColumnRenamed("_tiles", "_splits").drop("_group")
        return joined.withColumn("_splits", coalesce("_splits", lit(1)))

    def _salts(self) -> Column:
        return least("_splits", lit(4 * get_shuffle_partitions(self._spark)))

    def salted(self, facts: DataFrame) -> DataFrame:
        """Add a ``_salt`` column that distributes each hot key's rows across its splits."""
        # Hashing the partition id spreads duplicate rows and is stable across task retries.
        hash_cols = [name for name, dtype in facts.dtypes if "map<" not in dtype]
        salt = pmod(xxhash64(*hash_cols, spark_partition_id()), self._salts()).cast(
            "int"
        )
        return self.with_splits(facts).withColumn("_salt", salt).drop("_splits")

    def replicated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per ``_salt`` value."""
        all_salts = explode(sequence(lit(0), self._salts() - 1))
        return self.with_splits(lookup).withColumn("_salt", all_salts).drop("_splits")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fans_out: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a potentially skewed ``facts`` table to a ``lookup`` table.

    A lookup that is known to be small is broadcast. Otherwise the hot keys of ``facts`` are salted,
    and only their lookup rows are replicated. Detecting them takes an extra scan, unless ``sizes``
    provides the ``rows`` per key. ``how`` must be ``inner`` or a left join type, and the join keys
    must have the same types on both sides. Set ``fans_out`` when a fact matches many lookup rows,
    so that keys are split much more finely.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    if sizes is None:
        sizes = estimate_key_sizes(facts, keys, TILE_SIDE if fans_out else None)
    hot_keys = HotKeys(sizes, keys, fans_out)
    if not hot_keys:
        return facts.join(lookup, list(keys), how)
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"keys {keys} must have the same types on both sides to hash alike"
        )
    return (
        hot_keys.salted(facts)
        .join(hot_keys.replicated(lookup), [*keys, "_salt"], how)
        .drop("_salt")
    )


def expanded_join(
    rows: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Expand ``rows`` into facts with ``expand``, then apply ``lookup_join``.

    Hot keys are detected by expanding a sample of the rows, so the facts are computed only once.
    """
    sizes = (
        None
        if fits_broadcast(lookup)
        else estimate_key_sizes(rows, keys, expand=expand)
    )
    return lookup_join(expand(rows), lookup, keys, how, sizes=sizes)


def common_terms(terms: DataFrame, commonness: Column) -> DataFrame | None:
    """Materialize the top terms by ``commonness`` that fit in a broadcast, or return None."""
    level = floor(4 * log2(commonness))
    histogram = terms.groupBy(level.alias("level")).count().collect()
    levels = sorted(
        (tuple(row) for row in histogram if row.level is not None), reverse=True
    )
    max_rows = sum(count for _, count in histogram) * get_broadcast_threshold(
        terms.sparkSession
    )
    max_rows /= max(estimate_size_bytes(terms), 1)
    while totals := [
        n for n in accumulate(count for _, count in levels) if n <= max_rows
    ]:
        top_terms = materialize(
            terms.filter(level >= levels[len(totals) - 1][0]).hint("rebalance")
        )
        if fits_broadcast(top_terms):
            return top_terms
        release(top_terms)
        max_rows = totals[-1] / 2
    return None


def term_join(doc_terms: DataFrame, terms: DataFrame, commonness: Column) -> DataFrame:
    """Left-join ``doc_terms`` to a table with one row per ``term``.

    A few frequent terms account for most of any text. If the table is too large to broadcast, its
    most frequent terms still use a broadcast join, and only the remaining rows are shuffled.
    Neither input is computed more than once.
    """
    if fits_broadcast(terms) or fits_broadcast(terms := ensure_materialized(terms)):
        return doc_terms.join(broadcast(terms), "term", "left")
    doc_terms = ensure_materialized(doc_terms)
    top_terms = common_terms(terms, commonness)
    if top_terms is None:
        return lookup_join(doc_terms, terms, ["term"], "left")
    unmatched = doc_terms.join(broadcast(top_terms), "term", "left_anti")
    matched = doc_terms.join(broadcast(top_terms), "term")
    return matched.unionByName(lookup_join(unmatched, terms, ["term"], "left"))


def estimate_pair_count(sizes: DataFrame) -> int:
    """Estimate the total number of within-group pairs from the ``rows`` per group."""
    return int(sizes.selectExpr("nvl(sum(pow(rows, 2) / 2), 0)").first()[0])


def _tiles(
    blocks: DataFrame, group: Sequence[str], member: str, num_partitions: int
) -> DataFrame:
    member_cols = blocks.drop(*group, "_splits").columns
    replicated = blocks.selectExpr(
        *group,
        f"struct({', '.join(member_cols)}, pmod(hash({member}), _splits) AS _block) AS _member",
        "explode(sequence(0, _splits - 1)) AS _other",
    ).selectExpr(
        *group,
        "least(_member._block, _other) AS _low",
        "greatest(_member._block, _other) AS _high",
        "_member",
    )
    tile_key = [*group, "_low", "_high"]
    tiles = (
        replicated.dropna(subset=group)
        .repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
    )
    return tiles.agg(collect_list("_member").alias("_members"))


def member_tiles(
    df: DataFrame, group: Sequence[str], member: str, sizes: DataFrame
) -> DataFrame:
    """Collect each group's rows into bounded-size lists that together cover every member pair.

    A large group is hashed into blocks, with one ``_members`` list per block pair ``_low`` and
    ``_high``. If the two differ, the list covers only pairs whose members differ in ``_block``.
    """
    blocks = HotKeys(sizes, group, fans_out=True).with_splits(df)
    return _tiles(blocks, group, member, fan_out_partition_count(df))


def _expand_pairs_after_shuffle(
    blocks: DataFrame,
    group: Sequence[str],
    member: str,
    wanted: str | None,
    tile_partitions: int,
    pair_partitions: int,
) -> DataFrame:
    """Shuffle each member with an array of its partners in a tile, then explode it into pairs."""
    member_cols = blocks.drop(*group, "_splits").columns
    left = "_members"
    condition = f"a.{member} < b.{member}"
    if wanted:
        left = f"filter(_members, a -> a.{wanted})"
        condition = f"{condition} OR NOT b.{wanted}"
    partners = f"filter(_members, b -> ({condition}) AND (_low = _high OR a._block != b._block))"
    left_cols = [f"{c}_a" for c in member_cols]
    value_cols = [c for c in member_cols if c != member]
    return (
        _tiles(blocks, group, member, tile_partitions)
        .selectExpr(
            *group, f"inline(transform({left}, a -> struct(a AS a, {partners} AS b)))"
        )
        .selectExpr(
            *group, *[f"{side}.{c} AS {c}_{side}" for side in "ab" for c in member_cols]
        )
        .repartition(pair_partitions, f"{member}_a")
        .selectExpr("*", f"posexplode({member}_b) AS (_at, _partner)")
        .withColumns({f"{c}_b": expr(f"{c}_b[_at]") for c in value_cols})
        .withColumn(f"{member}_b", col("_partner"))
        .select(*group, *left_cols, *[f"{c}_b" for c in member_cols])
    )


def tiled_pairs(
    df: DataFrame,
    group: Sequence[str],
    member: str,
    sizes: DataFrame | None = None,
    wanted: str | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Generate the pairs of distinct members in each group, for results that need every pair.

    Every column outside ``group`` appears twice, with suffixes ``_a`` and ``_b``, and member a
    sorts before member b. A large group is hashed into blocks and each pair of blocks becomes its
    own join key, so its pairs are produced by many tasks and no task holds the whole group.
    See ``lookup_join`` for ``sizes``. If ``wanted`` names a boolean column, only pairs with at
    least one flagged member are generated, and an unflagged member is always b. With ``gathered``,
    the output is partitioned by member a into a power-of-two number of partitions, so grouping by
    the pair needs no further shuffle.
    """
    member_cols = [c for c in df.columns if c not in group]
    sizes = estimate_key_sizes(df, group, TILE_SIDE) if sizes is None else sizes
    blocks = HotKeys(sizes, group, fans_out=True).with_splits(df)
    tile_key = [*group, "_block_a", "_block_b"]
    tile_partitions = fan_out_partition_count(df)
    if gathered:
        cores = df.sparkSession.sparkContext.defaultParallelism
        pair_partitions = max(
            estimate_pair_count(sizes) // PAIRS_PER_TASK, min(tile_partitions, cores)
        )
        pair_partitions = 1 << (pair_partitions - 1).bit_length()
        return _expand_pairs_after_shuffle(
            blocks, group, member, wanted, tile_partitions, pair_partitions
        )

    def build_side(rows: DataFrame, suffix: str, other_suffix: str) -> DataFrame:
        return rows.selectExpr(
            *group,
            f"pmod(hash({member}), _splits) AS _block_{suffix}",
            f"explode(sequence(0, _splits - 1)) AS _block_{other_suffix}",
            *[f"{c} AS {c}_{suffix}" for c in member_cols],
        ).repartition(tile_partitions, *tile_key)

    left = blocks
    condition = f"{member}_a < {member}_b"
    if wanted:
        left = blocks.filter(wanted)
        condition = f"{condition} OR NOT {wanted}_b"
    pairs = build_side(left, "a", "b").join(
        build_side(blocks, "b", "a").hint("merge"), tile_key
    )
    return pairs.filter(condition).drop("_block_a", "_block_b")
