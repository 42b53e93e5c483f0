"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose id hashes share a bit prefix, and is split on the next bit only
if it exceeds the size limit. Shards therefore stay stable as the corpus grows, unless they
overflow. A bucket's id is its prefix with a leading 1 bit: the root is 1, and the children of
bucket n are 2n and 2n + 1. The implementation uses only built-in DataFrame functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import materialize, release

SHARD_BYTES = 16 << 20
HASH_BITS = 62
# Extra bits evaluated in the first round, beyond those that evenly sized documents would need.
SPARE_BITS = 3
# Additional bits evaluated in each later round for buckets that are still oversized.
ROUND_BITS = 12


def _leaf_bucket_id() -> Column:
    """Return the id of the deepest bucket that contains a document."""
    return shiftrightunsigned(xxhash64("doc_id"), 64 - HASH_BITS).bitwiseOR(
        1 << HASH_BITS
    )


def _text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def _split_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets in the inclusive depth range whose parent splits, flagging final ones."""

    def build_aggregates(wrap=lambda agg: agg) -> list[Column]:
        return [wrap(F.sum("bytes")), wrap(F.min("lowest")), wrap(F.max("highest"))]

    def is_final(size: Column, min_leaf_id: Column, max_leaf_id: Column) -> Column:
        return (size <= max_bytes) | (min_leaf_id == max_leaf_id)

    stat_cols = ["bytes", "lowest", "highest"]
    leaves = df.selectExpr("bytes", "address AS lowest", "address AS highest")
    leaves = leaves.groupBy(shiftright("lowest", HASH_BITS - max_depth)).agg(
        *build_aggregates()
    )
    levels = leaves.toDF("leaf", *stat_cols).withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets = levels.groupBy(
        expr(f"shiftright(leaf, {max_depth} - depth)"), "depth"
    ).agg(*build_aggregates())
    sibling_window = Window.partitionBy(shiftright("shard", 1))
    flagged = buckets.toDF("shard", "depth", *stat_cols).withColumns(
        {
            "final": is_final(*map(col, stat_cols)),
            "parent_final": is_final(
                *build_aggregates(lambda agg: agg.over(sibling_window))
            ),
        }
    )
    return flagged.filter("depth = 0 OR NOT parent_final").select(
        "shard", "depth", "bytes", "final"
    )


def plan_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per non-empty ``shard``, with its ``depth`` and ``shard_bytes``.

    A row's size is the UTF-8 length of its ``text``, or 0 if null. Rows with the same ``doc_id``,
    including null, always share a shard. If they exceed ``max_bytes``, as one very long text may,
    they get a dedicated shard; only such shards exceed the limit. Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending = materialize(
        docs.select(_leaf_bucket_id().alias("address"), _text_bytes().alias("bytes"))
    )
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length() + SPARE_BITS
    rounds = []
    while True:
        max_depth = min(max_depth, HASH_BITS)
        rounds.append(
            materialize(_split_buckets(pending, min_depth, max_depth, max_bytes))
        )
        oversized = (
            rounds[-1].filter(f"depth = {max_depth} AND NOT final").select("shard")
        )
        if oversized.isEmpty():
            break
        bucketed = pending.withColumn(
            "shard", shiftright("address", HASH_BITS - max_depth)
        )
        remaining = materialize(
            lookup_join(bucketed, oversized, ["shard"]).drop("shard")
        )
        release(pending)
        pending = remaining
        min_depth = max_depth + 1
        max_depth = max_depth + ROUND_BITS
    release(pending)
    shards = reduce(DataFrame.union, rounds).filter("final")
    return shards.selectExpr("shard", "depth", "bytes AS shard_bytes")


def _build_prefix_directory(shards: DataFrame, bits: int) -> DataFrame:
    """Map each prefix of length ``bits`` to the shard covering it or the shards subdividing it.

    Storing a list per prefix keeps the directory size proportional to the shard count, regardless
    of shard depth.
    """
    slots = expr(
        f"""IF(depth >= {bits}, array(shiftright(shard, depth - {bits})), sequence(
            shiftleft(shard, {bits} - depth), shiftleft(shard + 1, {bits} - depth) - 1))"""
    )
    entries = shards.select(explode(slots).alias("slot"), struct("*").alias("entry"))
    return materialize(
        entries.groupBy("slot").agg(collect_list("entry").alias("entries"))
    )


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` and the shard columns from ``plan_shards`` to every row.

    These four columns are appended last and replace any input columns with the same names.
    """
    shards = plan_shards(docs, max_bytes)
    bits = shards.count().bit_length()
    sized = docs.drop("n_bytes", *shards.columns).withColumn("n_bytes", _text_bytes())
    slot = shiftright(_leaf_bucket_id(), HASH_BITS - bits)
    keyed = sized.select(
        struct("*").alias("row"), _leaf_bucket_id().alias("address"), slot.alias("slot")
    )
    entry_sql = (
        f"filter(entries, e -> shiftright(address, {HASH_BITS} - e.depth) = e.shard)[0]"
    )
    joined = lookup_join(keyed, _build_prefix_directory(shards, bits), ["slot"])
    return joined.selectExpr("row", f"{entry_sql} AS entry").select("row.*", "entry.*")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as one Parquet file per shard, in hash order."""
    partitioned = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", _leaf_bucket_id()
    )
    partitioned.write.partitionBy("shard").parquet(path)
