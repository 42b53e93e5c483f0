"""Pairwise comparison within groups, split into tasks of bounded size.

A large group is hash-partitioned into blocks, and a tile consists of one or two blocks. Pairs are
generated only inside the task that processes a tile, whose output is about as large as its input.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sluicebox.session import get_shuffle_partitions

# Results from small tiles are combined into batches of about this many rows.
RESULT_BATCH_ROWS = 10_000

Columns = Sequence[np.ndarray]


def replicate_to_tiles(members: DataFrame, in_bulk: Column) -> DataFrame:
    """Replicate each ``node`` to its tiles, covering all pairs except those with both ``in_bulk``.

    Bulk members are hashed into ``bulk_blocks`` blocks and the rest into ``stray_blocks``, so the
    tile count grows linearly with group size when most members are in the bulk.
    """
    stray_blocks = col("stray_blocks")
    bulk_blocks = col("bulk_blocks")
    node_hash = xxhash64("node")
    block = when(in_bulk, stray_blocks + pmod(node_hash, bulk_blocks)).otherwise(
        pmod(node_hash, stray_blocks)
    )
    other_blocks = sequence(
        lit(0), when(in_bulk, stray_blocks).otherwise(stray_blocks + bulk_blocks) - 1
    )
    replicated = members.filter(stray_blocks > 0).withColumns(
        {"block": block, "other": explode(other_blocks)}
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    return replicated.withColumns(tile_keys).drop("other")


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    for batch in batches:
        values = np.column_stack([np.asarray(batch[key]) for key in keys])
        boundaries = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
            yield values[start].tolist(), batch[start:end]


def _to_record_batches(
    results: Iterator[Columns], fields: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def concat_results(buffer: list[Columns]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(chunks) for chunks in zip(*buffer)], fields
        )

    buffer, buffer_size = [], 0
    for result in results:
        buffer.append(result)
        if (buffer_size := buffer_size + 1 + len(result[0])) >= RESULT_BATCH_ROWS:
            yield concat_results(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield concat_results(buffer)


def _map_groups(
    rows: DataFrame, keys: Sequence[str], side_col: str, kernel: Callable, fields: str
) -> DataFrame:
    """Run ``kernel`` on each group's batches, sorted by ``side_col`` with one side per batch."""
    field_names = StructType.fromDDL(fields).names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, runs in groupby(
            _iter_key_runs(batches, [*keys, side_col]), lambda run: run[0][:-1]
        ):
            yield from kernel(batch for _, batch in runs)

    partitioned = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    sorted_rows = partitioned.sortWithinPartitions(*keys, side_col)
    return sorted_rows.mapInArrow(
        lambda batches: _to_record_batches(apply_kernel(batches), field_names), fields
    )


def map_tiles(
    rows: DataFrame,
    group: Sequence[str],
    kernel: Callable[[pa.RecordBatch, int], Columns],
    fields: str,
) -> DataFrame:
    """Run ``kernel(tile, split)`` on each (``low``, ``high``) tile of each integer-keyed ``group``.

    Rows of the lower block come first and end at ``split``; a single-block tile has no other rows.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tile = pa.concat_batches(list(batches))
        yield kernel(
            tile, np.count_nonzero(tile["block"].to_numpy() == tile["low"].to_numpy())
        )

    return _map_groups(rows, [*group, "low", "high"], "block", process_tile, fields)


def map_visits(
    rows: DataFrame,
    tile: Sequence[str],
    kernel: Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], Iterator[Columns]],
    fields: str,
) -> DataFrame:
    """Run ``kernel(build_side, probe_batches)`` on each ``tile`` that has build-side rows.

    The ``visiting`` column marks probe-side rows. Only the build side is held in memory, so the
    probe side can be arbitrarily large.
    """

    def probe_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sides = groupby(batches, lambda batch: batch["visiting"][0].as_py())
        is_probe, first_side = next(sides)
        if not is_probe:
            build_side = pa.concat_batches(list(first_side))
            yield from kernel(
                build_side,
                (batch for _, probe_batches in sides for batch in probe_batches),
            )

    return _map_groups(rows, tile, "visiting", probe_tile, fields)
