"""Block joins of requests with user rating histories and then with a large model's neighbours.

Joining a request with every rating of its user produces far more candidate rows than any input has.
To avoid shuffling the candidates or the model row by row, each task sorts its rows by destination
block and sends them as messages of packed columns. Each block keeps its partition of the model in
memory (the build side) and streams the requests (the probe side) one message at a time.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence

from sluicebox.operators.packing import (
    dictionary_encode,
    dictionary_decode,
    packed,
    find_runs,
    spans,
    unpack_array,
)
from sluicebox.operators.skew import TILE_SIDE, HotKeys, estimate_key_sizes

# Models with fewer links than this are faster to join without Python workers.
MIN_LINKS = 1_000_000
# Target rows per block for the build side (ratings or links) and the probe side (candidates).
HELD_PER_BLOCK = 1_000_000
TRIED_PER_BLOCK = 4_000_000
# Target rows per chunk that a task sorts and packs, and per output batch.
SENT_ROWS = 1 << 20
SLICE_ROWS = 1 << 16

_VALUES = ("stars", "similarity")
_MESSAGES = "block int, held boolean, cells array<binary>"


def blocks_for(requests: DataFrame, rating_count: int, link_count: int) -> int:
    """Return the block count given each request's ``ratings`` count, or 0 for a small model."""
    if link_count < MIN_LINKS:
        return 0
    build_rows = max(link_count, rating_count)
    probe_rows = requests.agg(F.sum("ratings")).first()[0] or 0
    parallelism = requests.sparkSession.sparkContext.defaultParallelism
    return max(
        -(-build_rows // HELD_PER_BLOCK), -(-probe_rows // TRIED_PER_BLOCK), parallelism
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _pack_block_messages(
    df: DataFrame, block: str, names: Sequence[str], held: bool
) -> DataFrame:
    """Pack the columns in ``names`` into messages per ``block``, sorted by the first column."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches, chunk_size):
            block_ids, *columns = (column.to_numpy() for column in chunk.columns)
            order = np.lexsort([columns[0], block_ids])
            for indices in np.split(order, find_runs(block_ids[order])[0][1:]):
                cells = [
                    encode(column[indices]) for encode, column in zip(encoders, columns)
                ]
                message = {
                    "block": block_ids[indices[:1]],
                    "held": [held],
                    "cells": [cells],
                }
                yield pa.record_batch(message)

    chunk_size = SENT_ROWS
    encoders = [dictionary_encode if name in _VALUES else packed for name in names]
    cast_exprs = [
        f"{'double' if name in _VALUES else 'bigint'}({name}) AS {name}"
        for name in names
    ]
    return df.selectExpr(f"int({block}) AS block", *cast_exprs).mapInArrow(
        pack_partition, _MESSAGES
    )


def _decode_columns(cells: pa.ListScalar, names: Sequence[str]) -> list[np.ndarray]:
    return [
        dictionary_decode(cell, np.float64) if name in _VALUES else unpack_array(cell)
        for name, cell in zip(names, cells)
    ]


def _block_join(
    probe_df: DataFrame,
    held: DataFrame,
    keys: Sequence[str],
    num_blocks: int,
    salt_expr: str,
) -> DataFrame:
    """Inner join ``probe_df`` with the build side ``held`` on a user ID or two business IDs.

    Rows are hash partitioned into blocks by the first join key. For hot keys, ``salt_expr`` offsets
    the block ID.
    """
    probe_cols, build_cols = (
        [c for c in df.drop(*keys).columns if c[0] != "_"] for df in (probe_df, held)
    )
    output_cols = [*keys, *probe_cols, *build_cols]
    num_keys = len(keys)
    batch_size = SLICE_ROWS

    def encode_key(columns: Sequence[np.ndarray]) -> np.ndarray:
        return columns[0] if num_keys == 1 else (columns[0] << 32) + columns[1]

    def build_lookup(chunks: Iterator[list[np.ndarray]]) -> list[np.ndarray]:
        columns = [np.concatenate(column) for column in zip(*chunks)]
        order = np.argsort(encode_key(columns), kind="stable")
        return [column[order] for column in (encode_key(columns), *columns[num_keys:])]

    def probe_lookup(
        columns: list[np.ndarray], lookup: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        starts = lookup[0].searchsorted(encode_key(columns))
        counts = lookup[0].searchsorted(encode_key(columns), "right") - starts
        batch_starts, _ = find_runs((counts.cumsum() - counts) // batch_size)
        for rows in (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(counts)])
        ):
            if len(indices := spans(starts[rows], counts[rows])):
                repeated = [column[rows].repeat(counts[rows]) for column in columns]
                yield pa.record_batch(
                    repeated + [column[indices] for column in lookup[1:]], output_cols
                )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = []
        messages = (
            row for batch in batches for row in zip(batch["held"], batch["cells"])
        )
        for is_build_side, group in groupby(messages, lambda row: row[0].as_py()):
            if is_build_side:
                lookup = build_lookup(
                    _decode_columns(cells, [*keys, *build_cols]) for _, cells in group
                )
            elif lookup:
                for _, cells in group:
                    yield from probe_lookup(
                        _decode_columns(cells, [*keys, *probe_cols]), lookup
                    )

    block_expr = f"pmod(bigint(hash({keys[0]})) + {salt_expr}, {num_blocks})"
    messages_df = _pack_block_messages(held, block_expr, [*keys, *build_cols], True)
    messages_df = messages_df.union(
        _pack_block_messages(probe_df, block_expr, [*keys, *probe_cols], False)
    )
    sorted_df = messages_df.repartitionById(num_blocks, "block").sortWithinPartitions(
        desc("held")
    )
    schema = ", ".join(
        f"{name} {'double' if name in _VALUES else 'bigint'}" for name in output_cols
    )
    return sorted_df.mapInArrow(join_partition, schema)


def join_histories(
    requests: DataFrame, history: DataFrame, num_blocks: int
) -> DataFrame:
    """Join each ``(user_id, business_id)`` with every ``(neighbour_id, stars)`` of its user.

    Blocks keep whole histories in memory, so each user's ``history`` must be bounded in length.
    Users with many requests are salted across blocks, and their history is replicated once to each.
    """
    keys = ["user_id"]
    hot_keys = HotKeys(
        estimate_key_sizes(requests, keys, TILE_SIDE), keys, fans_out=True
    )
    replicated_history = hot_keys.replicated(history).filter(col("_salt") < num_blocks)
    return _block_join(
        hot_keys.salted(requests), replicated_history, keys, num_blocks, "_salt"
    )


def join_similarities(
    candidates: DataFrame,
    neighbours: DataFrame,
    requests: DataFrame,
    num_blocks: int,
    neighbour_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join candidate ratings with ``neighbours`` to add their ``similarity``.

    All rows of a request go to one task unless its business is a hot key, with many ``neighbours``
    or a large total of ``ratings`` across its ``requests``. Hot keys are salted by neighbour.
    Finding long neighbour lists takes an extra scan unless ``neighbour_counts`` provides their
    lengths in a ``rows`` column.
    """

    def explode_ratings(df: DataFrame) -> DataFrame:
        return df.select(*keys, explode(sequence(lit(1), "ratings")))

    keys = ["business_id"]
    neighbour_counts = (
        estimate_key_sizes(neighbours, keys)
        if neighbour_counts is None
        else neighbour_counts
    )
    key_sizes = neighbour_counts.union(
        estimate_key_sizes(requests, keys, expand=explode_ratings)
    )
    hot_keys = HotKeys(key_sizes.groupBy(keys).agg(F.sum("rows").alias("rows")), keys)
    join_inputs = map(hot_keys.with_splits, (candidates, neighbours))
    salt_expr = "pmod(hash(neighbour_id), _splits)"
    return _block_join(*join_inputs, [*keys, "neighbour_id"], num_blocks, salt_expr)
