"""Block-partitioned generation and aggregation of large numbers of indexed business pairs.

A business is assigned to a block by its index modulo the block count, and a pair to the lower of
its two blocks. Each user's ratings are sorted by block, so a block only needs the tail (suffix)
starting at its own first business. Each tail is packed and shuffled once, however many pairs it
produces.

Hot businesses have no block. They sort after the other businesses, whose blocks generate their
pairs. The remaining pairs are hash-partitioned by user across all blocks and produce partial sums.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sluicebox.operators.packing import (
    dictionary_encode,
    dictionary_decode,
    packed,
    find_runs,
    spans,
    unpack_array,
)
from sluicebox.operators.skew import member_tiles, estimate_pair_count

# Below this threshold, pairs are generated faster without Python workers.
MIN_PAIRS = 1_000_000
PAIRS_PER_BLOCK = 4_000_000
# A block that receives more ratings than this aggregates in batches and also emits partial sums.
MAX_HELD_RATINGS = 6_000_000
# Target pairs per chunk of a block. A chunk ends with the first business that exceeds the target.
SLICE_PAIRS = 1 << 18

# Rating bit flags. Two ratings in a tile form a pair if together they set both _LOW and _HIGH.
_WANTED, _HOT, _LOW, _HIGH = 1, 2, 4, 8
_RATING = ["business", "stars", "mask", "flags"]
# Each tail stores its length and the number of leading businesses local to the block ("own").
_CELLS = ["lengths", "own", "ranks", "steps", "stars", "mask", "flags"]
_MESSAGES = "block int, ratings bigint, " + ", ".join(
    f"{name} binary" for name in _CELLS
)
_SUMS = {
    "partial": "boolean",
    **dict.fromkeys(["business_a", "business_b", "shared", "co_raters"], "bigint"),
    **dict.fromkeys(["sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"], "double"),
    **dict.fromkeys(["inexact_a", "inexact_b"], "bigint"),
}


def blocks_for(histories: DataFrame) -> int:
    """Return the block count for the per-user ``rows`` counts, or 0 below ``MIN_PAIRS`` pairs."""
    num_pairs = estimate_pair_count(histories)
    return 0 if num_pairs < MIN_PAIRS else -(-num_pairs // PAIRS_PER_BLOCK)


def _encode_columns(columns: Sequence[np.ndarray], num_blocks: int) -> list[bytes]:
    """Encode tails as compact ``_CELLS`` values, since each rating is replicated to many blocks.

    A business is stored as its rank within its block and its delta-encoded block id. Mask bits that
    none of the tail's local businesses set are cleared, because no pair can share them.
    """
    lengths, local_counts, business, stars, mask, flags = columns
    local_masks = mask[spans(np.cumsum(lengths) - lengths, local_counts)]
    mask = mask & np.bitwise_or.reduceat(
        local_masks, np.cumsum(local_counts) - local_counts
    ).repeat(lengths)
    int_columns = [
        lengths,
        local_counts,
        business // num_blocks,
        np.diff(business, prepend=0) % num_blocks,
    ]
    return [
        *map(packed, int_columns),
        dictionary_encode(stars),
        dictionary_encode(mask),
        packed(flags),
    ]


def _decode_columns(
    cells: Sequence[pa.BinaryScalar], num_blocks: int
) -> list[np.ndarray]:
    """Decode the output of ``_encode_columns``. Cleared mask bits are not restored."""
    (lengths, local_counts, ranks, block_deltas), (stars, mask, flags) = (
        map(unpack_array, cells[:4]),
        cells[4:],
    )
    values = [
        dictionary_decode(stars, np.float64),
        dictionary_decode(mask),
        unpack_array(flags, np.int8),
    ]
    return [
        lengths,
        local_counts,
        ranks * num_blocks + np.cumsum(block_deltas) % num_blocks,
        *values,
    ]


def _build_tail_batches(
    tiles: pa.RecordBatch, num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield one message of encoded tails for each block that generates pairs from ``tiles``."""
    tile_idx = tiles["business"].value_parent_indices().to_numpy().astype(np.int64)
    business, _, _, flags = ratings = [
        tiles[name].flatten().to_numpy() for name in _RATING
    ]
    block_key = np.where(
        flags & _WANTED,
        np.where(flags & _HOT, num_blocks, business % num_blocks),
        num_blocks + 1,
    )
    order = np.lexsort([business, block_key, tile_idx])
    starts, local_counts = find_runs(tile_idx * (num_blocks + 2) + block_key[order])
    tile_idx = tile_idx[starts]
    block_key = block_key[order[starts]]
    lengths = (
        np.cumsum(tiles["business"].value_lengths().to_numpy(), dtype=np.int64)[
            tile_idx
        ]
        - starts
    )
    target_blocks = np.where(
        block_key == num_blocks, tiles["home"].to_numpy()[tile_idx], block_key
    )
    selected = np.flatnonzero((lengths > 1) & (target_blocks < num_blocks))
    selected = selected[np.argsort(target_blocks[selected], kind="stable")]
    for offset, count in zip(*find_runs(target_blocks[selected])):
        tails = selected[offset : offset + count]
        rating_idx = order[spans(starts[tails], lengths[tails])]
        columns = [
            lengths[tails],
            local_counts[tails],
            *(column[rating_idx] for column in ratings),
        ]
        header = [target_blocks[tails[:1]].astype(np.int32), [len(rating_idx)]]
        payload = [[encoded] for encoded in _encode_columns(columns, num_blocks)]
        yield pa.record_batch([*header, *payload], ["block", "ratings", *_CELLS])


def build_block_messages(
    rated: DataFrame, histories: DataFrame, num_blocks: int
) -> DataFrame:
    """Encode the tails of all user histories and repartition them by target block."""
    flags_expr = (
        f"tinyint(IF(m.wanted, {_WANTED}, 0) + IF(m.hot, {_HOT}, 0)"
        f" + IF(m._block = _low, {_LOW}, 0) + IF(m._block = _high, {_HIGH}, 0))"
    )
    tiles = member_tiles(rated, ["user_id"], "business", histories).selectExpr(
        *(f"_members.{name} AS {name}" for name in ("business", "stars", "mask")),
        f"transform(_members, m -> {flags_expr}) AS flags",
        f"pmod(hash(user_id, _low, _high), {num_blocks}) AS home",
    )

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            message
            for batch in batches
            for message in _build_tail_batches(batch, num_blocks)
        )

    return tiles.mapInArrow(build_messages, _MESSAGES).repartitionById(
        num_blocks, "block"
    )


def _sum_by_business_pair(
    ratings: Sequence[np.ndarray], a: np.ndarray, b: np.ndarray, whole: bool
) -> pa.RecordBatch:
    """Aggregate the pairs of ``ratings`` at indices ``a`` and ``b`` by business pair."""
    business, stars, mask, flags = ratings
    pair_keys = business[a] * (business[b].max() + 1) + business[b]
    order = np.argsort(pair_keys)
    starts, counts = find_runs(pair_keys[order])
    first_a = a[order[starts]]
    first_b = b[order[starts]]
    shared_bits = mask[first_a] & mask[first_b]
    is_partial = (flags[first_a] & _HOT > 0) | (not whole)
    should_emit = (counts > 1) | (shared_bits != 0) | is_partial
    order = order[spans(starts[should_emit], counts[should_emit])]
    counts = counts[should_emit]
    a, b, starts = a[order], b[order], np.cumsum(counts) - counts
    a, b = np.where(
        (flags[b] & _WANTED > 0) & (business[b] < business[a]), [b, a], [a, b]
    )
    x, y = stars[a], stars[b]
    # Overflowing sums are detected downstream from their count of inexact star values.
    with np.errstate(all="ignore"):
        inexact = [
            ((np.rint(4 * s) != 4 * s) | (abs(s) > 16)).astype(np.int64) for s in (x, y)
        ]
        sums = [
            np.add.reduceat(term, starts)
            for term in (x, y, x * x, y * y, x * y, *inexact)
        ]
    pair_ids = business[a[starts]], business[b[starts]]
    return pa.record_batch(
        [is_partial[should_emit], *pair_ids, shared_bits[should_emit], counts, *sums],
        list(_SUMS),
    )


def _compute_pair_sums(
    held: Sequence[Sequence[pa.BinaryScalar]], num_blocks: int, whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield pair sums for the messages buffered in ``held``; ``whole`` marks a complete block."""
    columns = (_decode_columns(cells, num_blocks) for cells in held)
    lengths, local_counts, *ratings = map(np.concatenate, zip(*columns))
    (business, _, _, flags), tail_ends = ratings, np.cumsum(lengths)
    left_idx = spans(tail_ends - lengths, local_counts)
    order = np.argsort(business[left_idx])
    left_idx, pair_counts = (
        left_idx[order],
        (tail_ends.repeat(local_counts) - left_idx - 1)[order],
    )
    business_starts, _ = find_runs(business[left_idx])
    split_points, _ = find_runs(
        (np.cumsum(pair_counts) - pair_counts)[business_starts] // SLICE_PAIRS
    )
    for chunk in (
        slice(*bounds)
        for bounds in pairwise([*business_starts[split_points], len(left_idx)])
    ):
        a = left_idx[chunk].repeat(pair_counts[chunk])
        b = spans(left_idx[chunk] + 1, pair_counts[chunk])
        is_pair = (flags[a] | flags[b]) & (_LOW | _HIGH) == _LOW | _HIGH
        if is_pair.any() and len(
            sums := _sum_by_business_pair(ratings, a[is_pair], b[is_pair], whole)
        ):
            yield sums


def compute_block_sums(
    rated: DataFrame, histories: DataFrame, num_blocks: int
) -> DataFrame:
    """Compute sums over the co-raters of each pair with at least one ``wanted`` business.

    ``rated`` holds ``(user_id, business, stars)`` plus the business's ``wanted``, ``hot`` and
    64-bit ``mask``. ``histories`` holds the ``rows`` count per user. ``business_a`` is always
    wanted, and has the lower index if both are. ``shared`` is the bitwise AND of the two masks; if
    it is zero, a pair with one co-rater may be omitted. ``partial`` rows need further aggregation.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        buffered_ratings = 0
        is_complete = True
        for _, num_ratings, *cells in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            if buffer and buffered_ratings + num_ratings.as_py() > buffer_limit:
                yield from _compute_pair_sums(buffer, num_blocks, False)
                buffer = []
                buffered_ratings = 0
                is_complete = False
            buffer.append(cells)
            buffered_ratings += num_ratings.as_py()
        if buffer:
            yield from _compute_pair_sums(buffer, num_blocks, is_complete)

    buffer_limit = MAX_HELD_RATINGS
    schema = ", ".join(map(" ".join, _SUMS.items()))
    return build_block_messages(rated, histories, num_blocks).mapInArrow(
        aggregate_partition, schema
    )
