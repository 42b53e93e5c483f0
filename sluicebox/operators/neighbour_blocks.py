"""Item-based candidate scoring, aggregated in the partition that holds each user's history.

Candidates far outnumber ratings, so they are never shuffled. Users are partitioned into blocks, and
each block receives a business's neighbour list once, however many of its users rated it. Users with
the same longest neighbour list are co-located, since their other businesses tend to overlap too.

The longest lists would make this quadratic, so they are lookup-only (``held``): they generate no
candidates, and a block receives only their entries for candidates generated by its other lists.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    sort_array,
    struct,
)

from sluicebox.operators.skew import fan_out_partition_count, lookup_join
from sluicebox.operators.tabular import union_all
from sluicebox.sources.scratch import materialize

# Target number of neighbour list entries scanned per block, and aggregated per chunk of a block.
ENTRIES_PER_BLOCK = 1 << 25
ENTRIES_PER_STEP = 1 << 18
# Predictions that differ by more than this cannot tie when rounded to nine decimal places.
TIE_MARGIN = 2e-9

_SCORED = "user_id bigint, business_id bigint, prediction double, neighbours bigint"


def _flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _top_k_mask(user: np.ndarray, prediction: np.ndarray, count: int) -> np.ndarray:
    """Flag each user's top ``count`` predictions and possible ties. ``user`` must be sorted."""
    scores = np.where(np.isnan(prediction), np.inf, prediction)
    scores_desc = scores[np.lexsort([-scores, user])]
    top_k_end = np.minimum(
        user.searchsorted(user) + max(count, 1), user.searchsorted(user, "right")
    )
    return scores >= scores_desc[top_k_end - 1] - TIE_MARGIN


def _score_block(
    histories: pa.Table,
    neighbour_lists: pa.Table,
    held: Sequence[int],
    count: int,
    min_neighbours: int,
) -> pa.Table:
    user_ids = histories["user_id"].to_numpy()
    list_ids = neighbour_lists["business_id"].to_numpy()
    (rated_ids, history_lengths), (stars, _) = _flatten_list_column(
        histories["rated"]
    ), _flatten_list_column(histories["stars"])
    (neighbour_ids, list_lengths), (similarities, _) = _flatten_list_column(
        neighbour_lists["links"]
    ), _flatten_list_column(neighbour_lists["similarities"])
    rater_idx, list_ends = (
        np.arange(len(user_ids)).repeat(history_lengths),
        list_lengths.cumsum(),
    )
    key_stride = max(neighbour_ids.max(), rated_ids.max()) + 1
    rated_keys = np.append(
        np.sort(rater_idx * key_stride + rated_ids), len(user_ids) * key_stride
    )

    lookups = []
    for row in np.flatnonzero(np.isin(list_ids, held)):
        rating_mask = rated_ids == list_ids[row]
        entries = slice(list_ends[row] - list_lengths[row], list_ends[row])
        user_stars = np.bincount(
            rater_idx[rating_mask], stars[rating_mask], len(user_ids)
        )
        has_rated = np.bincount(rater_idx[rating_mask], minlength=len(user_ids)) > 0
        lookups.append(
            (has_rated, user_stars, neighbour_ids[entries], similarities[entries])
        )

    generates_candidates = ~np.isin(rated_ids, held)
    order = list_ids.argsort()
    lookup_counts = np.bincount(
        rater_idx[~generates_candidates], minlength=len(user_ids)
    )
    rater_idx, stars = rater_idx[generates_candidates], stars[generates_candidates]
    list_idx = order[
        list_ids.searchsorted(rated_ids[generates_candidates], sorter=order)
    ]

    def score_chunk(chunk: slice) -> list[np.ndarray]:
        lengths = list_lengths[list_idx[chunk]]
        entry_idx = (list_ends[list_idx[chunk]] - lengths.cumsum()).repeat(
            lengths
        ) + np.arange(lengths.sum())
        pair_keys = (rater_idx[chunk] * key_stride).repeat(lengths) + neighbour_ids[
            entry_idx
        ]
        weights = similarities[entry_idx]
        pair_keys, group_idx, neighbour_counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        sums = [
            np.bincount(group_idx, values)
            for values in (weights * stars[chunk].repeat(lengths), weights)
        ]
        eligible = np.flatnonzero(
            neighbour_counts + lookup_counts[pair_keys // key_stride] >= min_neighbours
        )
        eligible = eligible[
            rated_keys[rated_keys.searchsorted(pair_keys[eligible])]
            != pair_keys[eligible]
        ]
        neighbour_counts, weighted_sums, weight_totals = (
            values[eligible] for values in (neighbour_counts, *sums)
        )
        user_idx, candidate_ids = np.divmod(pair_keys[eligible], key_stride)
        for has_rated, user_stars, lookup_ids, lookup_similarities in lookups:
            positions = lookup_ids[:-1].searchsorted(candidate_ids)
            matched = has_rated[user_idx] & (lookup_ids[positions] == candidate_ids)
            neighbour_counts[matched] += 1
            weighted_sums[matched] += (
                lookup_similarities[positions[matched]] * user_stars[user_idx[matched]]
            )
            weight_totals[matched] += lookup_similarities[positions[matched]]
        selected, prediction = (
            np.flatnonzero(neighbour_counts >= min_neighbours),
            weighted_sums / weight_totals,
        )
        selected = selected[
            _top_k_mask(user_idx[selected], prediction[selected], count)
        ]
        return [
            values[selected]
            for values in (
                user_ids[user_idx],
                candidate_ids,
                prediction,
                neighbour_counts,
            )
        ]

    user_starts = np.flatnonzero(np.diff(rater_idx, prepend=-1))
    chunk_starts = user_starts[
        np.diff(
            list_lengths[list_idx].cumsum()[user_starts] // ENTRIES_PER_STEP, prepend=-1
        )
        > 0
    ]
    chunks = (slice(*bounds) for bounds in pairwise([*chunk_starts, len(list_idx)]))
    column_names = ["user_id", "business_id", "prediction", "neighbours"]
    return pa.concat_tables(
        pa.table(score_chunk(chunk), column_names) for chunk in chunks
    )


def _group_neighbour_lists(neighbours: DataFrame, *keys: str) -> DataFrame:
    entries = sort_array(collect_list(struct("neighbour_id", "similarity"))).alias(
        "entries"
    )
    return (
        neighbours.groupBy(*keys)
        .agg(entries)
        .selectExpr(
            *keys, "entries.neighbour_id AS links", "entries.similarity AS similarities"
        )
    )


def select_top_candidates(
    histories: DataFrame,
    neighbours: DataFrame,
    held: Sequence[int],
    count: int,
    min_neighbours: int,
) -> DataFrame:
    """Return each user's top ``count`` unrated businesses, including possible ties.

    Candidates need at least ``min_neighbours`` neighbours among the user's rated businesses.

    ``histories`` is a materialized table with one row per ``user_id``, holding the ``rated``
    businesses that have neighbours and their ``stars``. Among those not in ``held``, ``anchor`` has
    the longest neighbour list and ``work`` is the total neighbour count. Each history must have at
    least one business outside ``held`` and fewer than ``min_neighbours`` in it.
    """
    total_entries = histories.agg(F.sum("work")).first()[0] or 0
    parallelism = histories.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        -(-total_entries // ENTRIES_PER_BLOCK),
        min(fan_out_partition_count(histories), parallelism),
    )
    salt_buckets = ceil(F.sum("work") * (4 * num_blocks / max(total_entries, 1))).alias(
        "pieces"
    )
    skewed_anchors = materialize(
        histories.groupBy("anchor").agg(salt_buckets).filter("pieces > 1")
    )
    block_expr = f"pmod(hash(anchor, pmod(hash(user_id), nvl(pieces, 1))), {num_blocks}) AS block"
    block_histories = lookup_join(histories, skewed_anchors, ["anchor"], "left")
    block_histories = block_histories.selectExpr(
        block_expr, "user_id", "rated", "stars"
    )

    is_lookup_only = col("business_id").isin(list(held))
    required_lists = block_histories.select(
        "block", explode("rated").alias("business_id")
    ).filter(~is_lookup_only)
    target_blocks = required_lists.groupBy("business_id").agg(
        collect_set("block").alias("blocks")
    )
    target_blocks = materialize(target_blocks)
    # The semi-join avoids aggregating potentially long lists that no block needs.
    required_neighbours = neighbours.filter(~is_lookup_only).join(
        target_blocks, "business_id", "semi"
    )
    full_lists = (
        _group_neighbour_lists(
            required_neighbours.repartition("business_id"), "business_id"
        )
        .join(target_blocks.hint("merge"), "business_id")
        .selectExpr("explode(blocks) AS block", "business_id", "links", "similarities")
        .repartitionById(num_blocks, "block")
        .persist()
    )
    try:
        full_lists.count()
        candidates = full_lists.selectExpr(
            "block", "explode(links) AS neighbour_id"
        ).distinct()
        lookup_entries = candidates.join(
            neighbours.filter(is_lookup_only), "neighbour_id"
        )
        lookup_entries = _group_neighbour_lists(
            lookup_entries.repartitionById(num_blocks, "block"), "block", "business_id"
        )

        def score_cogroup(combined: pa.Table, neighbour_lists: pa.Table) -> pa.Table:
            lookup_lists = combined.filter(combined["user_id"].is_null()).select(
                neighbour_lists.column_names
            )
            neighbour_lists = pa.concat_tables(
                [neighbour_lists, lookup_lists.cast(neighbour_lists.schema)]
            )
            user_histories = combined.filter(combined["user_id"].is_valid())
            return _score_block(
                user_histories, neighbour_lists, held, count, min_neighbours
            )

        # Union the lookup entries with the user histories to avoid reshuffling the full lists.
        grouped_users = (
            union_all(block_histories, lookup_entries)
            .repartitionById(num_blocks, "block")
            .groupBy("block")
        )
        grouped_lists = full_lists.toDF(*full_lists.columns).groupBy("block")
        return materialize(
            grouped_users.cogroup(grouped_lists).applyInArrow(score_cogroup, _SCORED)
        )
    finally:
        full_lists.unpersist()
