"""Exact maximum inner product search, without scoring every user against every business.

A user's ranking depends only on the direction of their vector. Users are grouped into grid cells by
direction, and within a cell each business has a lower and an upper score bound. If ``depth``
businesses have lower bounds that reach a threshold, those with upper bounds below it are pruned.
Cells are then subdivided, each child inheriting its parent's candidates, until the lists are short.
The bounds are tight for low ranks; for high ranks they prune less, but the result is still exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, desc, explode, expr, lit

from sluicebox.operators.skew import fan_out_partition_count, lookup_join
from sluicebox.sources.scratch import materialize

# Each level subdivides the cells by this factor along every axis.
REFINEMENT = 16
MAX_LEVELS = 5
# Refinement stops once the candidate lists average at most this multiple of the required length.
ACCEPTED_SLACK = 8


def _cell_key(level: int, rank: int) -> Column:
    coordinates = [
        f"floor(direction[{i}] * {REFINEMENT**level})" for i in range(rank) if level
    ]
    return expr(f"concat_ws(',', {', '.join(['tier', *coordinates])})")


def _summarise_cells(users: DataFrame, level: int, rank: int) -> DataFrame:
    """Return each cell's parent, user count, maximum ``depth`` and bounding box of directions."""
    corners = [
        expr(
            f"array({', '.join(f'{agg}(direction[{i}])' for i in range(rank))}) AS {agg}_corner"
        )
        for agg in ("min", "max")
    ]
    keys = [
        _cell_key(level - 1, rank).alias("parent"),
        _cell_key(level, rank).alias("cell"),
    ]
    aggregates = [count("*").alias("users"), F.max("depth").alias("depth")]
    return materialize(users.groupBy(*keys).agg(*aggregates, *corners))


def _prune_candidates(
    candidates: DataFrame, cells: DataFrame, centroid: list[float], bin_width: float
) -> DataFrame:
    """For each cell, keep the parent's candidates that can still rank in the top ``depth``."""

    def score_bound_expr(sql_func: str) -> str:
        # Translating all businesses by the same vector preserves rankings but tightens the bounds.
        offsets = [
            f"(business_factors[{i}] - ({mean}D))" for i, mean in enumerate(centroid)
        ]
        corner_products = [
            f"min_corner[{i}] * {x}, max_corner[{i}] * {x}"
            for i, x in enumerate(offsets)
        ]
        terms = [f"{sql_func}({products})" for products in corner_products]
        return f"({' + '.join(terms)}) / {bin_width}D"

    parent_candidates = candidates.selectExpr(
        "cell AS parent", "business_id", "business_factors"
    )
    cell_candidates = lookup_join(parent_candidates, cells, ["parent"], fans_out=True)
    # Unlike a sort, a histogram of the lower bounds can be partially aggregated before the shuffle.
    histogram = cell_candidates.groupBy(
        "cell", "depth", expr(f"floor({score_bound_expr('least')}) AS bar")
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("cell").orderBy(desc("bar"))
    )
    thresholds = (
        histogram.withColumn("reached", cumulative_count)
        .filter("reached >= depth")
        .groupBy("cell")
        .agg(F.max("bar").alias("bar"))
    )
    cells_with_thresholds = materialize(cells.join(thresholds, "cell", "left"))
    return materialize(
        lookup_join(parent_candidates, cells_with_thresholds, ["parent"], fans_out=True)
        .filter(f"bar IS NULL OR {score_bound_expr('greatest')} >= bar - 1e-3")
        .select("cell", "users", "business_id", "business_factors")
    )


def generate_candidate_pairs(
    users: DataFrame, businesses: DataFrame, rank: int
) -> DataFrame:
    """Pair each user with candidate businesses guaranteed to include their top ``depth``.

    ``users`` has ``user_id``, ``user_factors`` and ``depth``; ``businesses`` has ``business_id``
    and ``business_factors``. Businesses tied at the cutoff are included.
    """
    norm = expr("sqrt(aggregate(user_factors, 0D, (sum, x) -> sum + x * x))")
    # Users with a large depth get separate cells, so they do not inflate other candidate lists.
    users = users.withColumn("length", norm).selectExpr(
        *users.columns,
        "transform(user_factors, x -> coalesce(try_divide(x, length), 0D)) AS direction",
        "ceil(log(4, depth)) AS tier",
    )
    tiers, total_depth = users.agg(collect_set("tier"), F.sum("depth")).first()
    factor_exprs = [f"business_factors[{i}]" for i in range(rank)]
    stddev_sum = " + ".join(f"stddev_pop({factor})" for factor in factor_exprs)
    *centroid, scale = businesses.selectExpr(
        *[f"nvl(avg({x}), 0D)" for x in factor_exprs], stddev_sum
    ).first()

    root_cells = explode(lit([str(tier) for tier in tiers]).cast("array<string>"))
    candidates = businesses.withColumn("cell", root_cells)
    for level in range(1, MAX_LEVELS + 1):
        bin_width = (scale or 1.0) / REFINEMENT ** (level + 1)
        repartitioned = candidates.repartition(
            fan_out_partition_count(candidates), "business_id"
        )
        candidates = _prune_candidates(
            repartitioned, _summarise_cells(users, level, rank), centroid, bin_width
        )
        if (candidates.agg(F.sum("users")).first()[0] or 0) <= ACCEPTED_SLACK * (
            total_depth or 0
        ):
            break
    user_cells = users.select(
        "user_id", "user_factors", "depth", _cell_key(level, rank).alias("cell")
    )
    user_cells = user_cells.repartition(fan_out_partition_count(user_cells), "user_id")
    return lookup_join(
        user_cells, candidates.drop("users"), ["cell"], fans_out=True
    ).drop("cell")


def prune_to_local_top_k(scored: DataFrame) -> DataFrame:
    """Keep each user's top ``depth`` ``(user_id, business_id, score)`` rows per Arrow batch.

    The join emits a user's candidates contiguously, so little more than the top ``depth`` remain,
    and Spark does not have to sort or shuffle the rest. Ties are broken by lowest id.
    """

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            user_ids, business_ids, scores, depths = (
                column.to_numpy() for column in batch.columns
            )
            # Spark ranks NaN above every number.
            order = np.lexsort([business_ids, -scores, ~np.isnan(scores), user_ids])
            positions = np.arange(len(order)) - user_ids[order].searchsorted(
                user_ids[order]
            )
            yield batch.drop_columns("depth").take(order[positions < depths[order]])

    scored = scored.select("user_id", "business_id", "score", "depth")
    return scored.mapInArrow(prune_batches, scored.drop("depth").schema)
