"""Pearson similarity of businesses over their common raters.

The correlation is derived from a few sums (sufficient statistics) per business pair. The sums are
aggregated in the task that generates the pairs, can be merged from several sources, and can be
updated incrementally when ratings change. The rare pairs whose sums are numerically unstable,
because their stars are very close, huge or tiny, are recomputed from centred and scaled values.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    nvl,
    struct,
    when,
)

from sluicebox.functions.numbers import is_finite
from sluicebox.operators.matrix import RatingMatrix
from sluicebox.operators.pair_blocks import compute_block_sums, blocks_for
from sluicebox.operators.ratings import (
    OWNER_KINDS,
    OWNER_KEYS,
    explode_by_owner,
    filter_by_kind,
    rating_counts,
)
from sluicebox.operators.skew import (
    TILE_SIDE,
    HotKeys,
    fan_out_partition_count,
    lookup_join,
    estimate_key_sizes,
    tiled_pairs,
)
from sluicebox.operators.tabular import union_all
from sluicebox.session import estimate_size_bytes
from sluicebox.sources.scratch import materialize, materialize_ids
from sluicebox.sources.store import Transform

BUSINESSES = ["business_a", "business_b"]
# The last two count the stars that are not small multiples of 0.25 and may cause rounding error.
SUMS = [
    "co_raters",
    "sum_a",
    "sum_b",
    "sum_aa",
    "sum_bb",
    "sum_ab",
    "inexact_a",
    "inexact_b",
]
# Sums of this many stars (up to 16, in steps of 0.25) and their products are exact in a double.
MAX_EXACT_RATERS = 1 << 20

# Similarities this close to zero are floating-point noise.
ZERO_TOLERANCE = 1e-9
# Inexact sums are considered stable if the variance exceeds this fraction of the mean square.
MIN_RELATIVE_SPREAD = 1e-4
# A sum of squares that shrinks by more than this factor has lost too much precision to reuse.
MAX_CANCELLATION = 100

# Users with more ratings than this are heavy users; avoid expanding their histories into pairs.
LONG_HISTORY = 1000
# Pair tables are mostly ids, which only compress with entropy coding.
PAIR_COMPRESSION = "zstd"

# Writes and returns pairs. Like ``Store.fill``, it also takes their size in bytes, a predicate for
# the unstable rows and a transform that recomputes them.
PairWriter = Callable[[DataFrame, int, Column, Transform], DataFrame]


@dataclass(frozen=True)
class HeavyUsers:
    """The ``users`` whose ``rows`` count exceeds ``limit``, and a superset of their ``ratings``."""

    limit: int
    users: DataFrame
    ratings: DataFrame

    @classmethod
    def among(cls, ratings: DataFrame, owners: DataFrame) -> "HeavyUsers":
        """Find the heavy users in ``owners`` without scanning the indexed ``ratings``."""
        users = rating_counts(owners, "user").filter(col("rows") > LONG_HISTORY)
        return cls(LONG_HISTORY, materialize(users), ratings)


def heavy_users(matrix: RatingMatrix) -> HeavyUsers | None:
    """Return the heavy users with only their ratings materialized, or None if there are none."""
    if matrix.longest_history <= LONG_HISTORY:
        return None
    users = HeavyUsers.among(matrix.cells, matrix.owners).users
    heavy_ratings = lookup_join(matrix.cells, users, ["user_id"], "semi", sizes=users)
    return HeavyUsers(LONG_HISTORY, users, materialize(heavy_ratings))


def _sum_term_exprs(a: str = "stars_a", b: str = "stars_b") -> dict[str, str]:
    """Build the SQL term that ratings ``a`` and ``b`` add to each sum; zero if either is null."""
    inexact = [
        f"int(rint(4 * {stars}) != 4 * {stars} OR abs({stars}) > 16)"
        for stars in (a, b)
    ]
    terms = ["1", a, b, f"{a} * {a}", f"{b} * {b}", f"{a} * {b}", *inexact]
    return {
        name: f"IF({a} IS NULL OR {b} IS NULL, 0, {term})"
        for name, term in zip(SUMS, terms)
    }


def _with_sum_terms(co_rated: DataFrame) -> DataFrame:
    return co_rated.selectExpr(
        "*", *[f"{term} AS {name}" for name, term in _sum_term_exprs().items()]
    )


def _sum_aggregates() -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in SUMS]


def _sum_by_business_pair(terms: DataFrame, *extra_cols: Column) -> DataFrame:
    return terms.groupBy(*BUSINESSES, *extra_cols).agg(*_sum_aggregates())


def _sanitise_correlation(pearson: str) -> str:
    """Clamp a correlation to [-1, 1]; undefined (including NaN) or negligible values become 0."""
    is_valid = f"abs({pearson}) > {ZERO_TOLERANCE} AND abs({pearson}) < 2"
    return f"IF({is_valid}, greatest(-1D, least(1D, {pearson})), 0D)"


def _similarity() -> Column:
    """Compute the correlation from the sums, or null if they are numerically unstable."""

    def variance_exprs(side: str) -> tuple[str, str, str]:
        squares = f"co_raters * sum_{side}{side}"
        scaled_variance = f"({squares} - sum_{side} * sum_{side})"
        is_exact = f"inexact_{side} = 0 AND co_raters <= {MAX_EXACT_RATERS}"
        is_well_conditioned = f"{squares} < 1e100 AND {scaled_variance} > {MIN_RELATIVE_SPREAD} * {squares} + 1e-100"
        return (
            scaled_variance,
            f"({is_exact} AND {scaled_variance} = 0)",
            f"({is_exact} OR {is_well_conditioned})",
        )

    scaled_variances, is_constant, is_stable = zip(
        variance_exprs("a"), variance_exprs("b")
    )
    pearson = f"try_divide(co_raters * sum_ab - sum_a * sum_b, sqrt({' * '.join(scaled_variances)}))"
    return expr(
        f"""CASE WHEN co_raters = 1 OR {" OR ".join(is_constant)} THEN 0D
                 WHEN {" AND ".join(is_stable)} THEN {_sanitise_correlation(pearson)} END"""
    )


def _may_be_positive() -> Column:
    """Check whether a pair's complete sums give a positive similarity or are unstable."""
    return (col("co_raters") > 1) & (nvl(_similarity(), lit(1)) > 0)


def _select_rating_columns(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr("user_id", "business_id AS business", "stars")


def _probe_co_ratings(rated: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find each pair's co-ratings, probing with only the raters of its less rated business."""
    sizes = materialize(rated.groupBy("business").count())
    for business_col in BUSINESSES:
        pairs = lookup_join(
            pairs, sizes.toDF(business_col, f"{business_col}_size"), [business_col]
        )
    smaller_side = (
        "IF(business_a_size <= business_b_size, business_a, business_b) AS business"
    )
    larger_side = "IF(business = business_a, business_b, business_a) AS business"
    keyed_pairs = pairs.selectExpr(*BUSINESSES, smaller_side)
    sizes = sizes.toDF("business", "rows")
    raters = lookup_join(rated, keyed_pairs, ["business"], fans_out=True, sizes=sizes)
    probes = raters.selectExpr(
        *BUSINESSES, "user_id", larger_side, "stars AS rarer_stars"
    )
    return probes.join(rated, ["user_id", "business"]).selectExpr(
        *BUSINESSES,
        "user_id",
        "IF(business = business_a, stars, rarer_stars) AS stars_a",
        "IF(business = business_b, stars, rarer_stars) AS stars_b",
    )


def co_ratings(ratings: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Return the common raters and their stars for all business pairs, or only for ``pairs``."""
    if pairs is not None:
        return _probe_co_ratings(_select_rating_columns(ratings), pairs)
    co_rated = tiled_pairs(_select_rating_columns(ratings), ["user_id"], "business")
    return co_rated.select(*BUSINESSES, "user_id", "stars_a", "stars_b")


def _pair_sums(
    rated: DataFrame,
    hot_keys: HotKeys,
    history_sizes: DataFrame | None,
    wanted: str | None,
    *extra_cols: Column,
) -> DataFrame:
    """Aggregate the sums of the business pairs in each user's history.

    Most pairs occur once, so map-side aggregation saves little. Instead, pairs are generated
    already partitioned by business. Hot businesses have too many for one task; theirs are shuffled.
    """

    def aggregate_pairs(df: DataFrame, colocated: bool) -> DataFrame:
        pairs = tiled_pairs(
            df, ["user_id"], "business", history_sizes, wanted, colocated
        )
        filtered = pairs.filter(col("hot_a") != colocated) if hot_keys else pairs
        return _sum_by_business_pair(_with_sum_terms(filtered), *extra_cols)

    if not hot_keys:
        return aggregate_pairs(rated, True)
    flagged = hot_keys.with_splits(rated).selectExpr(
        *rated.columns, "_splits > 1 AS hot"
    )
    return aggregate_pairs(flagged, True).union(aggregate_pairs(flagged, False))


def _sums_in_blocks(
    rated: DataFrame,
    hot_keys: HotKeys,
    history_sizes: DataFrame,
    wanted: str | None,
    num_blocks: int,
) -> DataFrame:
    """Materialize sums for at least the pairs that may be similar or have ``shared`` mask bits."""
    flag_exprs = [
        "nvl(mask, 0L) AS mask",
        f"{wanted or 'true'} AS wanted",
        "_splits > 1 AS hot",
    ]
    flagged = hot_keys.with_splits(rated).selectExpr(
        "user_id", "business", "stars", *flag_exprs
    )
    is_candidate = expr("partial OR shared != 0") | _may_be_positive()
    sums = compute_block_sums(flagged, history_sizes, num_blocks).filter(is_candidate)
    sums = materialize(sums, compression=PAIR_COMPRESSION)
    merged = materialize(_sum_by_business_pair(sums.filter("partial"), col("shared")))
    return sums.filter("NOT partial").drop("partial").unionByName(merged)


def _recompute_rescaled_similarity(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Recompute the sums of ``pairs`` and derive their similarity from min-max scaled stars."""
    co_rated = materialize(co_ratings(ratings, pairs))
    min_max_exprs = [
        expr(f"{agg}(stars_{s}) AS {agg}_{s}") for s in "ab" for agg in ("min", "max")
    ]
    ranges = materialize(co_rated.groupBy(*BUSINESSES).agg(*min_max_exprs))

    def rescale_expr(side: str) -> str:
        """Scale stars to [0, 1], or null if constant. Halving prevents overflow on huge ranges."""
        scale = f"IF(max_{side} - min_{side} < double('inf'), 1D, 0.5D)"
        stars, low, high = (
            f"{name}_{side} * {scale}" for name in ("stars", "min", "max")
        )
        return f"try_divide({stars} - {low}, {high} - {low}) AS {side}"

    scaled = lookup_join(co_rated, ranges, BUSINESSES).selectExpr(
        "*", rescale_expr("a"), rescale_expr("b")
    )
    pearson = expr(
        _sanitise_correlation(
            "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
        )
    )
    return (
        _with_sum_terms(scaled)
        .groupBy(*BUSINESSES)
        .agg(*_sum_aggregates(), pearson.alias("similarity"))
    )


def _recompute_null_similarities(estimates: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``estimates`` with pairs whose ``similarity`` is null recomputed from ``ratings``."""
    estimates = materialize(estimates, compression=PAIR_COMPRESSION)
    unstable = estimates.filter("similarity IS NULL").drop(*SUMS, "similarity")
    if unstable.isEmpty():
        return estimates
    recomputed = _recompute_rescaled_similarity(
        ratings, unstable.select(*BUSINESSES)
    ).join(unstable, BUSINESSES)
    recomputed = recomputed.repartition(
        1 << fan_out_partition_count(unstable).bit_length(), "business_a"
    )
    stable = estimates.filter("similarity IS NOT NULL")
    return stable.union(materialize(recomputed.select(*estimates.columns)))


def _estimate_owner_sizes(ratings: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Estimate in one pass the ``rows`` per user and per business, and the byte size of all pairs.

    A pair is about the same size as a stored rating, since both consist mostly of two ids.
    """
    sizes, observation = (
        estimate_key_sizes(explode_by_owner(ratings), OWNER_KEYS, TILE_SIDE),
        Observation(),
    )
    history_size = when(col("kind") == "user", col("rows"))
    pairs_per_rating = nvl(
        F.sum(history_size * history_size / 2) / F.sum(history_size), lit(0)
    )
    sizes = materialize_ids(
        sizes.observe(observation, pairs_per_rating.alias("pairs_per_rating"))
    )
    history_sizes, business_sizes = (
        filter_by_kind(sizes, kind) for kind in OWNER_KINDS
    )
    size_bytes = int(observation.get["pairs_per_rating"] * estimate_size_bytes(ratings))
    return history_sizes, business_sizes.toDF("business", "rows"), size_bytes


def item_similarity(
    ratings: DataFrame, pairs: DataFrame | None = None, writer: PairWriter | None = None
) -> DataFrame:
    """Compute the sums and ``similarity`` of all co-rated pairs, or only of those in ``pairs``.

    The full set of pairs is stored partitioned by ``business_a``, apart from the few hot keys.
    Output goes to a scratch table, unless ``writer`` writes it directly to its final location.
    """
    if pairs is None:
        history_sizes, business_sizes, size_bytes = _estimate_owner_sizes(ratings)
        sums = _pair_sums(
            _select_rating_columns(ratings),
            HotKeys(business_sizes, ["business"]),
            history_sizes,
            None,
        )
    else:
        sums = _sum_by_business_pair(_with_sum_terms(co_ratings(ratings, pairs)))
        size_bytes = estimate_size_bytes(pairs)
    estimates = sums.withColumn("similarity", _similarity())
    if writer:
        return writer(
            estimates,
            size_bytes,
            isnull("similarity"),
            lambda df: _recompute_null_similarities(df, ratings),
        )
    return _recompute_null_similarities(
        estimates.sortWithinPartitions("business_a"), ratings
    )


def _select_users_by_cost(
    heavy_ratings: DataFrame, costs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the users whose total ``cost`` is below that of pair expansion, and their ratings."""
    combined = union_all(heavy_ratings.selectExpr("user_id", "1D AS rating"), costs)
    totals = combined.groupBy("user_id").agg(
        expr("nvl(sum(cost), 0) < pow(sum(rating), 2) AS pays")
    )
    users = materialize(totals.filter("pays").select("user_id"))
    return users, materialize(lookup_join(heavy_ratings, users, ["user_id"], "semi"))


def _select_unpaired_heavy_ratings(
    heavy_ratings: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the heavy users to exclude from pair expansion, their ratings and pairwise overlaps.

    Excluding a user means processing their overlaps with other heavy users, so it does not help if
    they share most businesses with many others. The choice affects performance, never the result.
    """
    user_pair_cols = ["user_id_a", "user_id_b"]
    business_cols = heavy_ratings.drop("user_id", "stars").columns
    business_sizes = materialize(
        heavy_ratings.groupBy(business_cols).agg(count("*").alias("rows"))
    )

    def find_overlaps(rated: DataFrame) -> DataFrame:
        return tiled_pairs(
            rated.drop("stars"), business_cols, "user_id", business_sizes
        )

    with_sizes = lookup_join(
        heavy_ratings, business_sizes, business_cols, sizes=business_sizes
    )
    _, heavy_ratings = _select_users_by_cost(
        heavy_ratings, with_sizes.selectExpr("user_id", "rows - 1D AS cost")
    )
    overlap_costs = (
        find_overlaps(heavy_ratings)
        .groupBy(*user_pair_cols)
        .agg(expr("pow(count(*), 2) AS cost"))
    )
    user_costs = overlap_costs.select(
        explode(array(*user_pair_cols)).alias("user_id"), "cost"
    )
    users, heavy_ratings = _select_users_by_cost(heavy_ratings, user_costs)
    return (
        users,
        heavy_ratings,
        materialize(
            find_overlaps(heavy_ratings).select(
                struct(*user_pair_cols).alias("duo"), *business_cols
            )
        ),
    )


def _skew_aware_pair_sums(
    rated: DataFrame,
    heavy_ratings: DataFrame,
    hot_keys: HotKeys,
    history_sizes: DataFrame,
    wanted: str | None,
) -> DataFrame:
    """Compute sums for at least the pairs that have multiple common raters and may be similar.

    ``heavy_ratings`` contains the heavy users' rows of ``rated``.

    Pairs rated only by one heavy user grow quadratically with that user's history, and their
    similarity is zero. Every other pair is rated by a regular user or by two heavy users. Those are
    generated first, and the heavy users' stars are then looked up for them. Each business has a
    64-bit hash mask of its heavy raters, which lets most pairs skip the lookup.
    """
    excluded_users, excluded_ratings, overlaps = _select_unpaired_heavy_ratings(
        heavy_ratings
    )
    mask = expr("bit_or(shiftleft(1L, pmod(hash(user_id), 64))) AS mask")
    masks = materialize(excluded_ratings.groupBy("business").agg(mask))
    with_masks = lookup_join(rated, masks, ["business"], "left")
    regular_ratings = lookup_join(
        with_masks, excluded_users, ["user_id"], "anti", sizes=history_sizes
    )
    regular_sizes = history_sizes.join(excluded_users, "user_id", "anti")
    if num_blocks := blocks_for(regular_sizes):
        sums = _sums_in_blocks(
            regular_ratings, hot_keys, regular_sizes, wanted, num_blocks
        )
    else:
        shared_mask = expr("nvl(mask_a & mask_b, 0) AS shared")
        sums = _pair_sums(
            materialize(regular_ratings), hot_keys, regular_sizes, wanted, shared_mask
        )
        sums = materialize(sums.filter((col("shared") != 0) | _may_be_positive()))
    complete_sums = sums.filter("shared = 0").drop("shared")
    placeholders = overlaps.withColumn("stars", lit(None).cast("double"))
    heavy_pairs = _with_sum_terms(
        tiled_pairs(placeholders, ["duo"], "business", wanted=wanted)
    )
    partial_sums = materialize(
        _sum_by_business_pair(union_all(sums.filter("shared != 0"), heavy_pairs))
    )
    heavy_co_ratings = _probe_co_ratings(
        excluded_ratings, partial_sums.select(*BUSINESSES)
    )
    return union_all(
        complete_sums,
        _sum_by_business_pair(
            union_all(partial_sums, _with_sum_terms(heavy_co_ratings))
        ),
    )


def positive_neighbours(
    matrix: RatingMatrix,
    businesses: DataFrame | None = None,
    heavy: HeavyUsers | None = None,
) -> DataFrame:
    """Return ``(business_id, neighbour_id, co_raters, similarity)`` for positive similarities.

    Both directions are included, and a business whose ratings vary is its own neighbour. If
    ``businesses`` provides distinct ``business_id`` indices, only pairs involving one of them are
    generated. Pass a precomputed ``heavy_users`` result as ``heavy`` to save a scan of the ratings.
    """
    aggregates = [
        count("*").alias("raters"),
        (F.min("stars") < F.max("stars")).alias("varies"),
    ]
    rated = _select_rating_columns(matrix.cells)
    non_constant = (
        rated.groupBy("business").agg(*aggregates).filter("varies").drop("varies")
    )
    wanted = None if businesses is None else "wanted"
    if wanted:
        flags = businesses.selectExpr("business_id AS business", "true AS wanted")
        non_constant = non_constant.join(flags, "business", "left").fillna(
            False, wanted
        )
    non_constant = materialize(non_constant)
    business_sizes = non_constant.selectExpr("business", "raters AS rows")
    rated = lookup_join(
        rated, non_constant.drop("raters"), ["business"], sizes=business_sizes
    )

    hot_keys = HotKeys(business_sizes, ["business"])
    history_sizes = rating_counts(matrix.owners, "user")
    if heavy := heavy or heavy_users(matrix):
        heavy_ratings = lookup_join(
            _select_rating_columns(heavy.ratings),
            non_constant.drop("raters"),
            ["business"],
        )
        sums = _skew_aware_pair_sums(
            materialize_ids(rated),
            materialize(heavy_ratings),
            hot_keys,
            history_sizes,
            wanted,
        )
    elif num_blocks := blocks_for(history_sizes):
        sums = _sums_in_blocks(
            rated.withColumn("mask", lit(0)),
            hot_keys,
            history_sizes,
            wanted,
            num_blocks,
        )
    else:
        sums = _pair_sums(rated, hot_keys, history_sizes, wanted)
    estimates = sums.filter(_may_be_positive()).withColumn("similarity", _similarity())
    similarities = _recompute_null_similarities(
        estimates.select(*BUSINESSES, "co_raters", "similarity"), matrix.cells
    )
    symmetric_pairs = "stack(2, business_a, business_b, business_b, business_a)"
    neighbours = similarities.filter("similarity > 0").selectExpr(
        symmetric_pairs, "co_raters", "similarity"
    )
    self_pairs = non_constant.select("business", "business", "raters", lit(1.0))
    return neighbours.union(self_pairs).toDF(
        "business_id", "neighbour_id", "co_raters", "similarity"
    )


def compute_sum_deltas(merged: DataFrame) -> DataFrame:
    """Compute sum deltas for each pair affected by a merge; ``revised`` flags changed ratings.

    ``merged`` is the ``merge_ratings`` output with the full history of every user with new records.
    """
    history = merged.selectExpr(
        "user_id",
        "outcome != 'kept' AS touched",
        "struct(business_id, stars, old_stars) AS other",
    )
    upserted = history.filter("touched").selectExpr("user_id", "other AS own")
    # Structs compare by their first field. Deduplicate pairs of two upserts, which appear twice.
    affected_pairs = (
        lookup_join(history, upserted, ["user_id"], fans_out=True)
        .filter("NOT touched OR own < other")
        .selectExpr("least(own, other) AS a", "greatest(own, other) AS b")
        .withColumns(
            {"business_a": col("a.business_id"), "business_b": col("b.business_id")}
        )
    )
    new_terms = _sum_term_exprs("a.stars", "b.stars")
    old_terms = _sum_term_exprs("a.old_stars", "b.old_stars")
    revised = expr(
        "any(NOT (a.stars <=> a.old_stars AND b.stars <=> b.old_stars)) AS revised"
    )
    deltas = [
        expr(f"sum({new_terms[name]} - {old_terms[name]}) AS {name}") for name in SUMS
    ]
    return affected_pairs.groupBy(*BUSINESSES).agg(*deltas, revised)


def refresh_similarities(
    existing: DataFrame, deltas: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Apply ``compute_sum_deltas`` output, giving new sums, ``similarity`` and ``old_similarity``.

    ``existing`` has the pairs' ``item_similarity`` rows from before the merge. The rare pairs whose
    sums lose precision when an old rating is subtracted are recomputed from the new ``ratings``.
    """
    old = existing.select(*BUSINESSES, struct(*SUMS, "similarity").alias("old"))
    updated_sums = {name: expr(f"{name} + nvl(old.{name}, 0)") for name in SUMS}

    def retains_precision(side: str) -> Column:
        squares = f"sum_{side}{side}"
        is_precise = f"old.{squares} <= least({MAX_CANCELLATION} * {squares}, 1e100)"
        return expr(
            f"old IS NULL OR IF(inexact_{side} = 0, old.inexact_{side} = 0, {is_precise})"
        )

    old_similarity = col("old.similarity")
    similarity = when(~col("revised"), old_similarity).when(
        retains_precision("a") & retains_precision("b"), _similarity()
    )
    similarity_cols = [
        similarity.alias("similarity"),
        old_similarity.alias("old_similarity"),
    ]
    updated = deltas.join(old, BUSINESSES, "left").withColumns(updated_sums)
    return _recompute_null_similarities(
        updated.select(*BUSINESSES, *SUMS, *similarity_cols), ratings
    )
