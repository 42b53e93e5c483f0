"""Item-based collaborative filtering (Sarwar et al., 2001).

A user's rating of a business is predicted from their ratings of its neighbours, the businesses
that are positively correlated with it. Rating histories and neighbour lists are never truncated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    size,
    struct,
    when,
)

from sluicebox.operators import request_blocks, similarity
from sluicebox.operators.cold_start import (
    WARM,
    classify_cold_start,
    fallback_prediction,
)
from sluicebox.operators.matrix import OWNERS_SCHEMA, RatingMatrix, with_original_ids
from sluicebox.operators.neighbour_blocks import select_top_candidates
from sluicebox.operators.ordering import top_k
from sluicebox.operators.ratings import PAIR_KEYS, filter_by_kind, rating_counts
from sluicebox.operators.skew import expanded_join, lookup_join, estimate_key_sizes
from sluicebox.session import fits_broadcast
from sluicebox.sources.scratch import (
    literal_table,
    materialize,
    materialize_with_cleanup,
    materialize_ids,
    scratch_scope,
)
from sluicebox.sources.store import Store, Table

# With fewer neighbours than this, predictions shrink towards the global mean by SHRINKAGE.
MIN_NEIGHBOURS = 5
SHRINKAGE = 0.6
# Neighbour lists longer than LONG_LIST are not replicated in full to their raters' blocks. Up to
# MAX_HELD_LISTS of the longest lists are used there as lookups instead.
LONG_LIST = 2000
MAX_HELD_LISTS = 16

CANDIDATE = ["user_id", "neighbour_id"]
LINK = ["business_id", "neighbour_id"]

RATINGS = Table("ratings", "user_id bigint, business_id bigint, stars double")
NEIGHBOURS = Table(
    "neighbours",
    "business_id bigint, neighbour_id bigint, co_raters bigint, similarity double",
)
OWNERS = Table("owners", OWNERS_SCHEMA)
LONG_LISTS = Table("long_lists", "business_id bigint, rows bigint")
HEAVY_USERS = Table("heavy_users", "user_id bigint, rows bigint")
HEAVY_RATINGS = Table("heavy_ratings", RATINGS.schema)
SUMMARY = Table(
    "summary",
    "overall_mean double, longest_history bigint, rating_count bigint, links bigint, "
    "heavy_limit bigint",
)


@dataclass(frozen=True)
class Reach:
    """Neighbour table statistics: the total ``links`` and the sizes of the ``long_lists``."""

    links: int
    long_lists: DataFrame

    @classmethod
    def of(cls, neighbours: DataFrame) -> "Reach":
        """Compute both statistics in one pass.

        A neighbour list counts as long if it could be longer than a heavy user's history.
        """
        counts = neighbours.groupBy("business_id").agg(F.count("*").alias("rows"))
        # Aggregate all short lists into a single row with a null id.
        group_key = when(col("rows") > similarity.LONG_HISTORY, col("business_id"))
        sizes = counts.groupBy(group_key.alias("business_id")).agg(
            F.sum("rows").alias("rows")
        )
        sizes = materialize(sizes)
        return cls(sizes.agg(F.sum("rows")).first()[0] or 0, sizes.dropna())


@dataclass(frozen=True)
class ItemModel:
    """A fitted item-based CF model. User and business ids are the indices defined in ``owners``.

    The optional fields can be derived from the others. Each one provided saves a table scan.
    """

    ratings: DataFrame
    neighbours: DataFrame
    owners: DataFrame
    overall_mean: float | None
    longest_history: int
    rating_count: int | None = None
    heavy: similarity.HeavyUsers | None = None
    reach: Reach | None = None

    def save(self, store: Store) -> None:
        """Write the model and its request-independent derived data to ``store`` in one commit."""
        with scratch_scope(), store.commit():
            heavy = self.heavy
            neighbour_stats = self.reach or Reach.of(self.neighbours)
            counts = self.longest_history, self.rating_count, neighbour_stats.links
            summary_rows = [
                (self.overall_mean, *counts, heavy.limit if heavy else None)
            ]
            tables = {
                RATINGS: self.ratings,
                NEIGHBOURS: self.neighbours,
                OWNERS: self.owners,
            }
            tables[SUMMARY] = literal_table(store.spark, summary_rows, SUMMARY.schema)
            tables[LONG_LISTS] = neighbour_stats.long_lists
            empty_users = literal_table(store.spark, [], HEAVY_USERS.schema)
            tables[HEAVY_USERS] = heavy.users if heavy else empty_users
            tables[HEAVY_RATINGS] = heavy.ratings if heavy else self.ratings.limit(0)
            store.write_all(tables)

    @classmethod
    def load(cls, store: Store) -> "ItemModel":
        """Load the latest model from ``store``, including any optional fields that were saved."""
        summary = store.read(SUMMARY).first()
        if summary is None:
            raise FileNotFoundError("the store holds no item-based model")
        *stats, link_count, limit = summary
        heavy = neighbour_stats = None
        if limit is not None:
            heavy = similarity.HeavyUsers(
                limit, store.read(HEAVY_USERS), store.read(HEAVY_RATINGS)
            )
        if link_count is not None:
            neighbour_stats = Reach(link_count, store.read(LONG_LISTS))
        return cls(
            *map(store.read, (RATINGS, NEIGHBOURS, OWNERS)),
            *stats,
            heavy,
            neighbour_stats,
        )


def item_cf_fit(matrix: RatingMatrix, requests: DataFrame | None = None) -> ItemModel:
    """Compute the neighbours of every business, or only those needed to predict ``requests``."""
    target_ids = None
    if requests is not None:
        ids = requests.select("business_id").distinct()
        requested = filter_by_kind(matrix.owners, "business").join(
            ids, "business_id", "left_semi"
        )
        target_ids = requested.selectExpr("idx AS business_id")
    heavy = similarity.heavy_users(matrix)
    neighbours = materialize_with_cleanup(
        lambda: similarity.positive_neighbours(matrix, target_ids, heavy)
    )
    stats = matrix.overall_mean, matrix.longest_history, matrix.ratings
    return ItemModel(matrix.cells, neighbours, matrix.owners, *stats, heavy)


def top_neighbours(model: ItemModel, count: int = 10) -> DataFrame:
    """Return each business's most similar other businesses, breaking ties by co-rater count."""
    order = [F.round("similarity", 9).desc(), desc("co_raters"), "neighbour_id"]
    non_self_links = model.neighbours.filter("business_id != neighbour_id")
    ranked = top_k(non_self_links, order, count, ["business_id"])
    ranked = materialize(
        ranked.select("business_id", "pos", *non_self_links.columns[1:])
    )
    return with_original_ids(
        ranked, model.owners, business_id="business", neighbour_id="business"
    )


def _split_by_smaller_join_side(
    requests: DataFrame, long_lists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split heavy users' requests by which side of the join is smaller.

    Returns those where the user has fewer ratings than the business has neighbours, then the rest.
    """
    with_sizes = materialize(lookup_join(requests, long_lists, ["business_id"], "left"))
    fewer_ratings = expr("ratings < nvl(rows, 0)")
    return with_sizes.filter(fewer_ratings).select(requests.columns), with_sizes.filter(
        ~fewer_ratings
    ).select(PAIR_KEYS)


def expand_history(model: ItemModel, classified: DataFrame) -> DataFrame:
    """Expand each warm pair into the neighbours its user rated, with stars and similarity.

    Output ids are indices. A regular user's history is expanded and joined to the business's
    neighbours. For a heavy user, the smaller side is expanded and joined to the larger: scanning a
    huge history, or the neighbours of a very popular business, once per request would take
    quadratic time. For large models, the joins go through ``request_blocks``.
    """
    warm_pairs = classified.filter(col("pair_kind") == WARM).selectExpr(
        "user.idx AS user_id", "business.idx AS business_id", "user.ratings AS ratings"
    )
    heavy_threshold = model.heavy.limit if model.heavy else similarity.LONG_HISTORY
    is_heavy = col("ratings") > heavy_threshold
    regular = warm_pairs.filter(~is_heavy)
    history = model.ratings.withColumnRenamed("business_id", "neighbour_id")
    neighbours = model.neighbours.drop("co_raters")
    stats = model.reach or Reach.of(neighbours)
    list_sizes = stats.long_lists
    blocks = request_blocks.blocks_for(
        regular, model.rating_count or history.count(), stats.links
    )

    def join_history(requests: DataFrame) -> DataFrame:
        return lookup_join(requests, history, ["user_id"], fans_out=True)

    def join_neighbours(requests: DataFrame) -> DataFrame:
        return lookup_join(
            neighbours, requests, ["business_id"], fans_out=True, sizes=list_sizes
        )

    if model.longest_history <= heavy_threshold:
        if not blocks:
            return expanded_join(
                regular.select(PAIR_KEYS), join_history, neighbours, LINK
            )
        expanded = request_blocks.join_histories(
            regular.select(PAIR_KEYS), history, blocks
        )
        return request_blocks.join_similarities(
            expanded, neighbours, regular, blocks, list_sizes
        )
    heavy = model.heavy or similarity.HeavyUsers.among(model.ratings, model.owners)
    # Materialize these tables so their sizes are known; small ones then avoid shuffling the model.
    by_history, by_neighbours = _split_by_smaller_join_side(
        warm_pairs.filter(is_heavy), list_sizes
    )
    heavy_history = heavy.ratings.withColumnRenamed("business_id", "neighbour_id")
    if not fits_broadcast(heavy_history):
        requested_users = materialize(
            warm_pairs.filter(is_heavy).select("user_id").distinct()
        )
        heavy_history = materialize(
            lookup_join(heavy_history, requested_users, ["user_id"], "semi")
        )
    history_requests = regular.union(by_history)
    if blocks:
        regular_history = lookup_join(
            history, heavy.users, ["user_id"], "anti", sizes=heavy.users
        )
        expanded = request_blocks.join_histories(
            regular.select(PAIR_KEYS), regular_history, blocks
        )
        heavy_expanded = lookup_join(
            by_history.select(PAIR_KEYS), heavy_history, ["user_id"], fans_out=True
        )
        expanded = expanded.unionByName(heavy_expanded)
        joined = request_blocks.join_similarities(
            expanded, neighbours, history_requests, blocks, list_sizes
        )
    else:
        joined = expanded_join(
            history_requests.select(PAIR_KEYS), join_history, neighbours, LINK
        )
    return joined.unionByName(
        expanded_join(by_neighbours, join_neighbours, heavy_history, CANDIDATE)
    )


def evidence(model: ItemModel, pairs: DataFrame) -> DataFrame:
    """Return the ratings contributing to each pair's prediction, with weights that sum to one."""
    classified = materialize(classify_cold_start(pairs, model.owners))
    expanded = materialize(expand_history(model, classified))
    ids = classified.select("user.idx", "business.idx", struct(*PAIR_KEYS)).toDF(
        *PAIR_KEYS, "ids"
    )
    # Attach the original ids to the per-pair totals to avoid two more joins on the expanded rows.
    totals = (
        expanded.groupBy(*PAIR_KEYS)
        .agg(F.sum("similarity").alias("total"))
        .join(ids, PAIR_KEYS)
        .distinct()
    )
    decoded = with_original_ids(expanded, model.owners, neighbour_id="business")
    return lookup_join(
        decoded, totals, PAIR_KEYS, sizes=estimate_key_sizes(expanded, PAIR_KEYS)
    ).selectExpr(
        "ids.*", "neighbour_id", "stars", "similarity", "similarity / total AS weight"
    )


def _neighbour_aggregates() -> list[Column]:
    return [
        expr("count(similarity) AS neighbours"),
        expr("nvl(sum(stars * similarity), 0D) AS weighted_stars"),
        expr("nvl(sum(similarity), 0D) AS weights"),
    ]


def with_neighbour_stats(model: ItemModel, pairs: DataFrame) -> DataFrame:
    """Add ``pair_kind``, the ``neighbours`` count, their ``weighted`` mean and the ``fallback``.

    ``pairs`` must be unique by user and business. Its other columns are preserved.
    """
    # Prune the user and business structs to reduce the data materialized and shuffled per pair.
    projection = {
        "fallback": fallback_prediction(model.overall_mean),
        "user": struct("user.idx", "user.ratings"),
        "business": struct("business.idx"),
    }
    classified = materialize_ids(
        classify_cold_start(pairs, model.owners).withColumns(projection)
    )
    sums = (
        expand_history(model, classified)
        .groupBy(*PAIR_KEYS)
        .agg(*_neighbour_aggregates())
    )
    sums = sums.withColumnsRenamed(
        {"user_id": "user_idx", "business_id": "business_idx"}
    )
    join_condition = expr("user.idx = user_idx AND business.idx = business_idx")
    return classified.join(sums, join_condition, "left").select(
        *pairs.columns,
        "pair_kind",
        coalesce("neighbours", lit(0)).alias("neighbours"),
        (col("weighted_stars") / col("weights")).alias("weighted"),
        "fallback",
    )


def predict_from_neighbours(
    overall_mean: float | None,
    min_neighbours: int | Column = MIN_NEIGHBOURS,
    shrinkage: float | Column = SHRINKAGE,
) -> Column:
    """Build the prediction expression over the output of ``with_neighbour_stats``."""
    count = col("neighbours")
    weighted_mean = col("weighted")
    shrunk_mean = shrinkage * lit(overall_mean) + (1 - shrinkage) * weighted_mean
    prediction = when(count == 0, col("fallback")).when(
        count < min_neighbours, shrunk_mean
    )
    return prediction.otherwise(weighted_mean)


def item_cf_predict(
    model: ItemModel,
    pairs: DataFrame,
    min_neighbours: int = MIN_NEIGHBOURS,
    shrinkage: float = SHRINKAGE,
) -> DataFrame:
    """Add the ``prediction``, the ``method`` used and the ``neighbours`` count to each pair."""
    method = (
        when(col("pair_kind") != WARM, col("pair_kind"))
        .when(col("neighbours") == 0, "no_neighbours")
        .when(col("neighbours") < min_neighbours, "shrunk")
        .otherwise("weighted")
    )
    prediction = predict_from_neighbours(model.overall_mean, min_neighbours, shrinkage)
    return with_neighbour_stats(model, pairs).select(
        *pairs.columns,
        prediction.alias("prediction"),
        method.alias("method"),
        "neighbours",
    )


def _select_deferred_businesses(
    ratings: DataFrame, list_sizes: DataFrame, most: int
) -> DataFrame:
    """Select up to ``most`` rated businesses per user to defer until rescoring.

    Each must have more neighbours than the user's businesses outside the top ``most`` combined.
    """
    history = lookup_join(ratings, list_sizes, ["business_id"])
    longest_lists = (
        top_k(history, [desc("reach"), "business_id"], most, ["user_id"])
        .groupBy("user_id")
        .agg(
            collect_list(struct("business_id", "stars", "reach")).alias("widest"),
            F.sum("reach").alias("widest_reach"),
        )
    )
    totals = history.groupBy("user_id").agg(F.sum("reach").alias("total_reach"))
    deferred_sql = "coalesce(filter(widest, w -> w.reach > total_reach - widest_reach), array()) AS held"
    return materialize(
        totals.join(longest_lists, "user_id", "left").selectExpr(
            "user_id", deferred_sql
        )
    )


def _proposals(
    ratings: DataFrame, neighbours: DataFrame, held: DataFrame, needed: int
) -> DataFrame:
    """Return unrated candidates that could have ``needed`` neighbours, with their partial sums."""
    seed_ratings = (
        lookup_join(ratings, held, ["user_id"])
        .filter("NOT array_contains(held.business_id, business_id)")
        .selectExpr(*PAIR_KEYS, "stars", "size(held) AS held_back")
    )
    return materialize(
        lookup_join(seed_ratings, neighbours, ["business_id"], fans_out=True)
        .groupBy(*CANDIDATE, "held_back")
        .agg(*_neighbour_aggregates())
        .filter(col("neighbours") + col("held_back") >= needed)
        .join(ratings.select(*PAIR_KEYS).toDF(*CANDIDATE), CANDIDATE, "left_anti")
        .selectExpr(*CANDIDATE, "struct(neighbours, weighted_stars, weights) AS found")
    )


def _rescore_with_deferred(
    candidates: DataFrame, neighbours: DataFrame, held: DataFrame
) -> DataFrame:
    """Add the deferred businesses' contributions to each candidate and compute its prediction."""

    def join_deferred(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, held, ["user_id"])
        return joined.selectExpr(*CANDIDATE, "found", "inline_outer(held)")

    return (
        expanded_join(candidates, join_deferred, neighbours, LINK, "left")
        .groupBy(*CANDIDATE, "found")
        .agg(*_neighbour_aggregates())
        .selectExpr(
            "user_id",
            "neighbour_id AS business_id",
            "(found.weighted_stars + weighted_stars) / (found.weights + weights) AS prediction",
            "found.neighbours + neighbours AS neighbours",
        )
    )


def _generate_candidates(model: ItemModel, count: int, needed: int) -> DataFrame:
    """Generate a superset of each user's top ``count`` candidates.

    Users are scored in blocks unless their history or neighbour lists are too large for one task.
    """
    neighbours = model.neighbours.filter("business_id != neighbour_id").drop(
        "co_raters"
    )
    list_sizes = materialize(
        neighbours.groupBy("business_id").agg(F.count("*").alias("reach"))
    )
    long_lists = list_sizes.filter(col("reach") > LONG_LIST).orderBy(
        desc("reach"), "business_id"
    )
    deferred_ids = [row.business_id for row in long_lists.take(MAX_HELD_LISTS)]

    user_counts, business_counts = (
        rating_counts(model.owners, kind) for kind in ("user", "business")
    )
    heavy_users = materialize(
        user_counts.filter(col("rows") > similarity.LONG_HISTORY).select("user_id")
    )
    regular_ratings = lookup_join(
        model.ratings, heavy_users, ["user_id"], "anti", sizes=user_counts
    )
    fan_out = when(~col("business_id").isin(deferred_ids), col("reach"))
    fits_in_block = (F.max(fan_out) <= LONG_LIST) & (
        count_if(fan_out.isNull()) < needed
    )
    histories = materialize(
        lookup_join(regular_ratings, list_sizes, ["business_id"], sizes=business_counts)
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            collect_list(struct("business_id", "stars")).alias("rated"),
            F.max(struct(fan_out, "business_id"))["business_id"].alias("anchor"),
            F.sum(fan_out).alias("work"),
            fits_in_block.alias("fits"),
        )
        .filter(size("rated") >= needed)
        .withColumns({"stars": col("rated.stars"), "rated": col("rated.business_id")})
    )
    candidates = select_top_candidates(
        histories.filter("fits"), neighbours, deferred_ids, count, needed
    )

    oversized_users = materialize(
        heavy_users.union(histories.filter("NOT fits").select("user_id"))
    )
    if oversized_users.isEmpty():
        return candidates
    ratings = materialize(
        lookup_join(
            model.ratings, oversized_users, ["user_id"], "semi", sizes=user_counts
        )
    )
    deferred = _select_deferred_businesses(ratings, list_sizes, needed - 1)
    rescored = _rescore_with_deferred(
        _proposals(ratings, neighbours, deferred, needed), neighbours, deferred
    )
    return candidates.unionByName(rescored.filter(col("neighbours") >= needed))


def item_cf_recommend(
    model: ItemModel, count: int = 10, min_neighbours: int = MIN_NEIGHBOURS
) -> DataFrame:
    """Recommend each user's top unrated businesses with at least ``min_neighbours`` neighbours.

    Joining every neighbour of a popular business to each of its raters would take quadratic time.
    However, a candidate with n neighbours is still found if any n - 1 of the user's businesses are
    skipped. Those with the highest fan-out are therefore excluded from candidate generation and
    only used to rescore the candidates generated from the rest.
    """

    def rank_candidates() -> DataFrame:
        order = [F.round("prediction", 9).desc(), desc("neighbours"), "business_id"]
        ranked = top_k(
            _generate_candidates(model, count, max(min_neighbours, 1)),
            order,
            count,
            ["user_id"],
        )
        return ranked.select(
            "user_id", "pos", "business_id", "prediction", "neighbours"
        )

    recommendations = materialize_with_cleanup(rank_candidates)
    return with_original_ids(
        recommendations, model.owners, business_id="business", user_id="user"
    )
