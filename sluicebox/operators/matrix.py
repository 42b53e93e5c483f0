"""The integer-indexed matrix of cleaned training ratings shared by both recommenders.

Models generate many pairs per rating, and integer ids are far cheaper to store and process than
strings.
"""

from contextvars import copy_context
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sluicebox.operators.ordering import with_key_index
from sluicebox.operators.ratings import (
    PAIR_KEYS,
    clean_ratings,
    filter_by_kind,
    owner_means,
)
from sluicebox.operators.skew import lookup_join, estimate_key_sizes
from sluicebox.sources.scratch import materialize_ids, scratch_scope

OWNERS_SCHEMA = (
    "kind string, owner_id string, idx bigint, ratings bigint, mean_stars double"
)


@dataclass(frozen=True)
class RatingMatrix:
    """``cells`` are ``(user_id, business_id, stars)`` with each id replaced by its ``idx``.

    ``owners`` has the count, mean and ``idx`` of every user and business. The two kinds share one
    range of indices, the ``businesses`` first, and within a kind the indices sort as the ids do.
    ``longest_history`` is the most ratings that one user has.
    """

    cells: DataFrame
    owners: DataFrame
    businesses: int
    ratings: int
    longest_history: int
    overall_mean: float | None


def build_rating_matrix(train: DataFrame) -> RatingMatrix:
    """Clean and index the training ratings once for reuse across models.

    Indices are assigned by sorting on each id, which avoids joining the long ids to a lookup table.
    """
    outer_context = copy_context()
    with scratch_scope():
        by_user, _ = with_key_index(
            clean_ratings(train.repartitionByRange(*PAIR_KEYS)), "user_id"
        )
        transposed = by_user.selectExpr("business_id", "idx AS user_id", "stars")
        transposed = transposed.repartitionByRange("business_id", "user_id")
        by_business, num_businesses = with_key_index(transposed, "business_id")
        user_stats = owner_means(
            by_user.withColumn("idx", by_user.idx + num_businesses), "user", "idx"
        )
        index_exprs = [f"user_id + {num_businesses} AS user_id", "idx AS business_id"]
        cells = outer_context.run(
            materialize_ids, by_business.selectExpr(*index_exprs, "stars")
        )
        owner_stats = owner_means(by_business, "business", "idx").union(user_stats)
        owners = outer_context.run(materialize_ids, owner_stats)
    summary = owners.selectExpr(
        "count_if(kind = 'business')",
        "nvl(sum(ratings), 0) DIV 2",
        "nvl(max(IF(kind = 'user', ratings, 0)), 0)",
        "sum(ratings * mean_stars) / sum(ratings)",
    ).first()
    return RatingMatrix(cells, owners, *summary)


def with_original_ids(rows: DataFrame, owners: DataFrame, **kinds: str) -> DataFrame:
    """Restore the original ids in the columns named by ``kinds``, e.g. ``user_id="user"``."""
    decoded = rows
    for column, kind in kinds.items():
        id_lookup = filter_by_kind(owners, kind).selectExpr(
            f"idx AS {column}", f"{kind}_id AS _id"
        )
        decoded = lookup_join(
            decoded, id_lookup, [column], sizes=estimate_key_sizes(rows, [column])
        )
        decoded = decoded.drop(column).withColumnRenamed("_id", column)
    return decoded.select(*rows.columns)
