"""Fallback predictions for pairs whose user or business has no training ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from sluicebox.operators.ratings import (
    OWNER_KINDS,
    OWNER_KEYS,
    filter_by_kind,
    shrunk_mean,
)
from sluicebox.operators.skew import lookup_join, estimate_key_sizes
from sluicebox.session import fits_broadcast
from sluicebox.sources.scratch import materialize_ids, ensure_materialized

WARM = "warm"
COLD_KINDS = NEW_USER, NEW_BUSINESS, BOTH_NEW = "new_user", "new_business", "both_new"


def classify_cold_start(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``pair_kind`` and the structs ``user`` and ``business``, which are null for unseen ids.

    Each struct holds the non-key columns of the matching row in ``owners``.
    """
    attributes = struct(*owners.drop(*OWNER_KEYS).columns)
    input_pairs = pairs = (
        pairs if fits_broadcast(owners) else ensure_materialized(pairs, materialize_ids)
    )
    for kind in OWNER_KINDS:
        key = [f"{kind}_id"]
        lookup_df = filter_by_kind(owners, kind).select(*key, attributes.alias(kind))
        pairs = lookup_join(
            pairs, lookup_df, key, "left", sizes=estimate_key_sizes(input_pairs, key)
        )
    has_user = col("user").isNotNull()
    has_business = col("business").isNotNull()
    kind = (
        when(has_user & has_business, WARM)
        .when(has_business, NEW_USER)
        .when(has_user, NEW_BUSINESS)
    )
    return pairs.withColumn("pair_kind", kind.otherwise(BOTH_NEW))


def fallback_prediction(global_mean: float | None, shrink: bool = False) -> Column:
    """Average a classified pair's available user and business means, or use ``global_mean``."""

    def get_mean(kind: str) -> Column:
        raw_mean = col(f"{kind}.mean_stars")
        return (
            shrunk_mean(col(f"{kind}.ratings"), raw_mean, lit(global_mean))
            if shrink
            else raw_mean
        )

    user_mean = get_mean("user")
    business_mean = get_mean("business")
    return coalesce(
        (user_mean + business_mean) / 2, user_mean, business_mean, lit(global_mean)
    )


def cold_start_predict(
    pairs: DataFrame, means: DataFrame, global_mean: float | None
) -> DataFrame:
    """Classify each pair and add the plain and shrunk fallbacks, which are null for warm pairs."""
    is_cold = col("pair_kind") != WARM
    return classify_cold_start(pairs, means).select(
        *pairs.columns,
        "pair_kind",
        when(is_cold, fallback_prediction(global_mean)).alias("plain_fallback"),
        when(is_cold, fallback_prediction(global_mean, shrink=True)).alias(
            "shrunk_fallback"
        ),
    )
