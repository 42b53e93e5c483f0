"""Tests that blocked request joins return the same rows with far less shuffle data."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, spark_partition_id

from sluicebox.operators import item_cf, request_blocks, similarity
from sluicebox.operators.cold_start import classify_cold_start
from sluicebox.sources.scratch import materialize
from tests.support import collect_sorted, override_settings

EVIDENCE_COLUMNS = ["user_id", "business_id", "neighbour_id", "stars", "similarity"]


def measure_shuffle_bytes(df) -> int:
    """Collect ``df`` and return the total data size of its shuffles in bytes."""

    def sum_exchange_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        children = node.children()
        size = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return size + sum(
            sum_exchange_bytes(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def test_large_model_join_shuffles_few_bytes_per_rating(spark, table):
    columns = [
        "id DIV 50 AS user_id",
        "id * 7 % 2000 AS business_id",
        "id % 5 + 1D AS stars",
    ]
    ratings = materialize(spark.range(50_000).selectExpr(*columns))
    neighbours = spark.range(1_000_000).selectExpr(
        "id DIV 1000 AS business_id",
        "id % 1000 * 2 AS neighbour_id",
        "0.5D AS similarity",
    )
    owners = table([], item_cf.OWNERS.schema)
    model = item_cf.ItemModel(ratings, materialize(neighbours), owners, 3.0, 50)
    requests = spark.range(20_000).selectExpr(
        "'warm' AS pair_kind",
        "struct(id DIV 20 AS idx, 50 AS ratings) AS user",
        "struct(id % 1000 AS idx) AS business",
    )
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = item_cf.expand_history(model, requests).agg(F.count("*"), avg("stars"))
        # This joins 1M candidate ratings to 1M neighbour pairs. A row takes at least 24 bytes.
        assert 0 < measure_shuffle_bytes(actual) < 3 * 2_000_000
    assert collect_sorted(actual) == [(500_000, 3.0)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("long_history", [12, 1000])
def test_blocked_join_matches_brute_force(table, monkeypatch, long_history):
    monkeypatch.setattr(similarity, "LONG_HISTORY", long_history)
    monkeypatch.setattr(request_blocks, "blocks_for", lambda *_: 3)
    for name, value in {"SENT_ROWS": 50, "SLICE_ROWS": 9, "TILE_SIDE": 7}.items():
        monkeypatch.setattr(request_blocks, name, value)
    rng = random.Random(3)
    counts = {100 + user: 1 + user % 9 for user in range(40)} | {
        140: 30,
        141: 13,
        142: 20,
    }
    star_values = [1.0, 10 / 3, 5.0, -1e300]
    ratings = [
        (u, b, rng.choice(star_values))
        for u in counts
        for b in rng.sample(range(60), counts[u])
    ]
    # Business 0 has every business as a neighbour, and the last ten have no neighbours.
    degrees = {business: business % 8 for business in range(50)} | {0: 60}
    scores = {
        (b, n): rng.random() for b in degrees for n in rng.sample(range(60), degrees[b])
    }
    # Two users have requests for every business, and one user with a long history has none.
    requested = {
        (u, b) for u in range(100, 142) for b in (0, *rng.sample(range(60), 3))
    }
    requested |= {(user, business) for user in (108, 140) for business in range(60)}
    owners = [("user", str(user), user, count, 3.0) for user, count in counts.items()]
    owners += [("business", str(business), business, 1, 3.0) for business in range(60)]
    model = item_cf.ItemModel(
        table(ratings, item_cf.RATINGS.schema),
        table(
            [(*pair, 2, score) for pair, score in scores.items()],
            item_cf.NEIGHBOURS.schema,
        ),
        table(owners, item_cf.OWNERS.schema),
        3.0,
        30,
    )
    pairs = [
        (str(user), str(business)) for user, business in [*requested, (7, 0), (100, 77)]
    ]
    pairs = table(pairs, "user_id string, business_id string")
    actual = item_cf.expand_history(
        model, materialize(classify_cold_start(pairs, model.owners))
    )
    assert collect_sorted(actual.select(EVIDENCE_COLUMNS)) == sorted(
        (user, business, rated_business, stars, scores[business, rated_business])
        for user, business in requested
        for rater, rated_business, stars in ratings
        if rater == user and (business, rated_business) in scores
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_business_is_split_across_blocks(spark):
    business = "id % 1 AS business_id"
    candidates = spark.range(900).selectExpr(
        "id DIV 30 user_id", business, "id % 30 neighbour_id"
    )
    neighbours = spark.range(15).selectExpr(
        business, "id AS neighbour_id", "1D AS similarity"
    )
    requests = spark.range(30).selectExpr(business, "30 AS ratings")
    joined = request_blocks.join_similarities(candidates, neighbours, requests, 3)
    partition_ids = collect_sorted(joined.select(spark_partition_id()))
    assert len(partition_ids) == 450 and len(set(partition_ids)) == 3
    assert (
        collect_sorted(
            request_blocks.join_similarities(
                candidates, neighbours.limit(0), requests, 3
            )
        )
        == []
    )
    assert (
        collect_sorted(
            request_blocks.join_similarities(
                candidates.limit(0), neighbours, requests, 3
            )
        )
        == []
    )
