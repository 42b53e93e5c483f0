"""Tests for the ALS model: optimality, held-out accuracy and exact recommendations."""

from collections import defaultdict

import numpy as np
import pytest
from sluicebox.operators.ratings import clean_ratings
from sluicebox.operators.shortlists import (
    prune_to_local_top_k,
    generate_candidate_pairs,
)
from sluicebox.sources.tables import LINES, RATINGS, read_table
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def train(spark, small_dir):
    return read_table(spark, small_dir, "train_ratings")


def assert_users_are_optimal(
    factors: dict, ratings: list[tuple], reg_param: float
) -> None:
    histories = defaultdict(list)
    for user, business, stars in ratings:
        histories[user].append((factors["business", business], stars))
    for user, history in histories.items():
        business_factors, stars = map(np.array, zip(*history))
        penalty = reg_param * len(stars) * np.eye(business_factors.shape[1])
        expected = np.linalg.solve(
            business_factors.T @ business_factors + penalty, business_factors.T @ stars
        )
        assert factors["user", user] == pytest.approx(expected, abs=1e-4)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("rank", [1, 3])
def test_candidate_pairs_include_top_k_for_every_user(table, rank):
    rng = np.random.default_rng(rank)
    users = np.vstack([rng.normal(size=(60, rank)), np.zeros((1, rank))])
    businesses = np.repeat(rng.normal(size=(400, rank)), 2, axis=0)
    depths = [900, 200, *[5] * 59]
    user_rows = list(zip(range(len(users)), users.tolist(), depths))
    business_rows = list(enumerate(businesses.tolist()))
    pairs_df = generate_candidate_pairs(
        table(user_rows, "user_id int, user_factors array<double>, depth bigint"),
        table(business_rows, "business_id int, business_factors array<double>"),
        rank,
    )
    candidates = collect_sorted(pairs_df.select("user_id", "business_id"))
    assert len(set(candidates)) == len(candidates) < len(users) * len(businesses) / 3
    rankings = np.argsort(-users @ businesses.T, kind="stable")
    assert {
        (u, b) for u, depth in enumerate(depths) for b in rankings[u, :depth]
    } <= set(candidates)


def test_pruning_keeps_only_top_k_candidates_per_user(spark):
    scored_df = spark.range(0, 300, 1, 1).selectExpr(
        "id DIV 100 AS user_id",
        "id % 100 AS business_id",
        "id % 10D AS score",
        "3L AS depth",
    )
    expected = [(user, business, 9.0) for user in range(3) for business in (9, 19, 29)]
    assert collect_sorted(prune_to_local_top_k(scored_df)) == expected
