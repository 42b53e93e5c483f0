"""Tests for item-based recommendations aggregated in blocks of users."""

import random

import pyarrow as pa
import pytest

from sluicebox.operators import item_cf, neighbour_blocks
from sluicebox.operators.matrix import build_rating_matrix
from sluicebox.sources.tables import RATINGS
from tests import plain
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def fitted(table):
    rng, train = random.Random(2), []
    for user in range(120):
        base_rating, group = rng.randint(1, 3), user % 4
        businesses = [f"b{group}-{n}" for n in rng.sample(range(9), rng.randint(1, 6))]
        businesses += rng.sample(["wide1", "wide2", "wide3"], rng.randint(0, 3))
        train += [
            (f"u{user}", business, float(base_rating + rng.randint(0, 2)))
            for business in businesses
        ]
    return item_cf.item_cf_fit(
        build_rating_matrix(table(train, RATINGS))
    ), plain.ItemModel(train)


@pytest.mark.parametrize("long_list", [12, 2000])
def test_shuffles_candidates_only_for_users_with_many_long_neighbour_lists(
    fitted, monkeypatch, long_list
):
    (model, reference), shuffled_user_counts, original_proposals = (
        fitted,
        [],
        item_cf._proposals,
    )
    similarities = reference.neighbours()
    expected = []
    for user, ratings in reference.users.items():
        candidates = []
        for business in reference.businesses.keys() - ratings.keys():
            neighbours = [
                (similarities[business, b], ratings[b])
                for b in ratings
                if (business, b) in similarities
            ]
            if len(neighbours) >= 3:
                score = sum(r * stars for r, stars in neighbours) / sum(
                    r for r, _ in neighbours
                )
                candidates.append(
                    (
                        -round(score, 9),
                        -len(neighbours),
                        business,
                        score,
                        len(neighbours),
                    )
                )
        expected += [
            (user, rank, *row[2:])
            for rank, row in enumerate(sorted(candidates)[:2], start=1)
        ]

    def spy_proposals(ratings_df, *args):
        shuffled_user_counts.append(ratings_df.select("user_id").distinct().count())
        return original_proposals(ratings_df, *args)

    monkeypatch.setattr(item_cf, "_proposals", spy_proposals)
    monkeypatch.setattr(item_cf, "LONG_LIST", long_list)
    monkeypatch.setattr(neighbour_blocks, "ENTRIES_PER_BLOCK", 1000)
    monkeypatch.setattr(neighbour_blocks, "ENTRIES_PER_STEP", 100)
    actual_df = item_cf.item_cf_recommend(model, count=2, min_neighbours=3)
    assert_same_rows(
        actual_df, pa.table([*map(list, zip(*expected))], actual_df.columns)
    )
    expected_user_count = sum(
        {"wide1", "wide2", "wide3"} <= set(history)
        for history in reference.users.values()
    )
    assert shuffled_user_counts == ([expected_user_count] if long_list == 12 else [])
