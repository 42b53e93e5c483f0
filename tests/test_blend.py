"""Tests for the item-CF and ALS blend against per-fold reference models and ordinary least squares."""

from hashlib import md5
from statistics import fmean

import numpy as np
import pytest

from sluicebox.jobs.recommenders import write_blended_predictions
from sluicebox.operators.blend import Blend
from sluicebox.sources.tables import read_table
from tests import plain
from tests.support import read_report_text


@pytest.fixture(scope="module")
def blended(spark, small_dir, tmp_path_factory) -> tuple[list, str]:
    train_df, test_df = (
        read_table(spark, small_dir, f"{split}_ratings") for split in ("train", "test")
    )
    output_dir = tmp_path_factory.mktemp("blend") / "predictions"
    return write_blended_predictions(
        train_df, test_df.drop("stars"), str(output_dir)
    ).collect(), read_report_text(output_dir)


@pytest.fixture(scope="module")
def ratings(small_dir) -> dict[tuple, float]:
    users = plain.ItemModel(plain.read_parquet_rows(small_dir, "train_ratings")).users
    return {
        (user, business): history[business]
        for user, history in users.items()
        for business in history
    }


def get_fold(pair: tuple) -> int:
    return int(md5(":".join(pair).encode()).hexdigest()[:15], 16) % 3


@pytest.mark.parametrize("fold", [0, 1, 2, None])
def test_predictions_are_out_of_fold(blended, ratings, small_dir, fold):
    rows_by_pair = {
        (row.user_id, row.business_id): row for row in blended[0] if row.fold == fold
    }
    test_pairs = {
        row[:2]
        for row in plain.read_parquet_rows(small_dir, "test_ratings")
        if all(row[:2])
    }
    held_out = {pair for pair in ratings if get_fold(pair) == fold}
    assert set(rows_by_pair) == (test_pairs if fold is None else held_out)
    model = plain.ItemModel(
        [(*pair, ratings[pair]) for pair in ratings.keys() - held_out]
    )
    for pair, row in rows_by_pair.items():
        assert row.source == ("test" if fold is None else "train")
        histories = (model.users.get(pair[0]), model.businesses.get(pair[1]))
        known_ratings = [list(history.values()) for history in histories if history]
        if len(known_ratings) == 2:
            assert row.item_cf == pytest.approx(model.predictions([pair])[pair])
        else:
            stars = known_ratings[0] if known_ratings else [model.overall]
            smoothed_stars = stars + [model.overall] * (len(stars) == 1)
            assert (row.item_cf, row.als) == pytest.approx(
                (fmean(stars), fmean(smoothed_stars))
            )


def test_blend_matches_least_squares_and_beats_mean_baseline(
    blended, ratings, small_dir
):
    train_rows = [row for row in blended[0] if row.source == "train"]
    stars = [ratings[row.user_id, row.business_id] for row in train_rows]
    coefficients = np.linalg.lstsq(
        [[1, row.item_cf, row.als] for row in train_rows], stars
    )[0]
    for row in blended[0]:
        assert [row.intercept, row.item_cf_weight, row.als_weight] == pytest.approx(
            coefficients
        )
        assert row.prediction == pytest.approx(coefficients @ [1, row.item_cf, row.als])
    predicted = {row[1:3]: row.prediction for row in blended[0] if row.source == "test"}
    test_rows = [
        row for row in plain.read_parquet_rows(small_dir, "test_ratings") if all(row)
    ]
    mean = fmean(ratings.values())
    errors = [
        ((rating - predicted[user, business]) ** 2, (rating - mean) ** 2)
        for user, business, rating in test_rows
    ]
    assert np.less(*np.mean(errors, axis=0))

    lines = [line.split(",") for line in blended[1].splitlines()]
    assert [
        ((user, business), float(prediction)) for user, business, prediction in lines
    ] == sorted(predicted.items())


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        ([], [None] * 3),
        (
            [(0.1, 0.3, 1.0), (0.1, 0.3, 2.0), (0.1, 0.3, 6.0), (None, 1.0, 9.0)],
            [3, 0, 0],
        ),
        (
            [(1.0, 1.0, 3.0), (2.0, 2.0, 5.0), (4.0, 4.0, 9.0), (8.0, 1.0, None)],
            [1, 1, 1],
        ),
    ],
    ids=["nothing", "constant", "equal"],
)
def test_fit_handles_underdetermined_weights(table, records, expected):
    model = Blend.fit(table(records, "item_cf double, als double, stars double"))
    assert list(model) == pytest.approx(expected)
