"""Tests for item-based collaborative filtering: a worked example and stored table maintenance."""

import random

import pyarrow.parquet as pq
import pytest

from sluicebox import cli
from sluicebox.operators import item_cf, pair_blocks, ratings, similarity
from sluicebox.operators.matrix import build_rating_matrix
from sluicebox.sources import scratch
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import LINES, RATINGS, read_table
from tests import plain
from tests.support import assert_same_rows, collect_sorted, read_report_text

HISTORIES = ["A5 B4 C1", "A3 B2 C4", "A4 B5 C2", "B3 C5", "C3", "D2"]
TRAIN = [
    (f"u{user_number}", business, float(stars))
    for user_number, history in enumerate(HISTORIES, start=1)
    for business, stars in history.split()
]
TEST = [
    ("u9", "Z", 1),
    ("u4", "A", 4),
    ("u5", "A", 2),
    ("u9", "A", 5),
    ("u9", "D", 5),
    ("u5", "Z", 3),
]


@pytest.fixture
def rating_files(tmp_path) -> list[str]:
    for name, rows in (("train.csv", TRAIN), ("test.csv", TEST)):
        lines = [
            "user_id,business_id,stars",
            *(",".join(map(str, row)) for row in rows),
        ]
        (tmp_path / name).write_text("\n".join(lines))
    return [str(tmp_path / name) for name in ("train.csv", "test.csv", "out")]


@pytest.fixture
def awkward_ratings(spark, awkward_dir):
    return materialize(
        ratings.clean_ratings(read_table(spark, awkward_dir, "train_ratings"))
    )


def read_predictions(output_dir) -> dict[str, float]:
    lines = (line.rpartition(",") for line in read_report_text(output_dir).splitlines())
    return {pair: round(float(prediction), 6) for pair, _, prediction in lines}


def test_predictions_are_written_in_order(spark, rating_files, tmp_path):
    errors_path = tmp_path / "errors"
    cli.main(
        ["predict", "item_cf", *rating_files, "--errors-path", str(errors_path)], spark
    )
    assert "RMSE: 1.74357" in read_report_text(errors_path)
    assert list(read_predictions(tmp_path / "out").items()) == [
        ("u4,A", 3.184615),
        ("u5,A", 3.5),
        ("u5,Z", 3.0),
        ("u9,A", 4.0),
        ("u9,D", 2.0),
        ("u9,Z", 3.307692),
    ]


def test_als_cold_start_shrinks_single_rating_means(spark, rating_files, tmp_path):
    cli.main(["predict", "als", *rating_files], spark)
    expected = {"u5,Z": 3.153846, "u9,A": 4.0, "u9,D": 2.653846, "u9,Z": 3.307692}
    assert list(read_predictions(tmp_path / "out").items())[2:] == list(
        expected.items()
    )


def test_evaluation_reports_all_error_buckets_then_rmse(spark, rating_files, tmp_path):
    cli.main(["evaluate", "item_cf", *rating_files], spark)
    *buckets, rmse_line = read_report_text(tmp_path / "out").splitlines()
    assert buckets == [
        ">=0 and <1: 2",
        ">=1 and <2: 2",
        ">=2 and <3: 1",
        ">=3 and <4: 1",
        ">=4: 0",
    ]
    assert rmse_line.startswith("RMSE: 1.74357")


def test_rejects_unknown_recommender(spark, rating_files):
    with pytest.raises(ValueError, match="unknown recommender"):
        cli.main(["predict", "user_cf", *rating_files], spark)


@pytest.mark.usefixtures("as_if_large")
def test_similarity_for_selected_pairs_matches_full_table(awkward_ratings):
    expected_df = materialize(
        similarity.item_similarity(awkward_ratings).filter("co_raters % 2 = 1")
    )
    pairs_df = expected_df.select(*similarity.BUSINESSES)
    assert_same_rows(similarity.item_similarity(awkward_ratings, pairs_df), expected_df)


def test_single_heavy_user_does_not_cause_pair_explosion(spark, table):
    # Self-joining this user's ratings would produce five billion pairs.
    heavy_df = spark.range(100_000).selectExpr(
        "'shared'", "string(id)", "double(id % 5 + 1)"
    )
    extra_rows = [("shared", "A", 1.0), ("shared", "B", 1.0)]
    base_df = table(TRAIN + extra_rows, RATINGS)
    model, baseline = (
        item_cf.item_cf_fit(build_rating_matrix(df))
        for df in (base_df.union(heavy_df), base_df)
    )
    assert baseline.longest_history < similarity.LONG_HISTORY < model.longest_history
    assert_same_rows(item_cf.top_neighbours(model), item_cf.top_neighbours(baseline))

    requests_df = (
        base_df.union(heavy_df).filter("user_id = 'shared'").select(*ratings.PAIR_KEYS)
    )
    method_counts_df = (
        item_cf.item_cf_predict(model, requests_df).groupBy("method").count()
    )
    assert collect_sorted(method_counts_df) == [
        ("no_neighbours", 100_000),
        ("shrunk", 2),
    ]


def test_many_heavy_users_do_not_cause_pair_explosion(table, monkeypatch):
    rng = random.Random(4)
    pair_counts = []
    original_tiled_pairs = similarity.tiled_pairs
    # Each business is rated by one heavy user and two regular users who also rated three adjacent ones.
    train = [
        (user, f"b{i}", float(rng.randint(1, 5)))
        for i in range(40 * 1100)
        for user in (f"heavy{i // 1100}", f"x{i // 4}", f"y{(i + 1) // 4}")
    ]
    requested_pairs = {
        (u, f"b{n + 1}")
        for n in range(3, 44000, 36)
        for u in (f"x{n // 4}", train[3 * n][0])
    }

    def spy_tiled_pairs(*args, **kwargs):
        pair_counts.append(original_tiled_pairs(*args, **kwargs).count())
        return original_tiled_pairs(*args, **kwargs)

    monkeypatch.setattr(similarity, "tiled_pairs", spy_tiled_pairs)
    requests_df = table(sorted(requested_pairs), "user_id string, business_id string")
    model = item_cf.item_cf_fit(build_rating_matrix(table(train, RATINGS)), requests_df)
    actual = {
        row[:2]: row.prediction
        for row in item_cf.item_cf_predict(model, requests_df).collect()
    }
    assert actual == pytest.approx(plain.ItemModel(train).predictions(requested_pairs))
    assert 0 < sum(pair_counts) < len(train)


@pytest.mark.usefixtures("as_if_large")
def test_similarity_includes_heavy_users_with_low_or_high_overlap(table):
    rng = random.Random(6)
    train = [(f"apart{u}", f"b{30 * u + n}") for u in range(5) for n in range(33)]
    train += [(f"alike{u}", f"b{n}") for u in range(4) for n in range(200, 215)]
    train += [(f"u{u}", f"b{n}") for u in range(0, 220, 7) for n in range(u, u + 5)]
    train = [(*pair, float(rng.randint(1, 5))) for pair in train]
    model = item_cf.item_cf_fit(build_rating_matrix(table(train, RATINGS)))
    actual = item_cf.top_neighbours(model, count=99).collect()
    expected = {
        (a, b): r for (a, b), r in plain.ItemModel(train).neighbours().items() if a != b
    }
    assert {
        (r.business_id, r.neighbour_id): r.similarity for r in actual
    } == pytest.approx(expected)


# Ratings of two businesses with numerically unstable sums of squares, and their hand-computed correlation.
EXTREME_PAIRS = {
    "close": ([4, 4.000001, 4.000002], [1, 2, 3], 1.0),
    "offset": ([1e7 + 1, 1e7 + 2, 1e7 + 3], [1, 2, 3], 1.0),
    "huge": ([1e200, 2, 1], [1, 4, 5], -7 / 52**0.5),
    "mirrored": ([1e200, 2, 1], [5, 2, 1], 7 / 52**0.5),
    "widest": ([-1e308, 0, 1e308], [1, 3, 2], 0.5),
    "tiny": ([1e-200, 2e-200, 3e-200], [1, 3, 2], 0.5),
    "constant": ([0.1, 0.1, 0.1], [1, 2, 3], 0.0),
}


def test_id_encoding_round_trip(awkward_ratings):
    id_dictionary = ratings.build_id_dictionary(ratings.rating_means(awkward_ratings))
    encoded_df = ratings.encode_ids(awkward_ratings, id_dictionary).drop(
        *ratings.PAIR_KEYS
    )
    decoded_df = ratings.encode_ids(encoded_df, id_dictionary, inverse=True)
    assert collect_sorted(
        decoded_df.select(*awkward_ratings.columns)
    ) == collect_sorted(awkward_ratings)


def test_evidence_decodes_only_neighbour_ids_per_row(table, monkeypatch):
    decoded_columns = []
    original_decode = item_cf.with_original_ids

    def spy_with_original_ids(indexed, owners, **column_kinds):
        decoded_columns.extend(column_kinds)
        return original_decode(indexed, owners, **column_kinds)

    monkeypatch.setattr(item_cf, "with_original_ids", spy_with_original_ids)
    model = item_cf.item_cf_fit(build_rating_matrix(table(TRAIN, RATINGS)))
    (row,) = collect_sorted(
        item_cf.evidence(model, ratings.distinct_pairs(table(TEST, RATINGS)))
    )
    assert row == ("u4", "A", "B", 3.0, pytest.approx((3 / 7) ** 0.5), 1.0)
    assert decoded_columns == ["neighbour_id"]


def test_isolating_heavy_user_materializes_remaining_ratings_once(
    table, monkeypatch, tmp_path
):
    rng = random.Random(8)
    pairs = [
        (f"u{user}", f"b{(user + n) % 9}") for user in range(300) for n in range(3)
    ]
    pairs += [("heavy", f"b{i}") for i in range(20)]
    train = [(*pair, float(rng.randint(1, 5))) for pair in pairs]
    matrix = build_rating_matrix(table(train, RATINGS))
    monkeypatch.setattr(similarity, "LONG_HISTORY", 12)
    monkeypatch.setattr(pair_blocks, "MIN_PAIRS", 1)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(scratch, "release", lambda *_: None)
    model = item_cf.item_cf_fit(matrix)
    row_counts = [pq.read_table(path).num_rows for path in tmp_path.glob("step-*")]
    assert sum(count >= 900 for count in row_counts) == 1
    actual = item_cf.top_neighbours(model, count=99).collect()
    expected = {
        (a, b): r for (a, b), r in plain.ItemModel(train).neighbours().items() if a != b
    }
    assert {
        (r.business_id, r.neighbour_id): r.similarity for r in actual
    } == pytest.approx(expected)
