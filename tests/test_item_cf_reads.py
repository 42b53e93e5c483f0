"""Tests for table scan counts and edge-case rows in item-based fitting and prediction."""

import random

import pytest

from sluicebox.operators import item_cf, pair_blocks, request_blocks, similarity
from sluicebox.operators.matrix import build_rating_matrix
from sluicebox.operators.ordering import with_key_index
from sluicebox.operators.ratings import distinct_pairs
from sluicebox.operators.skew import HotKeys
from sluicebox.sources.scratch import materialize
from sluicebox.sources.store import Store, Table
from sluicebox.sources.tables import RATINGS
from sluicebox.streaming.ratings import PREDICTIONS, start_item_scoring
from sluicebox.streaming.runner import StreamSpec
from tests import plain
from tests.support import collect_sorted, count_input_rows

NUM_UNREQUESTED = 50_000


@pytest.fixture
def in_blocks(monkeypatch):
    monkeypatch.setattr(similarity, "LONG_HISTORY", 12)
    monkeypatch.setattr(pair_blocks, "MIN_PAIRS", 1)
    monkeypatch.setattr(request_blocks, "MIN_LINKS", 1)


def make_edge_case_ratings() -> list[tuple]:
    """Return short and long rating histories, including duplicate pairs and incomplete rows."""
    rng = random.Random(5)
    history_lengths = {f"u{user}": 1 + user % 11 for user in range(60)} | {
        "long": 13,
        "longer": 40,
    }
    pairs = [
        (user, f"b{b}")
        for user in history_lengths
        for b in rng.sample(range(40), history_lengths[user])
    ]
    train = [(*pair, float(rng.randint(1, 5))) for pair in pairs + pairs[::7]]
    return train + [(None, "b1", 2.0), ("long", "", 2.0), ("long", "b99", None)]


def make_edge_case_requests() -> tuple[set[tuple], list[tuple]]:
    """Return the pairs to predict and the request rows: two per pair, plus some with missing keys."""
    requested_pairs = {
        (user, f"b{b}") for user in ("u3", "u10", "long", "longer") for b in range(40)
    }
    return requested_pairs, [
        (*pair, None)
        for pair in [*requested_pairs, *requested_pairs, (None, "b1"), ("long", "")]
    ]


@pytest.mark.usefixtures("in_blocks")
def test_predict_scans_ratings_once(spark, table, monkeypatch):
    train, (requested_pairs, requests), actual = (
        make_edge_case_ratings(),
        make_edge_case_requests(),
        [],
    )
    unrequested_df = spark.range(NUM_UNREQUESTED).selectExpr(
        "string(id DIV 10)", "string(id % 10)", "3D"
    )
    model = item_cf.item_cf_fit(
        build_rating_matrix(table(train, RATINGS).union(unrequested_df))
    )
    # The model must keep using the threshold it was fitted with.
    monkeypatch.setattr(similarity, "LONG_HISTORY", 5)
    pairs_df = distinct_pairs(table(requests, RATINGS))
    rows_read = count_input_rows(
        spark, lambda: actual.extend(item_cf.item_cf_predict(model, pairs_df).collect())
    )
    expected = plain.ItemModel(train + collect_sorted(unrequested_df)).predictions(
        requested_pairs
    )
    assert {row[:2]: row.prediction for row in actual} == pytest.approx(expected)
    assert (
        len(actual) == len(requested_pairs)
        and NUM_UNREQUESTED < rows_read < 2 * NUM_UNREQUESTED
    )


@pytest.mark.usefixtures("in_blocks")
def test_micro_batch_scans_stored_ratings_once(spark, table, tmp_path):
    train, (requested_pairs, requests) = (
        make_edge_case_ratings(),
        make_edge_case_requests(),
    )
    unrequested_df = spark.range(NUM_UNREQUESTED).selectExpr(
        "string(id DIV 10)", "string(id % 10)", "3D"
    )
    model = item_cf.item_cf_fit(
        build_rating_matrix(table(train, RATINGS).union(unrequested_df))
    )
    model_path, *stream_dirs = (
        str(tmp_path / name) for name in ("model", "inbox", "out", "checkpoint")
    )
    model.save(Store(spark, model_path))
    spec = StreamSpec(*stream_dirs, None)
    table(requests, RATINGS).write.parquet(spec.source)
    rows_read = count_input_rows(
        spark, lambda: start_item_scoring(spark, spec, model_path).awaitTermination()
    )
    actual = Store(spark, spec.output).read(PREDICTIONS).collect()
    expected = plain.ItemModel(train + collect_sorted(unrequested_df)).predictions(
        requested_pairs
    )
    assert {row[:2]: row.prediction for row in actual} == pytest.approx(expected)
    assert {row.requests for row in actual} == {
        2
    } and NUM_UNREQUESTED < rows_read < 2 * NUM_UNREQUESTED


def test_model_without_size_stats_loads_and_backfills_on_save(spark, table, tmp_path):
    store = Store(spark, str(tmp_path))
    legacy_schema = "overall_mean double, longest_history bigint"
    rows_by_table = {
        item_cf.RATINGS: [(1, 0, 3.0)],
        item_cf.NEIGHBOURS: [(0, 0, 2, 1.0)],
        item_cf.OWNERS: [],
        Table("summary", legacy_schema): [(3.0, 1)],
    }
    with store.commit():
        store.write_all(
            {spec: table(rows, spec.schema) for spec, rows in rows_by_table.items()}
        )
    model = item_cf.ItemModel.load(store)
    assert model.rating_count is model.heavy is model.reach is None
    model.save(store)
    reloaded = item_cf.ItemModel.load(store)
    assert (reloaded.overall_mean, reloaded.heavy, reloaded.reach.links) == (
        3.0,
        None,
        1,
    )


def test_reach_counts_links_and_finds_long_lists_in_one_scan(spark):
    links_df = materialize(
        spark.range(9_000).selectExpr("IF(id < 2000, 0, id) AS business_id")
    )
    results = []
    assert (
        count_input_rows(spark, lambda: results.append(item_cf.Reach.of(links_df)))
        < 9_010
    )
    assert results[0].links == 9_000 and collect_sorted(results[0].long_lists) == [
        (0, 2_000)
    ]
    assert item_cf.Reach.of(links_df.limit(0)).links == 0


def test_with_key_index_rereads_only_range_boundaries(spark):
    keys_df = spark.range(0, 300_000, 1, 2).selectExpr("id DIV 7 * 2 AS key")
    results = []
    assert (
        count_input_rows(spark, lambda: results.extend(with_key_index(keys_df, "key")))
        < 1.2 * 300_000
    )
    assert collect_sorted(
        results[0].selectExpr("count(*)", "every(key = 2 * idx)")
    ) == [(300_000, True)]
    assert results[1] == 42_858
    empty_df, key_count = with_key_index(keys_df.limit(0), "key")
    assert collect_sorted(empty_df) == [] and key_count == 0


def test_prunes_pairs_that_cannot_be_neighbours(table):
    # Businesses 2 and 3 share a heavy user whose ratings are not yet included in the sums.
    stars = {0: [1, 2, 3], 1: [1, 3, 4], 2: [5, 3, 1], 3: [2, 2, 2]}
    ratings = [
        (user, b, float(stars[b][user]), b // 2) for b in stars for user in range(3)
    ]
    ratings = table(
        ratings, "user_id bigint, business bigint, stars double, mask bigint"
    )
    history_lengths_df = table(
        [(user, 4) for user in range(3)], "user_id bigint, rows bigint"
    )
    hot_keys = HotKeys(table([], "business bigint, rows bigint"), ["business"])
    sums_df = similarity._sums_in_blocks(ratings, hot_keys, history_lengths_df, None, 1)
    assert collect_sorted(sums_df.select(*similarity.BUSINESSES)) == [(0, 1), (2, 3)]
