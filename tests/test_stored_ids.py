"""Tests for the storage size of intermediate recommender tables with high-cardinality IDs."""

import pytest

from sluicebox.jobs.recommenders import predict_ratings
from sluicebox.operators import item_cf
from sluicebox.operators.cold_start import classify_cold_start
from sluicebox.operators.matrix import build_rating_matrix
from sluicebox.session import estimate_size_bytes
from sluicebox.sources import scratch
from sluicebox.sources.tables import table_path
from tests.support import override_settings

NUM_ROWS = 5_000
ID_BYTES = 32


@pytest.fixture
def scattered(spark):
    """Return ratings in which every user ID and business ID is unique."""
    id_columns = [
        "md5(concat('u', id)) AS user_id",
        "md5(concat('b', id)) AS business_id",
    ]
    return spark.range(0, NUM_ROWS, 1, 1).selectExpr(
        *id_columns, "double(id % 5 + 1) AS stars"
    )


@pytest.fixture
def scattered_dir(scattered, tmp_path):
    for name in ("train_ratings", "test_ratings"):
        scattered.write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


@pytest.fixture
def stored_copies(monkeypatch, tmp_path):
    """Return a function measuring scratch storage in multiples of an uncompressed ID column.

    Cleanup is disabled so that released tables still count towards the total.
    """
    folder = tmp_path / "shared"
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(folder))
    monkeypatch.setattr(scratch, "release", lambda *_: None)
    return lambda: sum(part.stat().st_size for part in folder.glob("*/part-*")) / (
        NUM_ROWS * ID_BYTES
    )


def test_indexing_stores_ids_compressed(scattered, stored_copies):
    assert build_rating_matrix(scattered).ratings == NUM_ROWS
    # Five ID columns are stored.
    assert stored_copies() < 4


def test_stored_predictions_are_smaller_than_uncompressed_ids(
    spark, scattered, tmp_path
):
    ratings_path = str(tmp_path / "ratings")
    scattered.write.csv(ratings_path)
    predictions = predict_ratings(
        spark, "als", ratings_path, ratings_path, str(tmp_path / "out")
    )
    assert predictions.filter("method = 'warm'").count() == NUM_ROWS
    assert estimate_size_bytes(predictions) < 1.5 * NUM_ROWS * ID_BYTES


def test_stored_requests_are_smaller_than_uncompressed_ids(scattered, stored_copies):
    model = item_cf.item_cf_fit(build_rating_matrix(scattered))
    baseline = stored_copies()
    predictions = item_cf.item_cf_predict(model, scattered)
    assert (
        predictions.filter("method = 'no_neighbours' AND prediction = stars").count()
        == NUM_ROWS
    )
    assert stored_copies() - baseline < 1.5


def test_pairs_are_stored_compressed_when_owners_cannot_be_broadcast(
    spark, table, scattered, stored_copies
):
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classified = classify_cold_start(scattered, table([], item_cf.OWNERS.schema))
        assert classified.filter("pair_kind = 'both_new'").count() == NUM_ROWS
    assert 0 < stored_copies() < 1.5
