"""Tests for indexing user and business IDs in the rating matrix."""

import pytest

from sluicebox.operators.matrix import build_rating_matrix
from sluicebox.sources import scratch
from sluicebox.sources.tables import RATINGS
from tests.support import collect_sorted, override_settings


@pytest.mark.usefixtures("as_if_large")
def test_ids_spanning_partitions_get_one_index_and_leave_no_temp_copies(
    spark, table, monkeypatch, tmp_path
):
    ids = sorted([*(f"n{i}" for i in range(60)), "Z", "\u00e9", "\U0001f600"])
    pairs = {
        pair for entity_id in ids for pair in (("n3", entity_id), (entity_id, "n40"))
    }
    train = [(*pair, stars) for pair in pairs for stars in (1.0, 4.0)] + [
        (None, "x", 1.0)
    ]
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        matrix = build_rating_matrix(table(train, RATINGS))
    entities = [(kind, entity_id) for kind in ("business", "user") for entity_id in ids]
    expected_index = [(*entity, index) for index, entity in enumerate(entities)]
    assert (
        collect_sorted(matrix.owners.select("kind", "owner_id", "idx"))
        == expected_index
    )
    expected_cells = [
        (entities.index(("user", user)), ids.index(business), 2.5)
        for user, business in pairs
    ]
    assert collect_sorted(matrix.cells) == sorted(expected_cells)
    assert len(list(tmp_path.glob("step-*"))) == 2
