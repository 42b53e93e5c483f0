"""Tests for atomic commits, merging by key and shared scratch storage."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sluicebox.session import run_concurrently
from sluicebox.sources import store as stores
from sluicebox.sources.filesystem import Folder
from sluicebox.sources.scratch import (
    broadcast,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    shared_folder,
)
from sluicebox.sources.store import AppendTable, MergeTable, Store, Table
from tests.support import collect_sorted

SCHEMA = "key string, n bigint"
LATEST = Table("latest", SCHEMA)
LOG = AppendTable("log", SCHEMA)
SUMS = MergeTable(
    "sums", SCHEMA, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
)


def test_tables_support_overwrite_append_and_merge(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "KEPT_COMMITS", 1)
    store = Store(spark, str(tmp_path))
    assert collect_sorted(store.read(SUMS)) == []
    for n in range(1, 8):
        with store.commit(n):
            store.write_all(
                dict.fromkeys((LATEST, LOG, SUMS), table([("a", n)], SCHEMA))
            )
        assert collect_sorted(store.read(SUMS)) == [("a", n * (n + 1) // 2)]

    reopened = Store(spark, str(tmp_path))
    assert (reopened.version, reopened.last_batch) == (7, 7)
    assert (
        collect_sorted(reopened.read(LATEST))
        == collect_sorted(reopened.last_part(LOG))
        == [("a", 7)]
    )
    assert collect_sorted(reopened.read(LOG)) == [("a", n) for n in range(1, 8)]
    assert collect_sorted(reopened.read(SUMS, table([("b",)], "key string"))) == []
    assert [len(list(tmp_path.glob(f"*/*/{name}"))) for name in ("latest", "sums")] == [
        2,
        3,
    ]


def test_long_commit_history_needs_few_listings_and_files(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "KEPT_COMMITS", 1)
    log = AppendTable("log", SCHEMA, fan_in=3)
    store = Store(spark, str(tmp_path))
    for n in range(30):
        with store.commit(n):
            store.write(log, table([("a", n)], SCHEMA))

    glob_calls, original_glob = [], Folder.glob
    monkeypatch.setattr(
        Folder, "glob", lambda *args: glob_calls.append(args) or original_glob(*args)
    )
    reopened = Store(spark, str(tmp_path))
    assert collect_sorted(reopened.read(log)) == [("a", n) for n in range(30)]
    assert (
        collect_sorted(reopened.last_part(log)) == [("a", 29)]
        and reopened.last_batch == 29
    )
    assert len(glob_calls) <= 12 and not any(
        pattern.startswith("*") for _, pattern in glob_calls
    )
    assert len(reopened.read(log).inputFiles()) == 4
    assert len(list(tmp_path.glob("*/*/log*"))) == 6


def test_bucket_pruning_bounds_bytes_read_as_table_grows(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("sluicebox.sources.store.BUCKET_BYTES", 16_000)
    bucketed = replace(SUMS, bucketed_by=("key",))

    def get_input_bytes(df) -> int:
        return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())

    for size in (5_000, 50_000):
        store = Store(spark, str(tmp_path / str(size)))
        for count in (size, size, 10):
            store.save(
                bucketed, spark.range(count).selectExpr("string(id) AS key", "id AS n")
            )
        matched = store.read(
            bucketed, table([("7",), ("4000",), ("absent",)], "key string")
        )
        assert collect_sorted(matched) == [("4000", 8_000), ("7", 21)]
        assert (
            get_input_bytes(matched) < 3 * 16_000
            and store.read(bucketed).count() == size
        )
    assert get_input_bytes(matched) < get_input_bytes(store.read(bucketed)) / 10


def test_scratch_scope_releases_tables_and_broadcasts_on_exit(spark):
    with scratch_scope():
        (scratch_df,) = run_concurrently(spark, materialize, [spark.range(3)])
        folder = Folder(spark, scratch_df.inputFiles()[0].rpartition("/")[0])
        broadcast_var = broadcast(spark, [1])
        assert folder.glob("*") and broadcast_var._jbroadcast.isValid()
    assert not folder.glob("*") and not broadcast_var._jbroadcast.isValid()
    assert materialize_with_cleanup(lambda: materialize(spark.range(3))).count() == 3


def test_failed_commit_is_invisible_and_can_be_retried(spark, table, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save(LATEST, table([("old", 1)], SCHEMA))
    with pytest.raises(InterruptedError), store.commit():
        store.write(LATEST, table([("half", 2)], SCHEMA))
        raise InterruptedError
    reopened = Store(spark, str(tmp_path))
    assert collect_sorted(reopened.read(LATEST)) == [("old", 1)]
    assert collect_sorted(reopened.save(LATEST, table([("new", 3)], SCHEMA))) == [
        ("new", 3)
    ]


def test_files_from_previous_runs_are_never_removed(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "KEPT_COMMITS", 0)
    for n in range(3):
        Store(spark, str(tmp_path)).save(LATEST, table([("a", n)], SCHEMA))
    parts = list(tmp_path.glob("*/*/latest"))
    assert len(parts) == 3
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard(
            str(parts[0].parent.relative_to(tmp_path)), "latest"
        )


def test_concurrent_writer_is_rejected(spark, table, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.save(LATEST, table([("first", 1)], SCHEMA))
    with pytest.raises(RuntimeError, match="another job"):
        second.save(LATEST, table([("second", 2)], SCHEMA))
    assert collect_sorted(Store(spark, str(tmp_path)).read(LATEST)) == [("first", 1)]


def test_commit_must_write_all_existing_tables(spark, table, tmp_path):
    store = Store(spark, str(tmp_path))
    store.save(LATEST, table([("a", 1)], SCHEMA))
    with pytest.raises(RuntimeError, match="must also write"):
        store.save(LOG, table([("b", 2)], SCHEMA))
    assert collect_sorted(store.read(LATEST)) == [("a", 1)]


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
