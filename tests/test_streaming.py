"""Tests for streaming jobs under failures, retries, and varying batch boundaries and order."""

import json
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sluicebox import cli
from sluicebox.plans import streams, streams_sql
from sluicebox.plans.feed_sql import TAGS
from sluicebox.sources.store import Store
from sluicebox.sources.tables import CORPUS, LINES, read_table, table_path
from sluicebox.streaming import baskets, clusters, feed, filters, ratings, reservoirs
from sluicebox.streaming.runner import StreamSpec, replay
from tests.awkward import write_table
from tests.support import assert_same_rows, collect_sorted, run_sql

STREAMS = [name for name in vars(streams) if name.startswith("stream_")]


def write_posts_file(folder, name: str, *posts: dict) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(map(json.dumps, posts)))


@pytest.fixture(scope="module")
def interrupted_results(spark, awkward_dir) -> dict[str, Future]:
    """Run every stream, failing its second batch once before the commit and once after."""
    original_commit = Store.commit
    attempts = Counter()

    @contextmanager
    def failing_commit(store: Store, batch_id: int = 0):
        attempts[store._root.path] += batch_id == 1
        attempt = attempts[store._root.path] if batch_id == 1 else 0
        with original_commit(store, batch_id):
            yield
            if attempt == 1:
                raise InterruptedError
        if attempt == 2:
            raise InterruptedError

    def replay_with_retries(archive, order, start) -> Store:
        failures = []

        def run_with_retries(session, spec):
            while len(failures) < 3:
                try:
                    (query := start(session, spec)).awaitTermination()
                    return query
                except StreamingQueryException as exc:
                    failures.append(exc)
            raise failures[-1]

        store = replay(archive, order, run_with_retries, instalments=3)
        assert (len(failures), store.version) == (2, 3)
        return store

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(Store, "commit", failing_commit)
        patch.setattr(streams, "replay", replay_with_retries)
        return {
            name: pool.submit(vars(streams)[name], spark, awkward_dir)
            for name in STREAMS
        }


@pytest.mark.parametrize("name", STREAMS)
def test_retried_batch_is_applied_exactly_once(
    spark, awkward_dir, interrupted_results, monkeypatch, name
):
    if sql := getattr(streams_sql, name.upper(), None):
        expected = run_sql(sql, awkward_dir)
    else:
        monkeypatch.setattr(streams, "replay", partial(replay, instalments=3))
        expected = vars(streams)[name](spark, awkward_dir)
    assert_same_rows(interrupted_results[name].result(), expected)


@pytest.mark.parametrize(
    ("name", "start", "result", "sql"),
    [
        (
            "posts",
            feed.start_trending_hashtags,
            feed.read_trending_hashtags,
            "STREAM_TRENDING_HASHTAGS",
        ),
        (
            "posts",
            feed.start_interval_counts,
            feed.read_interval_counts,
            "STREAM_INTERVAL_COUNTS",
        ),
        (
            "posts",
            feed.start_tag_registry,
            lambda store: store.read(feed.TAG_REGISTRY),
            "STREAM_FIRST_SEEN_HASHTAGS",
        ),
        (
            "posts",
            reservoirs.start_language_samples,
            lambda store: store.read(reservoirs.LANGUAGE_SAMPLES),
            "STREAM_RESERVOIR_BY_LANGUAGE",
        ),
        (
            "rating_lines",
            ratings.start_rating_means,
            ratings.read_business_means,
            "STREAM_RATING_MEANS",
        ),
    ],
    ids=["trending", "intervals", "registry", "languages", "rating_means"],
)
def test_results_are_independent_of_order_and_batching(
    spark, awkward_dir, name, start, result, sql
):
    archive = read_table(spark, awkward_dir, name)
    store = replay(archive, F.hash(archive.columns[0]), start, instalments=3)
    assert_same_rows(result(store), run_sql(getattr(streams_sql, sql), awkward_dir))


def test_revised_ratings_are_upserted_into_bucketed_table(spark, table, monkeypatch):
    monkeypatch.setattr("sluicebox.sources.store.BUCKET_BYTES", 1_000)
    initial = [(n, "first", f"u{n},b{n % 2},3") for n in range(1_000)]
    updates = [(1_000 + n, "later", f"u{n % 2},b0,5") for n in range(900)]
    is_update = (col("file_name") == "later").cast("int")
    store = replay(
        table(initial + updates, LINES), is_update, ratings.start_rating_means
    )
    assert (
        sum(
            "_bucket=" in path
            for path in store.read(ratings.CURRENT_RATINGS).inputFiles()
        )
        > 8
    )
    means = collect_sorted(ratings.read_business_means(store).drop("shrunk_mean"))
    assert means == [
        ("b0", 501, pytest.approx((499 * 3 + 2 * 5) / 501)),
        ("b1", 500, 3.0),
    ]


def test_baskets_can_span_multiple_batches(spark, awkward_dir):
    path = table_path(awkward_dir, "watched_itemsets")
    start = partial(baskets.start_watched_support, watch_path=path)
    store = replay(
        read_table(spark, awkward_dir, "basket_lines"), -col("line_id"), start, 4
    )
    expected = run_sql(streams_sql.STREAM_WATCHED_SUPPORT, awkward_dir)
    assert_same_rows(baskets.read_watched_supports(store, path), expected)


def test_each_batch_with_tracked_posts_emits_one_report(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "out", "checkpoint")]
    # The posts are synthetic test data.
    for index, text in enumerate(["anime", "weather", "more manga"]):
        write_posts_file(
            tmp_path / "in", f"{index}.json", {"arrival_id": index, "text": text}
        )
        cli.main(["reservoir", *paths, "--source-format", "json", "--catch-up"], spark)
    reports = Store(spark, paths[1]).read(reservoirs.REPORTS)
    assert collect_sorted(reports) == [(1, [0], [], 5.0), (2, [0, 2], [], 7.5)]

    new_checkpoint_spec = StreamSpec(*paths[:2], str(tmp_path / "other"), None, "json")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        reservoirs.start_reservoir_report(spark, new_checkpoint_spec).awaitTermination()


def test_running_stream_picks_up_new_files(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "out", "checkpoint")]
    assert StreamSpec(*paths).interval == "10 seconds"
    write_posts_file(
        tmp_path / "in",
        "1.json",
        {"arrival_id": 1, "text": "tv", "hashtags": ["x", "y"]},
    )
    query = filters.start_bloom_audit(
        spark, StreamSpec(*paths, "200 milliseconds", "json"), 1
    )
    try:
        query.processAllAvailable()
        write_posts_file(
            tmp_path, "2.json", {"arrival_id": 2, "text": "tv", "hashtags": ["x", "z"]}
        )
        (tmp_path / "in" / "2.json").hardlink_to(tmp_path / "2.json")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(filters.read_latest_audit(Store(spark, paths[1]))) == [
        (4, 3, 2, 2, 0, 1 / 2, 2 / 3)
    ]


def test_heavy_hitter_hashtags_are_within_error_bounds(spark, medium_dir):
    exact = Counter(
        run_sql(f"WITH {TAGS} SELECT tag FROM tags", medium_dir)["tag"].to_pylist()
    )
    total = exact.total()
    actual = streams.stream_heavy_hashtags_approx(spark, medium_dir).collect()
    assert {tag for tag in exact if exact[tag] >= 0.01 * total} <= {
        row.tag for row in actual
    }
    for tag, estimate, reported_total in actual:
        assert reported_total == total and exact[tag] >= 0.009 * total
        assert 0 <= exact[tag] - estimate <= 0.001 * total


def test_online_centroids_are_decayed_means(spark, table, tmp_path):
    write_table(tmp_path, "start_centroids", [(1, "a", 2.0), (2, "far", 50.0)])
    path = table_path(str(tmp_path), "start_centroids")
    start = partial(clusters.start_online_kmeans, centroids_path=path, decay=0.5)
    store = replay(
        table([(1, "a a a a a"), (2, "a new")], CORPUS), col("doc_id"), start
    )
    # After decay, the initial centroid and the two reviews have weights 1/4, 1/2 and 1.
    expected = [
        (1, "a", (0.5 + 2.5 + 1) / 1.75),
        (1, "new", 1 / 1.75),
        (2, "far", 50.0),
    ]
    centroids = store.read(clusters.ONLINE_CENTROIDS)
    assert_same_rows(centroids, table(expected, clusters.ONLINE_CENTROIDS.schema))
    summary = [(1, 2, 19.0, 2, ["a", "new"]), (2, 0, 0.0, 1, ["far"])]
    assert collect_sorted(clusters.read_online_clusters(store, path)) == summary


def test_online_kmeans_has_lower_error_than_fixed_centroids(spark, medium_dir):
    fixed = run_sql(streams_sql.STREAM_CLUSTER_ERRORS, medium_dir).to_pydict()
    online = streams.stream_online_kmeans(spark, medium_dir).toArrow().to_pydict()
    assert sum(online["size"]) == sum(fixed["size"])
    assert sum(online["error"]) < sum(fixed["error"])
