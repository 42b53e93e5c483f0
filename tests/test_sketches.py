"""Tests for Bloom filters, sampling and approximate counts against sequential or exact results."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluicebox.operators import bloom, posts
from sluicebox.operators.bloom import BloomLayout
from sluicebox.operators.sampling import sample_exact
from sluicebox.plans import feed
from sluicebox.plans.feed_sql import TAGS
from tests.support import collect_sorted, run_sql

OCCURRENCE_SCHEMA = "arrival_id bigint, tag_pos int, tag string"


def reference_bloom_verdicts(tags: list[str], layout: BloomLayout) -> list[bool]:
    """Return each tag's Bloom filter membership result, checked just before inserting it."""

    def hash_tag(seed: int, tag: str) -> int:
        return int(hashlib.md5(f"{seed}:{tag}".encode()).hexdigest()[:15], 16)

    set_bits, results = set(), []
    for tag in tags:
        shard = hash_tag(0, tag) % layout.shards
        bits = {
            (shard, hash_tag(s, tag) % (layout.bits // layout.shards))
            for s in layout.seeds
        }
        results.append(bits <= set_bits)
        set_bits |= bits
    return results


@pytest.fixture(scope="module")
def tags_by_day(medium_dir) -> dict:
    sql = f"""
    WITH {TAGS} SELECT make_timestamp(epoch_us(received_at))::DATE AS day, tag
    FROM tags JOIN posts USING (arrival_id) ORDER BY day"""
    daily_counts = defaultdict(Counter)
    for row in run_sql(sql, medium_dir).to_pylist():
        daily_counts[row["day"]][row["tag"]] += 1
    return daily_counts


def test_bloom_membership_matches_sequential_reference(table):
    tags = [f"t{n}" for n in random.Random(4).choices(range(200), k=400)]
    occurrences = table(
        [(i // 3, i % 3, tag) for i, tag in enumerate(tags)], OCCURRENCE_SCHEMA
    )
    layouts = {"whole": BloomLayout(200), "sharded": BloomLayout(256, (1, 2), 4)}
    expected = list(
        zip(*(reference_bloom_verdicts(tags, layout) for layout in layouts.values()))
    )

    actual = collect_sorted(bloom.bloom_seen_before(occurrences, layouts))
    assert [row[3] for row in actual] == [tag in tags[:i] for i, tag in enumerate(tags)]
    assert [row[:4] for row in actual] == collect_sorted(
        bloom.exact_seen_before(occurrences)
    )
    assert [row[4:] for row in actual] == expected

    filters = bloom.build_bloom_filters(
        occurrences.filter("arrival_id < 50"), list(layouts.values())
    )
    resumed = bloom.bloom_seen_before(
        occurrences.filter("arrival_id >= 50"), layouts, filters
    )
    assert [row[4:] for row in collect_sorted(resumed)] == expected[150:]


def test_saturated_filter_gives_false_positive_for_every_new_tag(table):
    occurrences = table(
        [(i, 1, tag) for i, tag in enumerate("xyxz")], OCCURRENCE_SCHEMA
    )
    accuracy = bloom.bloom_accuracy(occurrences, [BloomLayout(1)])
    assert collect_sorted(accuracy) == [(1, 3, 1, 2, 1, 1 / 2, 2 / 3)]


def test_daily_filters_have_no_false_negatives_and_few_false_positives(
    spark, medium_dir, tags_by_day
):
    actual = {
        (row.day, row.tag): row
        for row in feed.bloom_daily_probe(spark, medium_dir).collect()
    }
    seen_tags, false_positive_flags = set(), []
    for day, counts in tags_by_day.items():
        probes = {tag: actual.pop((day, tag)) for tag in counts}
        assert {tag: row.occurrences for tag, row in probes.items()} == counts
        assert all(probes[tag].maybe_seen for tag in seen_tags & set(counts))
        assert seen_tags or not any(row.maybe_seen for row in probes.values())
        false_positive_flags += [
            probes[tag].maybe_seen for tag in set(counts) - seen_tags
        ]
        seen_tags |= set(counts)
    assert not actual
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags)


def test_approx_distinct_tag_counts_are_within_tolerance(
    spark, medium_dir, tags_by_day
):
    actual = collect_sorted(feed.distinct_hashtags_approx(spark, medium_dir))
    seen_tags = set()
    for row, (day, counts) in zip(actual, tags_by_day.items(), strict=True):
        seen_tags |= set(counts)
        assert row[:2] == (day, counts.total())
        assert row[2:] == pytest.approx((len(counts), len(seen_tags)), rel=0.03)


def test_samples_are_uniform_nested_and_mergeable(spark):
    population = spark.range(10_000)
    sample = collect_sorted(
        sample_exact(population, "id", 400, seed=1).select("pos", "id")
    )
    assert all(
        70 <= count <= 130
        for count in Counter(key // 2500 for _, key in sample).values()
    )
    halves = [
        sample_exact(population.filter(f"id % 2 = {i}"), "id", 100, seed=1)
        for i in (0, 1)
    ]
    merged = sample_exact(halves[0].union(halves[1]), "id", 100, seed=1)
    assert collect_sorted(merged.select("pos", "id")) == sample[:100]


def test_reservoir_report_covers_all_posts_in_small_feed(table):
    rows = [
        (1, "#a #b", ["a", "b"]),
        (2, "#a #a", ["a", None, "a"]),
        (3, "#A \U0001f600", ["A"]),
    ]
    posts_df = table(rows, "arrival_id bigint, text string, hashtags array<string>")
    sample = posts.reservoir_sample(posts.with_length(posts_df))
    report = posts.reservoir_report(sample, [], F.max("seen").alias("seen")).first()
    assert (report.seen, report.top_tags, report.avg_length) == (
        3,
        ["a:3", "A:1", "b:1"],
        5.0,
    )


def test_heavy_hitter_error_bound_holds_across_merges(table):
    rng = random.Random(6)
    schema = "tag string, occurrences bigint"
    num_counters = 9
    summary, exact = [], Counter()
    for batch in range(6):
        counts = Counter(
            f"t{int(rng.paretovariate(0.7)) + batch % 2}" for _ in range(500)
        )
        exact += counts
        inputs = table(summary, schema), table(list(counts.items()), schema)
        summary = collect_sorted(posts.merge_heavy_hitters(*inputs, num_counters))
        assert len(summary) <= num_counters
    estimates = Counter(dict(summary))
    assert all(
        0 <= exact[tag] - estimates[tag] <= exact.total() / (num_counters + 1)
        for tag in exact
    )
