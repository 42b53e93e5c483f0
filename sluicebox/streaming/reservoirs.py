"""Fixed-size uniform reservoir samples of the live feed. The samples are the only state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, sort_array
from pyspark.sql.streaming import StreamingQuery

from sluicebox.operators import posts
from sluicebox.sources.store import AppendTable, Store, Table
from sluicebox.sources.tables import POSTS
from sluicebox.streaming.runner import StreamSpec, run_micro_batches

RESERVOIR = Table(
    "reservoir",
    "arrival_id bigint, hashtags array<string>, length int, pos int, seen bigint",
)
REPORTS = AppendTable(
    "reports",
    "seen bigint, sample_ids array<bigint>, top_tags array<string>, avg_length double",
)
LANGUAGE_SAMPLES = Table(
    "samples", "arrival_id bigint, post_id bigint, lang string, pos int, seen bigint"
)


def _build_report(sample: DataFrame) -> DataFrame:
    seen_count = expr("nvl(max(seen), 0) AS seen")
    sample_ids = sort_array(collect_list("arrival_id")).alias("sample_ids")
    report = posts.reservoir_report(sample, [], seen_count, sample_ids)
    return report.select("seen", "sample_ids", "top_tags", "avg_length")


def start_reservoir_report(
    spark: SparkSession,
    spec: StreamSpec,
    size: int = posts.RESERVOIR_SIZE,
    topics: Sequence[str] = posts.SAMPLED_TOPICS,
) -> StreamingQuery:
    """Sample the posts on ``topics`` and report the top tags and mean length after each batch."""

    def process_batch(batch: DataFrame, store: Store) -> None:
        sample = store.write(
            RESERVOIR, posts.reservoir_sample(batch, store.read(RESERVOIR), size)
        )
        store.write(REPORTS, _build_report(sample))

    topic_posts = posts.filter_keywords(spec.read(spark, POSTS), topics)
    deliveries = posts.with_length(topic_posts.select("arrival_id", "hashtags", "text"))
    return run_micro_batches(deliveries, spec, process_batch)


def read_latest_report(store: Store) -> DataFrame:
    """Return the latest reservoir report as a single row, which is blank before the first post."""
    return (
        store.last_part(REPORTS)
        if store.version
        else _build_report(store.read(RESERVOIR))
    )


def start_language_samples(
    spark: SparkSession, spec: StreamSpec, size: int = posts.RESERVOIR_SIZE
) -> StreamingQuery:
    """Maintain a sample stratified by language, so that rare languages are represented too."""

    def process_batch(batch: DataFrame, store: Store) -> None:
        stored = store.read(LANGUAGE_SAMPLES)
        store.write(
            LANGUAGE_SAMPLES,
            posts.reservoir_sample(batch, stored, size, group=["lang"]),
        )

    deliveries = spec.read(spark, POSTS).select("arrival_id", "post_id", "lang")
    return run_micro_batches(deliveries, spec, process_batch)
