"""Start streaming queries, commit each micro-batch exactly once, and replay archived tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from sluicebox.session import (
    estimate_size_bytes,
    get_shuffle_partitions,
    override_shuffle_partitions,
)
from sluicebox.sources.filesystem import Folder
from sluicebox.sources.scratch import new_scratch_path, scratch_scope
from sluicebox.sources.store import Store, Table

BATCH_INTERVAL = "10 seconds"
# Each state partition writes files in every batch, so replay small archives with few partitions.
MIN_PARTITION_BYTES = 1 << 20
# Each partition also adds a task to every stage, and every task reports to the driver. A replay
# therefore uses more partitions than cores only to keep each partition within this size.
MAX_PARTITION_BYTES = 64 << 20

Step = Callable[[DataFrame, Store], object]


@dataclass(frozen=True)
class StreamSpec:
    """Source, output and checkpoint configuration for a streaming query.

    ``interval`` is the trigger interval; if None, the query processes available data and stops.
    ``options`` are passed to the file source, e.g. ``maxFilesPerTrigger``. ``partitions`` is the
    shuffle and state partition count, fixed on first start; it defaults to the session setting.
    """

    source: str
    output: str
    checkpoint: str
    interval: str | None = BATCH_INTERVAL
    source_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read files arriving in ``source`` as a streaming DataFrame with the given schema."""
        return spark.readStream.load(
            self.source, self.source_format, schema, **self.options
        )


def write_to(table: Table) -> Step:
    """Return a step that writes each micro-batch to ``table`` unchanged."""
    return lambda batch_df, store: store.write(table, batch_df)


def run_micro_batches(
    stream_df: DataFrame, spec: StreamSpec, step: Step
) -> StreamingQuery:
    """Call ``step(batch_df, store)`` for each non-empty batch, in one commit to ``spec.output``.

    Retries are idempotent: a committed batch is skipped, and an uncommitted one leaves nothing
    visible to readers. For a streaming aggregation, ``step`` receives the updated groups.
    Intermediate tables and broadcasts are released at the end of each batch.
    """
    store = Store(stream_df.sparkSession, spec.output)
    checkpoint_missing = store.version and not Folder(
        stream_df.sparkSession, spec.checkpoint
    ).glob("offsets/*")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if checkpoint_missing or batch_id < (store.last_batch or 0):
            raise RuntimeError(f"{spec.output} was written with another checkpoint")
        batch_df.persist()
        try:
            # count() also forces stateful operators to save their state when the batch is skipped.
            if batch_df.count() and batch_id != store.last_batch:
                with scratch_scope(), store.commit(batch_id):
                    step(batch_df, store)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": spec.interval} if spec.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with override_shuffle_partitions(stream_df.sparkSession, spec.partitions):
        return writer.start(checkpointLocation=spec.checkpoint)


def _choose_replay_partitions(archive: DataFrame) -> int:
    spark = archive.sparkSession
    size_bytes = estimate_size_bytes(archive)
    max_partitions = max(
        spark.sparkContext.defaultParallelism, 1 + size_bytes // MAX_PARTITION_BYTES
    )
    return min(
        get_shuffle_partitions(spark),
        2 + size_bytes // MIN_PARTITION_BYTES,
        max_partitions,
    )


def replay(
    archive: DataFrame,
    order: Column,
    start: Callable[[SparkSession, StreamSpec], StreamingQuery],
    instalments: int = 2,
) -> Store:
    """Run a streaming job over an archived table, e.g. for a backfill, and return its output store.

    Rows are split into ``instalments`` chunks of roughly equal size by ascending ``order``. The job
    stops after each chunk and resumes from its checkpoint, so chunks are processed in order.
    """
    spark = archive.sparkSession
    quantiles = [i / instalments for i in range(1, instalments)]
    (bounds,) = archive.agg(percentile_approx(order, [*quantiles, 1.0], 100)).first()
    above_bound_flags = [(order > bound).cast("int") for bound in (bounds or [])[:-1]]

    root = Folder(spark, new_scratch_path(spark, "replay"))
    staging_path, source_path = (
        root.make(name, temporary=True) for name in ("waiting", "inbox")
    )
    chunked_df = archive.withColumn("instalment", sum(above_bound_flags, lit(0)))
    chunked_df.write.partitionBy("instalment").mode("append").parquet(staging_path)
    paths = (source_path, f"{root.path}/output", f"{root.path}/checkpoint")
    num_partitions = _choose_replay_partitions(archive)
    spec = StreamSpec(
        *paths, None, options={"recursiveFileLookup": "true"}, partitions=num_partitions
    )
    for name in (f"instalment={i}" for i in range(instalments)):
        if root.glob(f"waiting/{name}"):
            root.move("waiting", name, "inbox")
            start(spark, spec).awaitTermination()
    return Store(spark, spec.output)
