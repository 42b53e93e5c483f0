"""Streaming reports over a directory of incoming post files."""

from pyspark.sql import SparkSession

from sluicebox.operators.posts import RESERVOIR_SIZE
from sluicebox.streaming.filters import start_bloom_audit
from sluicebox.streaming.reservoirs import start_reservoir_report
from sluicebox.streaming.runner import BATCH_INTERVAL, StreamSpec


def run_reservoir_report(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    size: int = RESERVOIR_SIZE,
    source_format: str = "parquet",
    interval: str = BATCH_INTERVAL,
    catch_up: bool = False,
) -> None:
    """Report the top hashtags and mean text length for a reservoir sample of tracked posts.

    Runs until stopped. With ``catch_up``, exits after processing the available files.
    """
    spec = StreamSpec(
        source, output, checkpoint, None if catch_up else interval, source_format
    )
    start_reservoir_report(spark, spec, size).awaitTermination()


def run_bloom_audit(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    bits: int = 1_000_000,
    source_format: str = "parquet",
    interval: str = BATCH_INTERVAL,
    catch_up: bool = False,
) -> None:
    """Report a Bloom filter's accuracy at detecting previously seen hashtags.

    Runs until stopped. With ``catch_up``, exits after processing the available files.
    """
    spec = StreamSpec(
        source, output, checkpoint, None if catch_up else interval, source_format
    )
    start_bloom_audit(spark, spec, bits).awaitTermination()
