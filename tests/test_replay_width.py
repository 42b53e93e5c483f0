"""Tests for the number of state partitions used to replay an archive."""

from unittest.mock import Mock

from pyspark.sql.functions import col

from sluicebox.streaming import runner
from tests.support import override_settings


def test_replay_partitions_exceed_cores_only_to_limit_partition_size(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    mock_start = Mock()
    archive = spark.range(100 * cores)
    monkeypatch.setattr(runner, "MIN_PARTITION_BYTES", 1)
    with override_settings(spark, {"spark.sql.shuffle.partitions": str(10 * cores)}):
        runner.replay(archive, col("id"), mock_start)
        assert mock_start.call_args.args[1].partitions == cores
        monkeypatch.setattr(runner, "MAX_PARTITION_BYTES", 400)
        runner.replay(archive, col("id"), mock_start)
        assert mock_start.call_args.args[1].partitions == 2 * cores + 1
