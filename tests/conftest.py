"""Fixtures for the shared SparkSession, test data directories and forcing large-data code paths."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from sluicebox.session import build_session
from sluicebox.sources.scratch import literal_table
from tests.awkward import write_edge_case_tables
from tests.support import lower_size_limits

# On tables this small, JIT-optimising generated code costs more than running it.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseTransparentHugePages"
# Cut overhead from plan descriptions, checksum files and large buffers. Results are unaffected.
LOW_OVERHEAD_SETTINGS = {
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.buffer.pageSize": "1m",
    "spark.broadcast.blockSize": "256k",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "tests",
        {
            **LOW_OVERHEAD_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Fail any plan that falls back to a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Hour and day boundaries must be in UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[list, str], DataFrame]:
    return lambda rows, schema: literal_table(spark, rows, schema)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with lower_size_limits(spark):
        yield
