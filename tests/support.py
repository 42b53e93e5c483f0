"""Helpers for running DuckDB statements and comparing results."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators import (
    itemsets,
    sampling,
    similarity,
    skew,
    support,
    vector_spaces,
)
from sluicebox.sources import store
from sluicebox.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, datetime):
        return (1, value.timestamp())
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, value)
    return (0,) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and small floating-point differences."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, actual.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )

    def get_sorted_rows(table: pa.Table) -> list[tuple]:
        columns = (table[field.name].to_pylist() for field in sort_fields)
        return sorted(zip(*columns), key=_sort_key)

    for left, right in zip(get_sorted_rows(actual), get_sorted_rows(expected)):
        assert _values_match(left, right), f"{left} is not {right}"


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def read_report_text(report_dir: Path) -> str:
    """Concatenate a report directory's part files in filename order."""
    return "".join(part.read_text() for part in sorted(report_dir.glob("part-*")))


def get_executed_plan(df: DataFrame) -> str:
    """Collect ``df`` and return the executed physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the rows its tasks read from files or generate from a range."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


@contextmanager
def override_settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def lower_size_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that small tables are salted, tiled, chunked and not broadcast."""
    changes = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with pytest.MonkeyPatch.context() as patch, override_settings(spark, changes):
        patch.setattr(skew, "ROWS_PER_SALT", 20)
        patch.setattr(skew, "TILE_SIDE", 7)
        patch.setattr(skew, "MIN_FAN_OUT_BYTES", 1)
        patch.setattr(skew, "MAX_LISTED_KEYS", 10)
        patch.setattr(similarity, "LONG_HISTORY", 12)
        patch.setattr(itemsets, "MIN_CHUNK_WORDS", 10)
        patch.setattr(sampling, "MAX_MERGED_ROWS", 0)
        patch.setattr(store, "BUCKET_BYTES", 2_000)
        yield


@contextmanager
def disable_model_broadcast(spark: SparkSession) -> Iterator[None]:
    """Apply ``lower_size_limits`` and also prevent broadcasting of centroids and word sets."""
    with pytest.MonkeyPatch.context() as patch, lower_size_limits(spark):
        patch.setattr(vector_spaces, "MAX_MODEL_CELLS", 1)
        patch.setattr(support, "MAX_BROADCAST_SETS", 3)
        yield
