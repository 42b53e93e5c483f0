"""Row numbering, top-k and cumulative aggregates that avoid moving a table or group to one task."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from sluicebox.functions.numbers import long_array
from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import materialize, materialize_ids

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in the low bits and the partition id above.
ROW_BITS = 33
# For per-group limits up to this threshold, Spark truncates ranked groups before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _compute_partition_offsets(
    partitioned: DataFrame, values: Sequence[Column]
) -> list[Column]:
    """Sum each value over all preceding range partitions. Collects one row per partition."""
    if len(partitioned.inputFiles()) <= 1:
        return [lit(0)] * len(values)
    sums = (
        partitioned.groupBy("_range").agg(*[F.sum(value) for value in values]).collect()
    )
    offsets = []
    for column_idx in range(1, len(values) + 1):
        partition_sums = {row[0]: row[column_idx] or 0 for row in sums}
        preceding_sums = (
            partition_sums.get(index, 0)
            for index in range(max(partition_sums, default=0))
        )
        offsets.append(get(long_array(accumulate(preceding_sums, initial=0)), "_range"))
    return offsets


def with_position(
    df: DataFrame, order: Order, name: str = "pos", start: int = 1
) -> DataFrame:
    """Add consecutive row numbers following ``order``, which must be a total ordering.

    Rows are numbered within range partitions, then offset by the sizes of the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local_row_number = monotonically_increasing_id().bitwiseAND((1 << ROW_BITS) - 1)
    partitioned = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_row": local_row_number}
        )
    )
    (offset,) = _compute_partition_offsets(partitioned, [lit(1)])
    return partitioned.withColumn(name, offset + col("_row") + start).drop(
        "_range", "_row"
    )


def dense_index(keys: DataFrame, key: str, name: str = "idx") -> DataFrame:
    """Add a zero-based index to a table of distinct keys, in ascending order of ``key``."""
    return with_position(keys, [key], name, start=0)


def with_key_index(
    partitioned: DataFrame, key: str, name: str = "idx"
) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based dense rank of non-null ``key``, and the distinct key count.

    ``partitioned`` must be range-partitioned by ``key`` and optionally further columns, so a hot
    key may span several tasks. This avoids the shuffle needed to join to an index table.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, run_ids, boundary_rows = None, [-1], []
        for batch in batches:
            keys = batch[key]
            key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(
                zero_copy_only=False
            )
            run_ids = (
                run_ids[-1]
                + np.append(keys[0].as_py() != last_key, key_changed).cumsum()
            )
            last_key = keys[-1].as_py()
            indexed_batch = batch.set_column(
                batch.num_columns - 1, "_run", pa.array(run_ids)
            )
            boundary_rows = [
                boundary_rows[0] if boundary_rows else indexed_batch.take([0]),
                indexed_batch[-1:],
            ]
            yield indexed_batch
        # Append copies of the partition's first and last rows so one file page holds its bounds.
        for row in boundary_rows:
            yield row.set_column(
                row.num_columns - 2, row.field("_end"), pa.array([True])
            )

    helper_columns = {
        "_range": spark_partition_id(),
        "_end": lit(False),
        "_run": lit(0).cast("long"),
    }
    sorted_df = partitioned.sortWithinPartitions(key).withColumns(helper_columns)
    materialized = materialize_ids(
        sorted_df.mapInArrow(index_partition, sorted_df.schema)
    )
    numbered = materialized.filter("NOT _end")
    boundaries = materialized.filter("_end")
    partition_bounds = (
        boundaries.groupBy("_range")
        .agg(F.min(key), F.max(key), F.max("_run"))
        .collect()
    )
    offsets, num_keys, previous_key = {}, 0, None
    for index, min_key, max_key, max_run_id in sorted(partition_bounds):
        offsets[index] = num_keys - (min_key == previous_key)
        num_keys = offsets[index] + max_run_id + 1
        previous_key = max_key
    offset_array = long_array(
        offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)
    )
    indexed = numbered.withColumn(name, get(offset_array, "_range") + col("_run"))
    return indexed.drop(*helper_columns), num_keys


def with_group_position(
    df: DataFrame, group: Sequence[str], order: Order, name: str = "pos", start: int = 1
) -> DataFrame:
    """Number the rows within each non-null group, distributing large groups across tasks."""
    numbered = with_position(df, [*group, *order], name)
    group_starts = materialize(
        numbered.groupBy(*group).agg(F.min(name).alias("_first"))
    )
    position = col(name) - col("_first") + start
    return (
        lookup_join(numbered, group_starts, group)
        .withColumn(name, position)
        .drop("_first")
    )


def with_running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add inclusive cumulative sums of integer columns. ``order`` must be a total ordering."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    offsets = _compute_partition_offsets(partitioned, list(totals.values()))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: offset + F.sum(value).over(window)
        for (name, value), offset in zip(totals.items(), offsets)
    }
    return partitioned.withColumns(running_totals).drop("_range")


def top_k(
    df: DataFrame, order: Order, k: int, group: Sequence[str] = (), name: str = "pos"
) -> DataFrame:
    """Return the top ``k`` rows of each group, or of the whole table, numbered from 1.

    Each partition emits only its local top ``k`` per group, so no task receives an entire large
    group.
    """

    def rank_and_limit(input_df: DataFrame, *keys: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn(name, position).filter(col(name) <= k)

    if not group:
        df = df.orderBy(*order).limit(k)
    elif k > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        df = rank_and_limit(
            df.withColumn("_part", spark_partition_id()), *group, "_part"
        ).drop("_part")
    return rank_and_limit(df, *group)


def cumulative_merge(
    summaries: DataFrame,
    period: str,
    merge: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """For each numbered period, merge its summary with those of all earlier periods.

    ``merge(df, keys)`` reduces the rows of each key to one summary, such as a sample or a sketch.
    Periods are first merged into aligned spans of 1, 2, 4, ... periods. The first n periods split
    into one span per set bit of n, so each result needs log n summaries instead of n.
    """
    first, last = (
        bound or 0 for bound in summaries.agg(F.min(period), F.max(period)).first()
    )
    levels = explode(sequence(lit(0), lit((last - first).bit_length())))

    def assign_spans(df: DataFrame, span_expr: str) -> DataFrame:
        spans = df.withColumn("_level", levels).withColumn("_span", expr(span_expr))
        return spans.filter("_span % 2 = 0")

    span_keys = ["_level", "_span"]
    span_members = assign_spans(
        summaries, f"shiftright({period} - ({first}), _level)"
    ).drop(period)
    periods = summaries.select(period).distinct()
    required_spans = assign_spans(
        periods, f"shiftright({period} - ({first}) + 1, _level) - 1"
    )
    return merge(
        required_spans.join(merge(span_members, span_keys), span_keys).drop(*span_keys),
        [period],
    )
