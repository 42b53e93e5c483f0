"""Counts, pay statistics and partition profiles of survey-like tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    nullif,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
)

from sluicebox.functions.numbers import (
    annualize,
    ceil_cents,
    has_amount,
    parse_amount,
    periods_per_year,
    truncate_int,
)

# At this accuracy, a quantile sketch has a rank error of at most 1/1,000 of the group size.
QUANTILE_ACCURACY = 1_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_overall_aggregates(summary: DataFrame, *aggregates: Column) -> DataFrame:
    """Add global aggregates to every row of a small summary, such as one row per cluster."""
    aggregated = summary.agg(collect_list(struct("*")).alias("_rows"), *aggregates)
    return aggregated.select(inline("_rows"), *aggregated.columns[1:])


def filter_valid_amount(df: DataFrame, amount_col: str = "salary") -> DataFrame:
    """Keep rows where an amount is present, even if it cannot be parsed as a number."""
    return df.filter(has_amount(col(amount_col)))


def clean_salary_responses(responses: DataFrame) -> DataFrame:
    """Drop responses without a salary and replace empty country values with null."""
    return filter_valid_amount(responses).withColumn(
        "country", nullif("country", lit(""))
    )


def with_annual_pay(
    df: DataFrame, amount_col: str = "salary", period_col: str = "salary_type"
) -> DataFrame:
    """Add ``amount``, ``factor`` and ``annual_pay`` columns; unparseable amounts become null."""
    return df.withColumn("amount", parse_amount(col(amount_col))).withColumns(
        {
            "factor": periods_per_year(col(period_col)),
            "annual_pay": annualize(col("amount"), col(period_col)),
        }
    )


def count_by(df: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """Count rows per key."""
    return df.groupBy(key).agg(count("*").alias(count_col))


def count_with_total(df: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    """Count rows per key and add a ``Total`` row flagged ``is_total``, even for empty input."""
    counts = count_by(df, key, count_col).selectExpr(
        f"stack(2, false, {key}, true, 'Total') AS (is_total, {key})", count_col
    )
    zero_total = df.sparkSession.range(0, 1, 1, 1).selectExpr("true", "'Total'", "0L")
    return (
        counts.union(zero_total)
        .groupBy("is_total", key)
        .agg(F.sum(count_col).alias(count_col))
    )


def amount_stats(salaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, unparsed count, min, max and mean of ``annual_pay`` per key in one pass."""
    return salaries.groupBy(*keys).agg(
        count("*").alias("respondents"),
        count_if(col("annual_pay").isNull()).alias("unparsed"),
        F.min("annual_pay").alias("min_pay"),
        F.max("annual_pay").alias("max_pay"),
        avg("annual_pay").alias("mean_pay"),
    )


def formatted_amount_stats(salaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report pay statistics with min and max truncated to int32 and mean rounded up to a cent."""
    return amount_stats(salaries, keys).select(
        *keys,
        "respondents",
        truncate_int(col("min_pay")).alias("min_salary"),
        truncate_int(col("max_pay")).alias("max_salary"),
        ceil_cents(col("mean_pay")).alias("mean_salary"),
    )


def amount_quartiles(salaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute approximate quartiles of ``annual_pay`` per key from sketches merged across tasks."""
    quartiles = percentile_approx("annual_pay", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        salaries.groupBy(*keys)
        .agg(count("annual_pay").alias("amounts"), quartiles.alias("q"))
        .filter("amounts > 0")
        .selectExpr(*keys, "amounts", "q[0] AS q1", "q[1] AS median", "q[2] AS q3")
    )


def count_by_partition(df: DataFrame, key: str) -> DataFrame:
    """Return ``(partition_id, key, row_count)`` for the current partitioning of ``df``."""
    partition_id = spark_partition_id().alias("partition_id")
    return df.groupBy(partition_id, key).agg(count("*").alias("row_count"))


def partitioned_count(
    counts: DataFrame, key: str, num_partitions: int = 2
) -> DataFrame:
    """Return what ``count_by_partition`` would give after hash-partitioning the rows by ``key``.

    Only the partial counts are shuffled, so a hot key costs one row per partition.
    """
    totals = (
        counts.repartition(num_partitions, key)
        .groupBy(key)
        .agg(F.sum("row_count").alias("rows"))
    )
    return totals.selectExpr(
        "spark_partition_id() AS partition_id", key, "rows AS row_count"
    )


def partition_profile(counts: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Return ``(partition_id, row_count, keys)`` for every partition, including empty ones."""
    all_partitions = counts.sparkSession.range(0, num_partitions, 1, 1).selectExpr(
        "CAST(id AS int) AS partition_id", "0L AS row_count"
    )
    return (
        counts.unionByName(all_partitions, allowMissingColumns=True)
        .groupBy("partition_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            sort_array(collect_list(key)).alias("keys"),
        )
    )
