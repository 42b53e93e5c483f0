"""Writers for the report formats.

A report is a directory of part files; reading them in name order gives its lines in order. Writing
to an existing path is an error, so reports are never overwritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    sort_array,
)

from sluicebox.sources.readers import CSV_DIALECT

CLUSTER_REPORT_SCHEMA = (
    "algorithm string, WSSE double, "
    "clusters array<struct<id: int, size: bigint, error: double, terms: array<string>>>"
)


def write_report_csv(
    report: DataFrame, path: str, order_by: Sequence[str], columns: Sequence[str]
) -> None:
    """Write a headerless CSV sorted by ``order_by``, quoting fields with commas or quotes."""
    report.orderBy(*order_by).select(*columns).write.csv(path, **CSV_DIALECT)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write unquoted ``user,business,prediction`` lines, sorted by user and business id."""
    line = concat_ws(",", "user_id", "business_id", "prediction")
    predictions.orderBy("user_id", "business_id").select(line).write.text(path)


def write_evaluation(histogram: DataFrame, path: str) -> None:
    """Write one ``bucket: count`` line per error bucket in sorted order, then the ``RMSE`` line."""
    bucket_lines = sort_array(collect_list(concat_ws(": ", "bucket", "ratings")))
    rmse_line = format_string("RMSE: %s", F.max("rmse"))
    histogram.agg(concat_ws("\n", bucket_lines, rmse_line)).write.text(path)


def write_itemsets(lines: DataFrame, path: str) -> None:
    """Write one line per itemset size in ascending order, each followed by a blank line."""
    lines.orderBy("set_size").select(concat("line", lit("\n"))).write.text(path)


def write_cluster_report(report: DataFrame, path: str) -> None:
    """Write one JSON document with the algorithm, the total error and the list of clusters."""
    report.write.json(path)


def read_cluster_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a cluster report as a single-row DataFrame."""
    return spark.read.schema(CLUSTER_REPORT_SCHEMA).json(path)
