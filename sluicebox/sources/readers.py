"""Readers for the raw input file formats. A path may be a file, a directory or a glob."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sluicebox.operators.ordering import with_running_totals
from sluicebox.operators.skew import lookup_join
from sluicebox.sources.lines import (
    BASKET_LINE_FORMAT,
    RATING_LINE_FORMAT,
    REQUEST_LINE_FORMAT,
    SURVEY_HEADER_TO_COLUMN,
)
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import CORPUS

# Standard CSV: quotes are escaped by doubling; backslashes and surrounding spaces are preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options
) -> DataFrame:
    """Read CSV files with a header. Without a schema, types are inferred in an extra pass."""
    defaults = {"header": True, "inferSchema": schema is None, **CSV_DIALECT}
    return spark.read.csv(path, schema=schema, **{**defaults, **options})


def read_survey(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read survey responses as strings, matching columns by header and allowing extra columns.

    ``multiline`` allows line breaks inside quoted fields, but makes the files non-splittable.
    """
    responses_df = read_csv(spark, path, inferSchema=False, multiLine=multiline)
    return responses_df.withColumnsRenamed(SURVEY_HEADER_TO_COLUMN)


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("line string").text(path)


def read_ratings(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Unquoted ``user_id,business_id,stars`` lines, without headers wherever they stand.

    Malformed lines are skipped, or fail the job if ``strict``.
    """
    return RATING_LINE_FORMAT.valid_rows(_read_text_lines(spark, path), strict)


def read_requests(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read rating files as prediction requests. Missing or invalid stars become null."""
    return REQUEST_LINE_FORMAT.valid_rows(_read_text_lines(spark, path), strict)


def read_basket_pairs(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read headerless ``review,word`` lines.

    Malformed lines are skipped, or fail the job if ``strict``.
    """
    return BASKET_LINE_FORMAT.valid_rows(_read_text_lines(spark, path), strict)


def read_lines(
    spark: SparkSession, path: str, excluded_files_df: DataFrame | None = None
) -> DataFrame:
    """Read text files as ``(line_id, file_name, line)``, skipping those in ``excluded_files_df``.

    Lines are numbered from 1 across files in name order, so IDs depend only on the files and not
    on how Spark splits them. Only per-split line counts are shuffled, never the text.
    """
    split_keys = ["file_name", "_split_start"]
    lines_df = _read_text_lines(spark, path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS _split_start",
        "monotonically_increasing_id() AS _row",
        "line",
    )
    if excluded_files_df is not None:
        lines_df = lookup_join(lines_df, excluded_files_df, ["file_name"], "left_anti")
    lines_df = materialize(lines_df)
    split_sizes_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("_lines"), F.max("_row").alias("_last")
    )
    split_ends_df = with_running_totals(
        split_sizes_df, split_keys, {"_end": col("_lines")}
    )
    offsets_df = materialize(
        split_ends_df.selectExpr(*split_keys, "_end - _last AS _shift")
    )
    joined_df = lookup_join(lines_df, offsets_df, split_keys)
    return joined_df.selectExpr("_row + _shift AS line_id", "file_name", "line")


def read_corpus(spark: SparkSession, path: str, file_format: str = "text") -> DataFrame:
    """Read documents as ``(doc_id, text)`` from text files (one per line) or a table with IDs."""
    if file_format == "text":
        return read_lines(spark, path).selectExpr("line_id AS doc_id", "line AS text")
    return spark.read.format(file_format).schema(CORPUS).load(path)
