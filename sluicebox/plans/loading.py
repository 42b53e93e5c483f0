"""Queries that ingest raw lines and report the parse status of each."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.jobs.ingest import load_lines
from sluicebox.sources.store import create_scratch_store
from sluicebox.sources.tables import read_table


def load_survey_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw survey CSV lines into typed responses, flagging headers and malformed lines."""
    lines = read_table(spark, data_dir, "survey_lines")
    return load_lines(lines, "survey", create_scratch_store(spark, "responses"))


def load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw rating lines into typed ratings, flagging headers and malformed lines."""
    lines = read_table(spark, data_dir, "rating_lines")
    return load_lines(lines, "ratings", create_scratch_store(spark, "ratings"))


def load_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw ``review,word`` lines into basket pairs, flagging malformed lines."""
    lines = read_table(spark, data_dir, "basket_lines")
    return load_lines(lines, "baskets", create_scratch_store(spark, "baskets"))
