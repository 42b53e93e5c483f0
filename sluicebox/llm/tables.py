"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.skew import repartition_if_small
from sluicebox.sources.scratch import materialize
from sluicebox.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_for_reuse(df: DataFrame) -> DataFrame:
    """Repartition and materialize a stored table only if its files would leave most cores idle."""
    repartitioned = repartition_if_small(df)
    return df if repartitioned is df else materialize(repartitioned)
