"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SURVEY = (
    "respondent bigint, country string, employment string, salary string, salary_type string, "
    "remarks string"
)
RATINGS = "user_id string, business_id string, stars double"
BASKET_PAIRS = "review string, word string"
WATCH_LIST = "set_id bigint, words array<string>"
CORPUS = "doc_id bigint, text string"
CENTROIDS = "cluster_id bigint, term string, weight double"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"
POSTS = (
    "arrival_id bigint, post_id bigint, ts timestamp, received_at timestamp, lang string, "
    "text string, hashtags array<string>"
)
LINES = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "survey_responses": SURVEY,
    "train_ratings": RATINGS,
    "test_ratings": RATINGS,
    "review_words": BASKET_PAIRS,
    "watched_itemsets": WATCH_LIST,
    "review_texts": CORPUS,
    "start_centroids": CENTROIDS,
    "embeddings": EMBEDDINGS,
    "posts": POSTS,
    "survey_lines": LINES,
    "rating_lines": LINES,
    "basket_lines": LINES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
