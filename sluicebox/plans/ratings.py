"""Queries that index, aggregate and upsert ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from sluicebox.jobs import rating_updates
from sluicebox.operators import ratings
from sluicebox.operators.cold_start import cold_start_predict
from sluicebox.sources.scratch import literal_table, materialize
from sluicebox.sources.store import Table, create_scratch_store
from sluicebox.sources.tables import read_table

DICTIONARY = Table(
    "dictionary",
    "kind string, owner_id string, idx bigint, train_rows bigint, test_rows bigint",
)
COMPARED_BUSINESSES = 10


def _load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        ratings.clean_ratings(read_table(spark, data_dir, "train_ratings"))
    )


def _load_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.union_with_source(
        read_table(spark, data_dir, "train_ratings"),
        read_table(spark, data_dir, "test_ratings"),
    )


def _build_and_save_dictionary(ratings_df: DataFrame) -> DataFrame:
    dictionary_df = ratings.build_id_dictionary(ratings.distinct_keys(ratings_df))
    return create_scratch_store(ratings_df.sparkSession, "ids").save(
        DICTIONARY, dictionary_df
    )


def rating_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a dense index of all user and business IDs in the training and test sets."""
    dictionary_df = _build_and_save_dictionary(_load_all_ratings(spark, data_dir))
    return dictionary_df.withColumnRenamed("owner_id", "original_id")


def encoded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test ratings with both their matrix indices and original IDs."""
    ratings_df = _load_all_ratings(spark, data_dir)
    encoded_df = ratings.encode_ids(
        ratings.drop_missing_ids(ratings_df), _build_and_save_dictionary(ratings_df)
    )
    return encoded_df.select(
        "source", "user_idx", "business_idx", "stars", *ratings.PAIR_KEYS
    )


def rating_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's and business's full rating history as sorted lists, in pages of 1,000."""
    return ratings.rating_histories(_load_clean_ratings(spark, data_dir))


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and shrunk mean rating per user, per business and globally."""
    clean_df = _load_clean_ratings(spark, data_dir)
    rating_count, global_mean = clean_df.agg(count("*"), avg("stars")).first()
    means_df = ratings.rating_means(clean_df)
    global_df = literal_table(
        spark, [("all", "", rating_count, global_mean)], means_df.schema.toDDL()
    )
    return ratings.shrunk_means(
        means_df.union(global_df.filter("ratings > 0")), global_mean
    )


def cold_start_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test pairs as warm or cold-start, with fallback predictions for unseen IDs."""
    clean_df = _load_clean_ratings(spark, data_dir)
    test_pairs_df = ratings.distinct_pairs(read_table(spark, data_dir, "test_ratings"))
    return cold_start_predict(
        test_pairs_df, ratings.rating_means(clean_df), ratings.overall_mean(clean_df)
    )


def common_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-raters and their ratings for each pair of the ten most-rated businesses."""
    clean_df = _load_clean_ratings(spark, data_dir)
    return ratings.common_raters(
        clean_df, ratings.most_rated(clean_df, COMPARED_BUSINESSES)
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming lines into the stored ratings and return each row with its merge outcome."""
    store = create_scratch_store(spark, "ratings")
    rating_updates.store_ratings(read_table(spark, data_dir, "train_ratings"), store)
    merged_df = rating_updates.upsert_ratings(
        read_table(spark, data_dir, "rating_lines"), store
    )
    return merged_df.drop("line_id")
