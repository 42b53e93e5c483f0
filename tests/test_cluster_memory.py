"""Tests that Python worker memory usage during k-means does not grow with partition size."""

from sluicebox.operators import kmeans, vector_spaces
from sluicebox.operators.features import Features
from sluicebox.sources.scratch import materialize
from tests.support import assert_same_rows


def make_features(spark, num_docs: int) -> Features:
    vectors_df = spark.range(0, num_docs, 1, 1).selectExpr(
        "id AS doc_id",
        "sequence(id % 4 * 5, id % 4 * 5 + 19) AS indices",
        "transform(sequence(1, 20), axis -> double(pmod(hash(id, axis), 9))) AS weights",
    )
    vocabulary_df = spark.range(40).selectExpr("string(id) AS term", "id AS term_index")
    return Features(materialize(vectors_df), vocabulary_df, 40)


def test_worker_receives_partition_in_bounded_batches(spark, monkeypatch):
    def get_batch_sizes(batches):
        return (batch.from_pydict({"size": [batch.nbytes]}) for batch in batches)

    monkeypatch.setattr(vector_spaces, "BATCH_BYTES", 50_000, raising=False)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
    with vector_spaces.open_vector_space(make_features(spark, 5000), 2) as space:
        batch_sizes = [
            row.size
            for row in space._blocks.mapInArrow(
                get_batch_sizes, "size bigint"
            ).collect()
        ]
    assert sum(batch_sizes) > 1_200_000 and max(batch_sizes) < 100_000
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None)
        == original_limit
    )


def test_bisecting_broadcasts_one_model_at_a_time_and_preserves_assignments(
    spark, monkeypatch
):
    features = make_features(spark, 3000)
    baseline = kmeans.kmeans(features, 2)
    model_counts = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        model_counts.extend([len(value)] if isinstance(value, list) else [])
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    monkeypatch.setattr(vector_spaces.DenseCentroids, "resembles", lambda *_: False)
    assert_same_rows(
        kmeans.bisecting_kmeans(features, 2).assignment, baseline.assignment
    )
    assert len(model_counts) > 1 and set(model_counts) == {1}
