"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from sluicebox.functions.hashing import uniform_draw
from sluicebox.operators.sampling import sample_exact


def assign_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def sample_labels(labels: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Uniformly sample at most ``max_examples`` rows of ``doc_id`` and 0/1 ``label``.

    Rows with nulls or any other label value are ignored. An id with conflicting labels counts as 1.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    # Downsample first so the exact-sampling task stays small regardless of the number of labels.
    fraction = (1.2 * max_examples + 100) / max(deduplicated.count(), 1)
    downsampled = deduplicated.filter(uniform_draw(seed, col("doc_id")) <= fraction)
    return sample_exact(downsampled, "doc_id", max_examples, seed).drop("pos")


def join_labelled_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join texts to sampled labels, broadcasting the bounded sample to avoid shuffling the texts."""
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
