"""Deterministic uniform sampling with an exact sample size.

Bottom-k sampling selects the rows whose keys have the lowest seeded hashes (Cohen and Kaplan,
2007). The result is independent of row order and partitioning, and a smaller sample is a prefix of
a larger one. Sampling a union of samples equals sampling the full data, so it works as a reservoir.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sluicebox.functions.hashing import seeded_digest
from sluicebox.operators.ordering import top_k
from sluicebox.operators.skew import SPLIT_BYTES
from sluicebox.session import estimate_size_bytes
from sluicebox.sources.scratch import checkpoint

# Maximum number of rows sent to the single task that merges the per-partition samples.
MAX_MERGED_ROWS = 1_000_000


def _prefilter_lowest_draws(hashed: DataFrame, size: int) -> DataFrame:
    """Keep about ``2 * size`` rows with the lowest hashes, or all rows if that leaves too few."""
    fraction = (2 * size + 50) / max(hashed.count(), 1)
    if fraction >= 1:
        return hashed
    candidates = checkpoint(
        hashed.filter(col("_draw") < f"{int(fraction * 16**16):016x}")
    )
    return candidates if candidates.count() >= size else hashed


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int, group: Sequence[str] = ()
) -> DataFrame:
    """Sample ``size`` rows without replacement, overall or per group, numbered by ``pos``."""
    hashed = df.withColumn("_draw", seeded_digest(seed, col(key)))
    if not group and size * estimate_size_bytes(df) > MAX_MERGED_ROWS * SPLIT_BYTES:
        hashed = _prefilter_lowest_draws(hashed, size)
    return top_k(hashed, ["_draw", key], size, group).drop("_draw")
