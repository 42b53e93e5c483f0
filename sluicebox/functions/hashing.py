"""Seeded hashes. Samples and filters use MD5, so that they can be reproduced outside Spark."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def seeded_digest(seed: int, key: Column) -> Column:
    """Return the lowercase hex MD5 of ``seed:key``, a sort key for reproducible random ordering."""
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def digest_to_long(digest: Column) -> Column:
    """Convert the first 60 bits of a hex digest to a non-negative BIGINT."""
    return conv(substring(digest, 1, 15), 16, 10).cast("long")


def seeded_hash(seed: int, key: Column) -> Column:
    """Return the seeded digest of ``key`` as a non-negative BIGINT."""
    return digest_to_long(seeded_digest(seed, key))


def uniform_draw(seed: int, key: Column) -> Column:
    """Hash ``key`` to a uniform value in (0, 1]. Faster than MD5, but Spark-specific."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 11) + 1) / float(2**53)
