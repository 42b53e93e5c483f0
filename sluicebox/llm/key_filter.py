"""A bounded-size Bloom filter that prunes most non-matching rows before a shuffle.

There are no false negatives. Exceeding its capacity only raises the false positive rate.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    shiftright,
)

from sluicebox.sources.scratch import materialize

# The filter allocates a 64-bit word per key, with log2 of the word count clamped to this range.
MIN_WORD_BITS, MAX_WORD_BITS = 16, 22
# Offsets of the 6-bit fields in a key that select which bits to set in its word.
PROBE_SHIFTS = (32, 38, 44, 50)


def _probes(key: Column) -> Column:
    bits = (shiftright(key, shift).bitwiseAND(63).cast("int") for shift in PROBE_SHIFTS)
    return reduce(
        Column.bitwiseOR, (call_function("shiftleft", expr("1L"), bit) for bit in bits)
    )


class KeyFilter:
    """Bloom filter over the 64-bit hash ``key`` of the materialized DataFrame ``keys_df``."""

    def __init__(self, keys_df: DataFrame, key: Column):
        self._size = 1 << min(
            max(keys_df.count().bit_length(), MIN_WORD_BITS), MAX_WORD_BITS
        )
        self._word = key.bitwiseAND(self._size - 1)
        self._probes = _probes(key)
        words_df = keys_df.groupBy(self._word).agg(bit_or(self._probes))
        self._words = materialize(words_df.toDF("filter_word", "filter_bits"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        joined_df = df.join(
            broadcast(self._words), self._word == col("filter_word"), "left"
        )
        may_match = col("filter_bits").bitwiseAND(self._probes).eqNullSafe(self._probes)
        return tuple(
            joined_df.filter(cond).select(*df.columns)
            for cond in (may_match, ~may_match)
        )

    def to_numpy(self) -> np.ndarray:
        """Collect the filter into a dense array of 64-bit words for ``probe_filter``."""
        indices, bits = (column.to_numpy() for column in self._words.toArrow().columns)
        words = np.zeros(self._size, np.uint64)
        words[indices] = bits.view(np.uint64)
        return words


def probe_filter(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned ``keys`` that may be in the filter stored in ``words``."""
    candidates = np.arange(len(keys))
    for shift in PROBE_SHIFTS:
        is_set = (words[keys & (len(words) - 1)] >> (keys >> shift & 63) & 1).astype(
            bool
        )
        candidates = candidates[is_set]
        keys = keys[is_set]
    return candidates
