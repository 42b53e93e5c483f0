"""Vectorized tokenization of UTF-8 text batches into 64-bit word and n-gram hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sluicebox.llm import ragged

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# The length of a UTF-8 sequence, indexed by its first byte.
UTF8_WIDTHS = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), side="right")

# The constants of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Words(NamedTuple):
    """The words of a batch of texts, in order; text i spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def echoes(self) -> np.ndarray:
        """Return a boolean mask of the words that repeat the previous word in the same text."""
        is_repeat = np.zeros(len(self.hashes) + 1, bool)
        is_repeat[1:-1] = self.hashes[1:] == self.hashes[:-1]
        is_repeat[self.offsets] = False
        return is_repeat[:-1]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_1
    values = (values ^ (values >> 27)) * MIX_2
    return values ^ (values >> 31)


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges of ``data`` in 8-byte blocks."""
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix_hash(
            (blocks[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN
        )

    hashes = hash_blocks(starts, lengths)
    long_ids = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ids] - 1) // 8
    range_ids = np.repeat(long_ids, tail_counts)
    offsets = 8 * ragged.expand_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_blocks(starts[range_ids] + offsets, lengths[range_ids] - offsets)
    hashes[long_ids] = mix_hash(
        hashes[long_ids]
        + ragged.segment_sums(tail_hashes, ragged.lengths_to_offsets(tail_counts))
    )
    return hashes


def _find_word_boundaries(
    texts: pa.Array, separators: bytes
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the lower-cased bytes, interleaved word starts and ends, and per-text word offsets."""
    data, bounds = ragged.to_bytes(texts)
    sep = separators[0]
    table = bytes(
        sep if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    normalized = np.insert(data, bounds[1:], sep).tobytes().translate(table)
    edges = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != sep, prepend=False)
    )
    return (
        normalized,
        edges,
        np.searchsorted(edges, bounds + np.arange(len(bounds))) // 2,
    )


def count_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """Count the words in each text, splitting on the ASCII ``separators``."""
    return np.diff(_find_word_boundaries(texts, separators)[2])


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on the ASCII ``separators``, lower-casing A-Z. Word lengths are in bytes."""
    normalized, edges, offsets = _find_word_boundaries(texts, separators)
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    return Words(_hash_ranges(normalized, starts, lengths), lengths, offsets)


def split_stems(
    texts: pa.Array, stem_length: int, separators: bytes = WHITE_SPACE
) -> Words:
    """Split texts like ``split_words``, truncating each word to ``stem_length`` code points."""
    normalized, edges, offsets = _find_word_boundaries(texts, separators)
    data = np.frombuffer(normalized, np.uint8)
    starts = edges[::2]
    ends = starts
    for _ in range(stem_length):
        ends = np.minimum(ends + UTF8_WIDTHS[data[ends]], edges[1::2])
    return Words(
        _hash_ranges(normalized, starts, ends - starts), ends - starts, offsets
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words at each position, truncated at the end of the array."""
    ngrams = hashes.copy()
    for step in range(1, width):
        ngrams *= GOLDEN
        ngrams[:-step] += hashes[step:]
    return mix_hash(ngrams)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and offsets of ``width``-word shingles; a shorter non-empty text yields one."""
    word_counts = np.diff(words.offsets)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hash_ngrams(padded, width)[
        ragged.expand_ranges(starts, shingle_counts)
    ], ragged.lengths_to_offsets(shingle_counts)
