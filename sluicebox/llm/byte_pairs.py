"""Encode text with a byte-level BPE vocabulary and decode token ids back to bytes.

Each task pre-tokenizes several megabytes of text at a time, applies the merges once per distinct
word (see ``merge_replay``), and concatenates the word encodings for each text. No text is shuffled,
and the token ids do not depend on how the texts are batched.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce
from pyspark.sql.types import ArrayType, IntegerType, StructType

from sluicebox.llm import ragged
from sluicebox.llm.kernels import (
    broadcast_model,
    clean_text,
    group_batches_by_size,
    apply_column_kernel,
    text_slices,
)
from sluicebox.llm.merge_replay import Ranks, encode_words

# English contraction suffixes. Each forms one word with the preceding apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
LETTER, NUMBER, SPACE, SIGN, END = range(5)
# Separator between texts: a surrogate code point, which cannot occur in valid UTF-8.
TEXT_END = 0xD800
# Target number of text bytes per BPE merge pass.
REPLAY_BYTES = 8 << 20


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point, looking up each distinct value once."""
    lookup = np.zeros(code_points.max() + 1, np.uint8)
    lookup[code_points] = 1
    lookup[TEXT_END] = 0
    distinct_points = np.flatnonzero(lookup)
    characters = pa.array(map(chr, distinct_points.tolist()), pa.string())
    is_space = pc.match_substring_regex(characters, r"[\t-\r\x85\pZ]")
    class_masks = [
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        is_space,
    ]
    lookup[distinct_points] = np.select(
        list(map(np.asarray, class_masks)), [LETTER, NUMBER, SPACE], SIGN
    )
    lookup[TEXT_END] = END
    return lookup[code_points]


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    r"""Split texts into words, returning the words as bytes and their per-text offsets.

    Words are the matches of this pattern::

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """
    data, text_offsets = ragged.to_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)
    code_points = np.insert(
        code_points,
        ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
        TEXT_END,
    )
    char_classes = _classify_code_points(code_points)
    is_non_space = (char_classes != SPACE) & (char_classes != END)
    is_word_start = char_classes != np.roll(char_classes, 1)
    # Split before the last whitespace character preceding a word; a plain space joins that word.
    is_word_start[:-1] |= (char_classes[:-1] == SPACE) & is_non_space[1:]
    is_word_start[1:] &= ~((code_points[:-1] == ord(" ")) & is_non_space[1:])
    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in ENDINGS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(char)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    word_starts = np.flatnonzero(data & 0xC0 != 0x80)[
        is_word_start[char_classes != END]
    ]
    return ragged.to_binaries(data, np.append(word_starts, len(data))), np.searchsorted(
        word_starts, text_offsets
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, offsets = pretokenize(texts)
    return words.dictionary_encode(), offsets


def _encode_batches(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )
    for chunks in group_batches_by_size(slices, REPLAY_BYTES):
        words, offsets = zip(
            *(_dictionary_encode_words(chunk["text"]) for chunk in chunks)
        )
        words = pa.chunked_array(words).unify_dictionaries().chunks
        ids_by_word = encode_words(words[0].dictionary, ranks.value)
        for chunk, chunk_words, text_offsets in zip(chunks, words, offsets):
            encoded_words = ids_by_word.take(chunk_words.indices)
            ids = ragged.to_lists(
                encoded_words.values, encoded_words.offsets.to_numpy()[text_offsets]
            )
            yield pa.record_batch([chunk["doc_id"], ids], ["doc_id", "ids"])


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode each row's full ``text``, returning ``doc_id`` and the token ``ids``.

    Each word from ``pretokenize`` is encoded independently. The lowest-ranked merge is applied
    first, with ties going to the leftmost. Special token strings are treated as ordinary text.

    Null or empty text produces no ids, and invalid UTF-8 bytes are replaced with U+FFFD. Rows with
    a null or duplicate id are encoded normally. Other columns are ignored, and empty input returns
    no rows.
    """
    texts = docs.select("doc_id", clean_text().alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("ids", ArrayType(IntegerType()))
    return texts.mapInArrow(
        partial(_encode_batches, broadcast_model(docs.sparkSession, ranks)), schema
    )


def _decode_id_lists(ranks: Broadcast, lists: pa.ListArray) -> list[pa.Array]:
    vocab = ranks.value.tokens
    ids = lists.flatten().fill_null(-1).to_numpy()
    offsets = ragged.lengths_to_offsets(lists.value_lengths().to_numpy())
    tokens = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    has_unknown_id = (
        ragged.segment_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets)
        > 0
    )
    data, byte_offsets = ragged.to_bytes(tokens.fill_null(b""))
    row_indices = pa.array(np.arange(len(lists)), mask=has_unknown_id)
    return [ragged.to_binaries(data, byte_offsets[offsets]).take(row_indices)]


def _ids_or_empty() -> Column:
    return coalesce("ids", array())


def decode_ids(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing it if it already exists.

    A null or empty list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    decode = partial(_decode_id_lists, broadcast_model(encoded.sparkSession, ranks))
    return encoded.withColumn(
        "decoded", apply_column_kernel(decode, "bytes binary", _ids_or_empty())["bytes"]
    )


def packed_ids() -> Column:
    """Serialize the ``ids`` column as little-endian unsigned 32-bit integers."""

    def pack(lists: pa.ListArray) -> list[pa.Array]:
        ids, offsets = ragged.from_lists(lists)
        return [ragged.to_binaries(ids.astype("<u4"), offsets)]

    return apply_column_kernel(pack, "bytes binary", _ids_or_empty())["bytes"]
