"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word.

The library is imported lazily, so that the other operators work without it.
"""

import json
import os
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluicebox.llm import ragged
from sluicebox.llm.kernels import text_slices

# Size limit of the segment cache. When it is exceeded, the newer half of the entries is evicted.
MEMORY_BYTES = 48 << 20
# The library is fastest on short texts of about this many words.
PIECES_PER_REQUEST = 50
# UTF-8 lead bytes of the non-ASCII characters that can be whitespace.
WIDE_SPACE_STARTS = b"\xc2\xe1\xe2\xe3"

BLANK, LETTER, PUNCTUATION, UNSURE, OTHER = range(5)


def _classify_byte(byte: int) -> int:
    if byte in b" \n":
        return BLANK
    if byte < 0x20 or byte in WIDE_SPACE_STARTS:
        return UNSURE
    if chr(byte) in string.ascii_letters:
        return LETTER
    return PUNCTUATION if chr(byte) in string.punctuation else OTHER


BYTE_KINDS = bytes(map(_classify_byte, range(256)))


def _is_byte_level_bpe(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE that encodes losslessly, word by word."""
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in config["added_tokens"]
        )
    )


def _token_start_masks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for whitespace before a visible character and for punctuation after a letter."""
    kinds = np.pad(
        np.frombuffer(data.tobytes().translate(BYTE_KINDS), np.uint8), (1, 2)
    )
    previous = kinds[:-2]
    current = kinds[1:-1]
    following = kinds[2:]
    word_starts = (current == BLANK) & (following != BLANK) & (following != UNSURE)
    word_starts[offsets - 1] = False
    return word_starts, (previous == LETTER) & (current == PUNCTUATION)


class TokenEncoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    Byte-level BPE always starts a token at the last space or newline before a visible character,
    and between an ASCII letter and ASCII punctuation. Texts are split at these boundaries, and the
    token ids of each segment are cached. Texts are not split for other tokenizers, or if they
    contain a special token.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        self.cuts = _is_byte_level_bpe(config)
        self.special = [token["content"] for token in config["added_tokens"]]
        self._known = (
            pa.array([], pa.large_binary()),
            np.empty(0, np.uint32),
            np.zeros(1, np.int64),
        )

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def largest_id(self) -> int:
        """Return the highest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            lengths[token_id] = len(token.encode() if token in self.special else token)
        return lengths

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, np.uint32)], []
        for rows in text_slices(texts):
            batch = texts[rows].cast(pa.large_string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), np.uint32
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), ragged.lengths_to_offsets(lengths)

    def _with_special(self, texts: pa.Array) -> list[int]:
        masks = (pc.match_substring(texts, token) for token in self.special)
        return [row for mask in masks for row in np.flatnonzero(mask)]

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = ragged.to_bytes(texts)
        is_start = np.logical_or(*_token_start_masks(data, offsets))
        for row in self._with_special(texts):
            is_start[offsets[row] : offsets[row + 1]] = False
        is_start[offsets] = True
        split_points = np.flatnonzero(is_start)
        return ragged.to_binaries(data, split_points), np.searchsorted(
            split_points, offsets
        )

    def _learn(self, new_segments: pa.Array) -> None:
        """Encode segments in concatenated runs, split the ids by token length and cache them."""
        cached, ids, offsets = self._known
        data, bounds = ragged.to_bytes(new_segments)
        joins_previous = _token_start_masks(data, bounds)[0][bounds]
        joins_previous[::PIECES_PER_REQUEST] = joins_previous[
            self._with_special(new_segments)
        ] = False
        new_ids, _ = self._ask(ragged.to_binaries(data, bounds[~joins_previous]))
        ends = np.searchsorted(
            ragged.lengths_to_offsets(self._token_bytes[new_ids]), bounds[1:]
        )
        segments = pa.concat_arrays([cached, new_segments])
        self._known = (
            segments,
            np.append(ids, new_ids),
            np.append(offsets, offsets[-1] + ends),
        )

    def _places(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``segments``, adding any cache misses."""
        cached = self._known[0]
        cache_indices = np.full(len(segments), -1)
        # Build the hash table on the few input segments, not the large cache, to keep it small.
        matches = pc.index_in(cached, segments)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached) + np.arange(len(misses))
        self._learn(segments.take(misses))
        return cache_indices

    def _forget_rare(self) -> None:
        segments, ids, offsets = self._known
        while (
            len(segments)
            and segments.nbytes + ids.nbytes + offsets.nbytes > MEMORY_BYTES
        ):
            half = len(segments) // 2
            segments = segments[:half]
            ids = ids[: offsets[half]]
            offsets = offsets[: half + 1]
        self._known = segments, ids, offsets

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if not self.cuts:
            return self._ask(texts)
        self._forget_rare()
        segments, text_offsets = self._pieces(texts)
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        _, ids, offsets = self._known
        id_lists = (
            ragged.to_lists(ids, offsets).take(cache_indices).take(dict_encoded.indices)
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)
