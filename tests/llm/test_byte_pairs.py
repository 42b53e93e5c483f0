"""Test byte-pair encoding against tiktoken and check that token ids decode to the original text."""

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sluicebox.llm import byte_pairs
from sluicebox.llm.byte_pairs import decode_ids, encode_texts, pretokenize
from sluicebox.llm.merge_replay import Ranks, encode_words
from sluicebox.llm.queries import RANKS_FILENAME, byte_pair_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [*"'''   stmdS\n\t\x1c\x85\xa0 é1²Ⅷ東.😀́\0", "re", "ve", "ll", "l"]


def make_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = PRETOKENIZE_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def vocabulary(filename: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_pretokenize_matches_reference_regex(texts):
    words, offsets = pretokenize(pa.array(texts))
    actual = pa.ListArray.from_arrays(
        offsets, words.cast(pa.large_string())
    ).to_pylist()
    assert actual == [regex.findall(PRETOKENIZE_PATTERN, text) for text in texts]


def test_encode_words_matches_tiktoken_for_random_merge_ranks():
    for rng in map(random.Random, range(150)):
        alphabet = "abc"[: rng.randint(1, 3)]
        tokens = [
            "".join(rng.choices(alphabet, k=rng.randint(2, 5))).encode()
            for _ in range(30)
        ]
        ranks = BYTE_RANKS | {
            token: 256 + i for i, token in enumerate(dict.fromkeys(tokens))
        }
        words = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(40)
        ]
        expected = list(map(make_tiktoken_encoding(ranks, ".+").encode_ordinary, words))
        assert encode_words(pa.array(words), Ranks(ranks)).to_pylist() == expected


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError):
        Ranks({b"a": 0})


@pytest.mark.parametrize("name", [RANKS_FILENAME, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, monkeypatch, name):
    monkeypatch.setattr(byte_pairs, "REPLAY_BYTES", 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's",
        make_random_text(3_000, seed=1).replace(" ", ""),
    ]
    docs = [(None, "twice"), (None, "twice"), *enumerate(texts)]
    ranks = Ranks(vocabulary(name))
    reference = make_tiktoken_encoding(vocabulary(name))
    actual = collect_sorted(
        decode_ids(encode_texts(make_corpus(spark, docs), ranks), ranks)
    )
    texts = [(doc_id, text or "") for doc_id, text in docs]
    assert actual == [
        (doc_id, reference.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]


def test_handles_invalid_utf8_empty_input_and_unknown_ids(spark):
    ranks = Ranks(BYTE_RANKS | {b"ab": 300})
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'6162FF') AS text")
    assert collect_sorted(encode_texts(invalid_utf8_df, ranks)) == [
        (1, [300, *"�".encode()])
    ]
    assert (
        collect_sorted(decode_ids(encode_texts(make_corpus(spark, []), ranks), ranks))
        == []
    )
    id_lists = [None, [], [300, 255], [97, None], [299], [301], [-1]]
    rows = [(*row, 0) for row in enumerate(id_lists)]
    decoded_df = decode_ids(
        make_corpus(spark, rows, "n int, ids array<int>, decoded int"), ranks
    )
    actual = [
        decoded for _, decoded in collect_sorted(decoded_df.select("n", "decoded"))
    ]
    assert actual == [b"", b"", b"ab\xff", None, None, None, None]


def test_query_digests_match_tiktoken_ids_and_original_text(spark, medium_dir):
    reference = make_tiktoken_encoding(vocabulary(RANKS_FILENAME))
    expected = []
    for doc_id, text in read_parquet_rows(medium_dir, "documents", "doc_id", "text"):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        digests = (sha256(data).hexdigest() for data in (ids.tobytes(), text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(byte_pair_digests(spark, medium_dir)) == sorted(expected)
