"""Tests for token files, using the tokenizer's whole-text encoding as the reference."""

import os
from itertools import accumulate, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluicebox.llm import encoder as encoder_module
from sluicebox.llm import token_files
from sluicebox.llm.encoder import TokenEncoder
from sluicebox.llm.queries import TOKENIZER_FILENAME, token_digests
from sluicebox.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted

FRAGMENTS = [
    *"  \n\t\r\x1c\x7f.,'!1aZé東😀\u00a0\u0085\u1680\u2003—\u3000",
    "'ll",
    "'s",
    "the",
]


def tokenizer_file(name: str = TOKENIZER_FILENAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_whole_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder(tokenizer) -> TokenEncoder:
    return TokenEncoder(tokenizer.to_str())


@settings(deadline=None, max_examples=1000)
@example(texts=["ends in blanks\n\n", "next", "\n"])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_chunked_encoding_matches_whole_text_encoding(tokenizer, encoder, texts):
    texts = [*texts, f"{texts[0]}<|endoftext|>{texts[-1]}"]
    assert encode_in_chunks(encoder, texts) == [
        encode_whole_text(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_cache_eviction_preserves_ids_for_each_tokenizer(monkeypatch, name):
    monkeypatch.setattr(encoder_module, "MEMORY_BYTES", 2000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TokenEncoder(tokenizer.to_str())
    for text in (make_random_text(300, seed) for seed in range(4)):
        assert encode_in_chunks(encoder, [text]) == [encode_whole_text(tokenizer, text)]


@pytest.mark.parametrize(("end_id", "kind"), [(0, "<u2"), (70_000, "<u4")])
def test_files_contain_all_token_ids_in_order(
    spark, as_if_large, tokenizer, tmp_path, end_id, kind
):
    texts = [*EDGE_CASE_TEXTS, *(make_random_text(50, seed) for seed in range(20))]
    docs = [
        (None, "no id"),
        (-(2**63), "twice"),
        (-(2**63), "twice"),
        *enumerate(texts),
    ]
    path = tmp_path / "token files"
    write_token_files(
        make_corpus(spark, docs[::-1]), str(path), tokenizer_file(), end_id
    )
    expected = [[*encode_whole_text(tokenizer, text), end_id] for _, text in docs]
    starts = list(accumulate(map(len, expected), initial=0))

    parts = pq.read_table(path / "manifest").sort_by("part").to_pylist()
    ids = [np.memmap(path / f"{part['name']}.tokens", kind, "r") for part in parts]
    offsets = [
        p["base"] + np.memmap(path / f"{p['name']}.offsets", "<u8", "r")[1:]
        for p in parts
    ]
    assert len(parts) > 1
    assert np.concatenate(ids).tolist() == [
        token for doc_tokens in expected for token in doc_tokens
    ]
    assert np.concatenate(offsets).tolist() == starts[1:]

    rows = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [(row.doc_id, row.start) for row in rows] == [
        (doc[0], start) for doc, start in zip(docs, starts)
    ]


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(make_corpus(spark, [(1, "a")]), path, tokenizer_file())
    Path(path, "part-000000-lost.tokens").write_bytes(b"half written")
    assert collect_sorted(read_token_files(spark, path).drop("ids")) == [(1, 0, 2)]
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus(spark, []), path, tokenizer_file())


def test_empty_corpus_round_trips(spark, tmp_path):
    write_token_files(
        make_corpus(spark, []), str(tmp_path / "tokens"), tokenizer_file()
    )
    assert collect_sorted(read_token_files(spark, str(tmp_path / "tokens"))) == []


def test_token_digests_match_reference_for_every_document(
    spark, medium_dir, tokenizer, monkeypatch
):
    monkeypatch.setattr(token_files, "ENCODED_BYTES", 100_000)
    monkeypatch.setattr(token_files, "READ_TOKENS", 5_000)
    expected, start = [], 0
    for doc_id, text in sorted(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*encode_whole_text(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert collect_sorted(token_digests(spark, medium_dir)) == expected
