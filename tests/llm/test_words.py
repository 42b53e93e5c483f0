"""Tests for byte-level word splitting, batch slicing and connected components."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf

from sluicebox.llm import components, kernels, ragged
from sluicebox.llm.kernels import apply_text_kernel, text_slices
from sluicebox.llm.words import count_words, shingles, split_stems, split_words
from tests.llm import brute_force
from tests.support import collect_sorted

TEXTS_STRATEGY = st.lists(
    st.text("aaaAbé É\t\n\0\u00a0", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashes_map_one_to_one_to_ngrams(texts, width):
    column = pa.array(["skipped", *texts])[1:]
    expected = [
        brute_force.make_ngrams(brute_force.tokenize(text), width) for text in texts
    ]
    hashes, offsets = shingles(split_words(column), width)
    ngrams = [ngram for doc_ngrams in expected for ngram in doc_ngrams]
    assert [end - start for start, end in pairwise(offsets)] == list(map(len, expected))
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))
    distinct_counts = [
        end - start for start, end in pairwise(ragged.distinct(hashes, offsets)[1])
    ]
    assert distinct_counts == [len(set(doc_ngrams)) for doc_ngrams in expected]


@given(
    st.lists(st.text("aAé€𝔞 \n", max_size=30), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_stems_are_leading_code_points_of_each_word(texts, stem_length):
    truncated = [
        " ".join(word[:stem_length] for word in text.split()) for text in texts
    ]
    actual = split_stems(pa.array(texts), stem_length)
    expected = split_words(pa.array(truncated))
    assert [array.tolist() for array in actual] == [
        array.tolist() for array in expected
    ]


@given(TEXTS_STRATEGY, st.integers(1, 500))
def test_slices_cover_every_text_once(texts, size):
    assert [
        text
        for text_slice in text_slices(pa.array(texts), size)
        for text in texts[text_slice]
    ] == texts


def test_kernels_receive_valid_utf8(spark):
    # The bytes are deliberately not UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF2062' AS string) AS text")
    kernel = apply_text_kernel(
        lambda texts: [texts.to_pylist(), count_words(texts)], "t string, n bigint"
    )
    assert tuple(invalid_df.select(kernel).first()[0]) == ("a\ufffd b", 2)


def test_python_workers_receive_bounded_text_batches(spark):
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts))

    kernels.with_small_batches(lambda session: None)(spark)
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    max_batch_rows = max(
        collect_sorted(texts_df.select(arrow_udf(count_batch_rows, "bigint")("text")))
    )[0]
    assert (max_batch_rows - 1) * 100_000 <= kernels.BATCH_BYTES


@pytest.mark.parametrize("links_per_task", [60, 1_000_000])
def test_connected_components_of_path_star_and_random_graphs(
    table, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    edges = [
        *pairwise(range(-50, 250)),
        *((999, n) for n in range(300, 500)),
        (2**62, 2**62),
    ]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(150)]
    nodes = {node for edge in edges for node in edge} | {5000}
    roots = components.connected_components(
        table(edges, components.LINKS).repartition(5)
    )
    nodes_df = table([(node, node) for node in nodes], "node bigint, id bigint")
    components_df = components.with_component_ids(nodes_df, roots, "id").select(
        "id", "component_id"
    )
    assert dict(collect_sorted(components_df)) == brute_force.components(nodes, edges)
