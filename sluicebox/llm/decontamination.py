"""Detect benchmark contamination in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash in each window of words,
so texts that share a window also share a fingerprint. A bounded-size Bloom filter removes nearly all
corpus fingerprints before the join with the benchmark. Each fingerprint stores its *contexts*, the
hashes of the few windows that selected it. A fingerprint match can therefore be expanded to matching
windows, and then to whole spans, without rereading the text.

Items that share a context form a class, and documents are joined to classes rather than individual
items. Item ids are resolved last, once per distinct combination of classes. The cost of a passage
shared by many documents and many items thus grows with the sum of their counts, not the product.
"""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from sluicebox.llm import ragged
from sluicebox.llm.kernels import apply_text_kernel
from sluicebox.llm.key_filter import KeyFilter, probe_filter
from sluicebox.llm.verdicts import row_key, drop_rows_by_key
from sluicebox.llm.words import NOT_ALPHANUMERIC, Words, hash_ngrams, split_words
from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import broadcast, materialize, release

FINGERPRINTS = """n_words bigint,
    marks array<struct<fingerprint bigint, window int, start int, contexts array<bigint>>>"""

# Maps a sorted array of item ids to named summary columns.
ItemSummarizer = Callable[[Column], Mapping[str, Column]]


def winnow(words: Words, texts: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Select the minimum-hash k-gram in each window of ``texts``, taking the rightmost on ties.

    Returns one matrix column per fingerprint, holding its hash, the window length, the start of
    the first window that selected it, and the number of windows that selected it.
    """
    gram = min(gram, window)
    hashes = hash_ngrams(words.hashes, gram)
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int32)
    for offset in range(1, window - gram + 1):
        np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
        np.putmask(
            min_offsets[:-offset], min_hashes[:-offset] == hashes[offset:], offset
        )
    window_counts = np.maximum(np.diff(words.offsets)[texts] - window + 1, 0)
    starts = ragged.expand_ranges(words.offsets[texts], window_counts)
    run_starts = np.flatnonzero(np.diff(starts + min_offsets[starts], prepend=-1))
    first_starts = starts[run_starts]
    counts = np.diff(run_starts, append=len(starts))
    return np.stack(
        [
            min_hashes[first_starts].view(np.int64),
            np.full_like(run_starts, window),
            first_starts,
            counts,
        ]
    )


def _build_fingerprint_columns(words: Words, found: list[np.ndarray]) -> list:
    """Convert ``winnow`` results to columns matching the ``FINGERPRINTS`` schema."""
    fingerprints = np.hstack([np.empty((4, 0), np.int64), *found])
    hashes, windows, first_starts, counts = fingerprints[:, np.argsort(fingerprints[2])]
    starts = ragged.expand_ranges(first_starts, counts)
    lengths = windows.repeat(counts)
    contexts = np.zeros(len(starts), np.uint64)
    for length in np.unique(windows).tolist():
        word_hashes = words.hashes[starts[lengths == length, None] + np.arange(length)]
        contexts[lengths == length] = hash_ngrams(word_hashes.ravel(), length)[::length]
    offsets = np.searchsorted(first_starts, words.offsets)
    fields = {
        "fingerprint": hashes,
        "window": windows.astype(np.int32),
        "start": (first_starts - words.offsets[ragged.owners(offsets)]).astype(
            np.int32
        ),
        "contexts": ragged.to_lists(
            contexts.view(np.int64), ragged.lengths_to_offsets(counts)
        ),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [np.diff(words.offsets), ragged.to_lists(structs, offsets)]


def _fingerprint_items(window: int, gram: int, texts: pa.Array) -> list:
    words = split_words(texts, NOT_ALPHANUMERIC)
    windows = np.minimum(np.diff(words.offsets), window)
    lengths = set(windows.tolist()) - {0}
    winnowed = [
        winnow(words, np.flatnonzero(windows == length), length, gram)
        for length in lengths
    ]
    return _build_fingerprint_columns(words, winnowed)


def _fingerprint_documents(
    bloom: Broadcast, windows: list[int], gram: int, texts: pa.Array
) -> list:
    words = split_words(texts, NOT_ALPHANUMERIC)
    winnowed = (
        winnow(words, np.arange(len(texts)), length, gram) for length in windows
    )
    candidates = [
        matrix[:, probe_filter(bloom.value, matrix[0].view(np.uint64))]
        for matrix in winnowed
    ]
    return _build_fingerprint_columns(words, candidates)


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, gram: int, *columns: str
) -> DataFrame:
    """Return the ``fingerprint``, ``window`` length and ``context`` of each benchmark window."""
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be positive")
    fingerprints_col = apply_text_kernel(
        partial(_fingerprint_items, window, gram), FINGERPRINTS
    )["marks"]
    fingerprints = benchmark.select(*columns, inline(fingerprints_col))
    return fingerprints.select(
        *columns, "fingerprint", "window", explode("contexts").alias("context")
    )


def _scan_documents(docs: DataFrame, passages: DataFrame, gram: int) -> DataFrame:
    """Give each document a ``row`` id and the ``marks`` that may match the materialized ``passages``."""
    (windows,) = passages.agg(collect_set("window")).first()
    bloom = broadcast(
        docs.sparkSession, KeyFilter(passages, col("fingerprint")).to_numpy()
    )
    fingerprints_col = apply_text_kernel(
        partial(_fingerprint_documents, bloom, windows, gram), FINGERPRINTS
    )
    scanned = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), fingerprints_col.alias("found")
    )
    row_id = monotonically_increasing_id().alias("row")
    return materialize(scanned.select(row_id, "doc_id", "text_hash", "found.*"))


def _find_matching_windows(scanned: DataFrame, passages: DataFrame) -> DataFrame:
    """Return one row, with ``start`` and ``end``, per document window found in the benchmark."""
    fingerprints = scanned.select(*scanned.drop("marks").columns, inline("marks"))
    hits = lookup_join(
        fingerprints, passages.select("fingerprint"), ["fingerprint"], "left_semi"
    )
    candidates = hits.selectExpr("*", "posexplode(contexts) AS (shift, context)").drop(
        "contexts"
    )
    matches = lookup_join(candidates, passages, ["fingerprint", "window", "context"])
    start = col("start") + col("shift")
    return matches.withColumns({"start": start, "end": start + col("window")})


def _collect_sorted_union(array_col: str) -> Column:
    return array_sort(array_distinct(flatten(collect_list(array_col)))).alias(array_col)


def _merged_hits(hits: DataFrame) -> DataFrame:
    """Merge the hits of each ``row`` into disjoint ``spans`` and collect the matched ``classes``."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = hits.withColumn("opens", col("start") > coalesce(prev_max_end, lit(-1)))
    with_span_ids = flagged.withColumn("span", count_if("opens").over(window_spec))
    extent = struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "extent"
    )
    spans = with_span_ids.groupBy("row", "span").agg(
        extent, collect_set("class").alias("classes")
    )
    sorted_spans = array_sort(collect_list("extent")).alias("spans")
    return spans.groupBy("row").agg(sorted_spans, _collect_sorted_union("classes"))


def _resolve_item_lists(merged: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the sorted ``items`` for each distinct ``combination`` of classes."""
    classes = passages.select("class", "items").dropDuplicates(["class"])
    combinations = merged.select(
        "combination", explode("classes").alias("class")
    ).distinct()
    joined = lookup_join(combinations, classes, ["class"])
    return joined.groupBy("combination").agg(_collect_sorted_union("items"))


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    describe: ItemSummarizer = lambda items: {"items": items},
) -> DataFrame:
    """Compute each document's overlap with a benchmark.

    ``docs`` needs ``doc_id`` and ``text``; ``benchmark`` needs ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item's
    windows are its sequences of ``window`` consecutive words, or the whole item if it is shorter.
    Every occurrence of a window is found. ``gram`` affects performance but not the result.

    Returns ``doc_id``, ``n_words``, the matched ``spans`` (zero-based word positions, end exclusive),
    ``n_hit`` (the number of words in those spans) and ``items`` (the sorted ids of matched items).
    For long item lists, pass ``describe`` to reduce each distinct list to a few summary columns,
    which replace ``items``.

    Texts are never truncated, and null or empty texts in either input have no words. An item with a
    null id still matches but is not listed, and duplicate items are listed once. Each document row
    is evaluated on its own text, even if its id is duplicated or null. Other columns are ignored.
    An empty benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    windows = _build_benchmark_windows(benchmark, window, gram, "item_id")
    items = array_sort(collect_set("item_id")).alias("items")
    items_by_window = windows.groupBy("fingerprint", "window", "context").agg(items)
    passages = materialize(items_by_window.withColumn("class", xxhash64("items")))
    scanned = _scan_documents(docs, passages, gram)
    hits = _find_matching_windows(
        scanned.select("row", "marks"), passages.drop("items")
    )
    merged = materialize(
        _merged_hits(hits).withColumn("combination", xxhash64("classes"))
    )
    summary_cols = [
        column.alias(name) for name, column in describe(col("items")).items()
    ]
    summaries = materialize(
        _resolve_item_lists(merged, passages).select("combination", *summary_cols)
    )
    release(passages)

    empty_summary = describe(array().cast(passages.schema["items"].dataType))
    filled_cols = {
        name: coalesce(name, default)
        for name, default in {"spans": array(), **empty_summary}.items()
    }
    joined = scanned.join(
        lookup_join(merged, summaries, ["combination"]), "row", "left"
    )
    n_hit = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit"
    )
    return joined.withColumns(filled_cols).select(
        "doc_id", "n_words", "spans", n_hit, *empty_summary
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop rows in which ``benchmark_overlap`` would find a match, preserving all columns."""
    passages = materialize(_build_benchmark_windows(benchmark, window, gram).distinct())
    scanned = _scan_documents(docs, passages, gram).select("row", row_key(), "marks")
    contaminated = (
        _find_matching_windows(scanned, passages)
        .groupBy("key")
        .agg(count_distinct("row").alias("rows"))
    )
    return drop_rows_by_key(docs, contaminated)
