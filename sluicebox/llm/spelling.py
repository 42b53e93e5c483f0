"""Group the spelling variants in a corpus by canonical form.

Two words at edit distance 1 match everywhere except at the edit. The vocabulary is therefore
blocked into candidate lists, keyed by the length of the longer word, the *gap* (the span that may
contain the edit), and the text around that gap. The initial gaps are the two halves of a word, and
an oversized list's gap is halved again, which bounds list size for any vocabulary without missing
a pair. Spark sorts the lists, and tasks scan them as described in ``edit_scan``. Tasks return a
neighbour count and a best neighbour per word, never the pairs themselves.
"""

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from sluicebox.llm.edit_scan import SortedStringList
from sluicebox.operators.skew import fan_out_partition_count, lookup_join
from sluicebox.sources.scratch import materialize, materialize_with_cleanup, release

LATIN_LETTER = "[A-Za-zÀ-ÿ]"
# Split a list whose words total more code points than this, unless its gap is a single position.
LIST_LETTERS = 1 << 20

NEIGHBOURS = "word string, n_near bigint, best string, best_n bigint"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` per maximal run of at least ``min_length`` letters in ``text``.

    Only A-Z are lowercased. Texts are never truncated, null or empty texts yield no words, and
    duplicate rows are counted separately.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    word = col("word")
    lowercased = when(
        word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase)
    )
    occurrences = docs.select("doc_id", explode(matches).alias("word"))
    return occurrences.withColumn("word", lowercased.otherwise(word))


def _split_entries(entries: DataFrame) -> DataFrame:
    """Halve each entry's gap into two lists. ``before``/``after`` are the prefix/suffix lengths."""
    half_width = "int((size - before - after) / 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, before, size - before - {half_width}, before + {half_width}, after) AS (before, after)",
    )
    blocking_key = (
        "xxhash64(size, before, after, left(word, before), right(word, after))"
    )
    return halves.filter("before + after < size").withColumn("list", expr(blocking_key))


def _build_candidate_lists(vocabulary: DataFrame) -> DataFrame:
    """Assign each word to candidate lists, as both the longer and the shorter word of a pair."""
    size_expr = "explode(array(length(word), length(word) + 1)) AS size"
    entries = vocabulary.selectExpr("word", "n", size_expr, "0 AS before", "0 AS after")
    finalized = []
    while True:
        entries = _split_entries(entries)
        aggregates = [count("*").alias("rows"), F.sum("size").alias("letters")]
        list_sizes = (
            entries.filter("before + after + 1 < size").groupBy("list").agg(*aggregates)
        )
        oversized = materialize(
            list_sizes.filter(col("letters") > LIST_LETTERS).drop("letters")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        flagged = materialize(
            lookup_join(entries, oversized, ["list"], "left", sizes=oversized)
        )
        finalized.append(flagged.filter("rows IS NULL").drop("rows"))
        entries = flagged.filter("rows > 1")


def _assign_list_ids(entries: pa.RecordBatch) -> np.ndarray:
    """Assign list ids from the text around the gap, so hash collisions cannot merge lists."""
    return entries["around"].dictionary_encode().indices.to_numpy()


def _align_batches_to_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no candidate list spans multiple batches."""
    buffer = []
    for batch in batches:
        list_keys = batch["list"].to_numpy()
        if last_list_start := np.searchsorted(list_keys, list_keys[-1]):
            yield pa.concat_batches([*buffer, batch[:last_list_start]])
            buffer = []
        buffer.append(batch[last_list_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in _align_batches_to_lists(batches):
        sorted_gaps = SortedStringList(_assign_list_ids(entries), entries["gap"])
        is_longer = sorted_gaps.lengths == entries["width"].to_numpy()
        by_frequency = pc.sort_indices(
            entries, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        rank = np.argsort(by_frequency)
        run_continues = entries["run_goes_on"].to_numpy(zero_copy_only=False)
        counts = np.zeros(len(entries), np.int64)
        best_rank = np.full(len(entries), len(entries))
        for query, matches in sorted_gaps.one_edit_from(np.flatnonzero(is_longer)):
            # Deleting any letter in a run of repeated letters gives the same word, so count the
            # pair only in the gap that contains the run's last letter.
            is_duplicate = run_continues[query] & ~is_longer[matches]
            prefix_lengths = sorted_gaps.common_prefixes(
                query[is_duplicate], matches[is_duplicate]
            )
            is_duplicate[is_duplicate] = (
                prefix_lengths == sorted_gaps.lengths[matches[is_duplicate]]
            )
            query = query[~is_duplicate]
            matches = matches[~is_duplicate]
            is_shorter = ~is_longer[matches]
            src = np.append(query, matches[is_shorter])
            dst = np.append(matches, query[is_shorter])
            np.add.at(counts, src, 1)
            np.minimum.at(best_rank, src, rank[dst])
        matched_idx = np.flatnonzero(counts)
        best = entries.take(by_frequency[best_rank[matched_idx]])
        columns = [
            entries["word"].take(matched_idx),
            counts[matched_idx],
            best["word"],
            best["n"],
        ]
        yield pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def find_edit_neighbours(vocabulary: DataFrame) -> DataFrame:
    """Find neighbours at edit distance 1 among distinct ``word`` rows with counts ``n``.

    For each word that has neighbours, returns their number ``n_near``, the most frequent neighbour
    ``best`` and its count ``best_n``. Ties go to the first word in code-point order.
    """
    entries = _build_candidate_lists(vocabulary).repartition(
        fan_out_partition_count(vocabulary), "list"
    )
    scan_input = entries.selectExpr(
        "list",
        "concat(size, ' ', before, ' ', left(word, before), right(word, after)) AS around",
        "substr(word, before + 1, length(word) - before - after) AS gap",
        "size - before - after AS width",
        "substr(word, size - after, 1) = substr(word, size - after + 1, 1) AS run_goes_on",
        "word",
        "bigint(n) AS n",
    )
    neighbours = scan_input.sortWithinPartitions("list", "around", "gap").mapInArrow(
        _scan, NEIGHBOURS
    )
    top = F.min(struct((-col("best_n")).alias("fewer"), "best")).alias("top")
    aggregated = neighbours.groupBy("word").agg(F.sum("n_near").alias("n_near"), top)
    return aggregated.selectExpr("word", "n_near", "top.best", "-top.fewer AS best_n")


def _resolve_canonical_forms(forms: DataFrame) -> DataFrame:
    """Resolve each ``word`` to the root of its ``form`` chain by pointer jumping."""
    roots = materialize(forms.selectExpr("word", "form AS root"))
    while True:
        next_hops = roots.selectExpr("word AS root", "root AS further")
        joined = lookup_join(roots.select("word", "root"), next_hops, ["root"], "left")
        updated_roots = materialize(
            joined.withColumn("root", coalesce("further", "root"))
        )
        release(roots)
        if (roots := updated_roots).filter("further IS NOT NULL").isEmpty():
            return roots.select("word", "root")


def spelling_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
) -> DataFrame:
    """Group spelling variants in ``occurrences``, which has one row per occurrence of a ``word``.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    Two words are neighbours if they differ by one inserted, deleted or substituted code point.
    Returns per ``word``:

    - ``form`` and ``form_n``: its most frequent neighbour (ties go to the first in code-point order)
      and that neighbour's count, or null unless it is at least ``dominance`` times as frequent;
    - ``root``: the end of its ``form`` chain, or the word itself if it has no form;
    - ``n`` and ``n_near``: its occurrence count and neighbour count.

    Words are compared without truncation or normalization. Null words are ignored, other columns
    are not read, and empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could run in circles")
    word_counts = (
        occurrences.filter(length("word") >= min_length).groupBy("word").count()
    )
    vocabulary = materialize(
        word_counts.toDF("word", "n").filter(col("n") >= min_count)
    )
    is_dominant = col("best_n") >= dominance * col("n")
    words = materialize_with_cleanup(
        lambda: vocabulary.join(
            find_edit_neighbours(vocabulary), "word", "left"
        ).select(
            "word",
            when(is_dominant, col("best")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_dominant, col("best_n")).alias("form_n"),
        )
    )
    release(vocabulary)
    with_roots = words.join(
        _resolve_canonical_forms(words.filter("form IS NOT NULL")), "word", "left"
    )
    root = coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")
