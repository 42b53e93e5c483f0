"""Word log-odds with a Dirichlet prior (Monroe, Colaresi and Quinn, 2008), for any vocabulary size.

Individual inflected forms are rare, so each also counts towards its stem, a fixed-length prefix
(McNamee, Nicholas and Mayfield, 2009). A word is scored by its stem if that is more informative.
A *token* is a 64-bit hash of a word whose high bits are the hash of its stem.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    signum,
    sqrt,
    xxhash64,
)

from sluicebox.llm import ragged
from sluicebox.llm.kernels import (
    broadcast_model,
    apply_column_kernel,
    apply_text_kernel,
)
from sluicebox.llm.key_filter import KeyFilter
from sluicebox.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    mix_hash,
    split_stems,
    split_words,
)
from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import materialize, release

FOLDS = 4
STEM_LETTERS = 5
# The low bits of a token, which distinguish the forms of a stem and are 0 for the stem itself.
FORM_BITS = 24
STEM_MASK = -1 << FORM_BITS
# Prior pseudo-count per word, in documents, split between the two classes in proportion to size.
PRIOR_MASS = 4.0
# Log-odds are shrunk towards zero by this many standard errors.
CAUTION = 1.5
# Broadcast threshold in tokens (48 bytes each). Larger tables are joined to the texts instead.
MAX_BROADCAST_TOKENS = 500_000

# Maps the words of a batch of texts and their log-odds to one array per output field.
ScanKernel = Callable[[Words, np.ndarray], Sequence]


def tokenise(texts: pa.Array) -> Words:
    """Split texts into lower-cased alphanumeric words and hash each word to a token."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    )
    words = split_words(normalized, NOT_ALPHANUMERIC)
    stems = mix_hash(split_stems(normalized, STEM_LETTERS, NOT_ALPHANUMERIC).hashes)
    return words._replace(
        hashes=stems << FORM_BITS | words.hashes >> (64 - FORM_BITS) | 1
    )


def to_token_lists(words: Words) -> pa.ListArray:
    """Convert tokens to an Arrow list array that can be stored as a column."""
    return ragged.to_lists(words.hashes.view(np.int64), words.offsets)


def _from_token_lists(tokens: pa.ListArray) -> Words:
    hashes, offsets = ragged.from_lists(tokens)
    return Words(hashes.view(np.uint64), np.empty(0), offsets)


class _Lookup(NamedTuple):
    """In-memory log-odds lookup table, with a trailing row of zeros for unknown tokens."""

    tokens: pd.Index
    odds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, odds: pa.Array) -> "_Lookup":
        unique_tokens, first_indices = np.unique(tokens, return_index=True)
        odds_matrix = (
            pc.list_flatten(odds).to_numpy().reshape(-1, FOLDS + 1)[first_indices]
        )
        return cls(
            pd.Index(unique_tokens), np.vstack([odds_matrix, np.zeros(FOLDS + 1)])
        )

    def scan(
        self, kernel: ScanKernel, words: Words, folds: pa.Array | None = None
    ) -> Sequence:
        tokens = words.hashes.view(np.int64)
        column = FOLDS if folds is None else np.repeat(folds, np.diff(words.offsets))
        word_odds, stem_odds = (
            self.odds[self.tokens.get_indexer(ids), column]
            for ids in (tokens, tokens & STEM_MASK)
        )
        return kernel(
            words, np.where(np.abs(stem_odds) > np.abs(word_odds), stem_odds, word_odds)
        )


def _log_odds(marked: Column, other: Column, share: float) -> Column:
    """Return a token's shrunk log-odds from its label 1 (``marked``) and 0 (``other``) counts."""
    marked = marked + PRIOR_MASS * share
    other = other + PRIOR_MASS * (1 - share)
    odds = log(marked / share) - log(other / (1 - share))
    shrinkage = CAUTION * sqrt(1 / marked + 1 / other)
    return signum(odds) * greatest(F.abs(odds) - shrinkage, lit(0.0))


def _with_stems(words: DataFrame) -> DataFrame:
    return words.withColumn(
        "token", F.expr(f"explode(array(token, token & {STEM_MASK}L))")
    )


class WordOdds:
    """A materialized ``table`` of each informative ``token`` and its ``odds`` of label 1.

    ``odds`` is an array of log-odds: one out-of-fold estimate per fold, then one from all folds.
    """

    def __init__(self, table: DataFrame):
        self.table, self._shared = table, None
        if table.count() <= MAX_BROADCAST_TOKENS:
            self._shared = broadcast_model(
                table.sparkSession, _Lookup.of(*table.toArrow().columns)
            )

    @classmethod
    def fit(cls, examples: DataFrame) -> "WordOdds":
        """Fit log-odds by ``label`` from each example's distinct ``tokens`` and its ``weight``."""
        weight_exprs = {
            f"uses_{label}_{held_out}": f"IF(label = {label} AND fold != {held_out}, weight, 0)"
            for held_out in range(FOLDS + 1)
            for label in (1, 0)
        }
        exploded = examples.withColumn("token", explode(array_distinct("tokens")))
        by_class = exploded.groupBy("token", "label", "fold").agg(
            F.sum("weight").alias("weight")
        )
        totals = [
            F.expr(f"sum({expr}) AS {name}") for name, expr in weight_exprs.items()
        ]
        counts = materialize(_with_stems(by_class).groupBy("token").agg(*totals))
        stems = counts.where(f"token = token & {STEM_MASK}L")
        sizes = 1 + np.reshape(
            stems.groupBy().sum(*weight_exprs).fillna(0).first(), (-1, 2)
        )
        priors = (sizes[:, 0] / sizes.sum(axis=1)).tolist()
        columns = list(map(col, weight_exprs))
        odds = array(*map(_log_odds, columns[::2], columns[1::2], priors)).alias("odds")
        table = materialize(
            counts.select("token", odds).where("exists(odds, own -> own != 0)")
        )
        release(counts)
        return cls(table)

    def _joined(self, df: DataFrame) -> DataFrame:
        """Add ``known``, an array of the table entries that match each text's words and stems."""
        indexed = materialize(df.withColumn("row", monotonically_increasing_id()))
        tokens = _with_stems(
            indexed.selectExpr("row", "explode(array_distinct(tokens)) AS token")
        )
        candidates, _ = KeyFilter(self.table, xxhash64("token")).split(tokens)
        matched = lookup_join(candidates, self.table, ["token"])
        odds_by_row = matched.groupBy("row").agg(
            F.expr("collect_list((token, odds)) AS known")
        )
        enriched = indexed.join(odds_by_row, "row", "left").drop("row")
        return enriched.withColumn("known", coalesce("known", array()))

    def scan_tokens(self, df: DataFrame, kernel: ScanKernel, fields: str) -> DataFrame:
        """Add ``found`` by applying ``kernel`` to each row's ``tokens`` with out-of-fold odds."""
        broadcast = self._shared
        input_cols = ["tokens", "fold"]
        if not broadcast:
            df = self._joined(df)
            input_cols = [*input_cols, "known"]

        def scan(
            tokens: pa.Array, folds: pa.Array, known: pa.Array | None = None
        ) -> Sequence:
            lookup = (
                broadcast.value if broadcast else _Lookup.of(*known.flatten().flatten())
            )
            return lookup.scan(kernel, _from_token_lists(tokens), folds)

        return df.withColumn("found", apply_column_kernel(scan, fields, *input_cols))

    def scan_texts(self, df: DataFrame, kernel: ScanKernel, fields: str) -> DataFrame:
        """Add ``found`` by applying ``kernel`` to each row's ``text`` with odds from all folds."""
        if broadcast := self._shared:
            result = apply_text_kernel(
                lambda texts: broadcast.value.scan(kernel, tokenise(texts)), fields
            )
            return df.withColumn("found", result)
        token_struct = apply_text_kernel(
            lambda texts: [to_token_lists(tokenise(texts))], "tokens array<bigint>"
        )
        tokenised = df.withColumns(
            {"tokens": token_struct["tokens"], "fold": lit(FOLDS)}
        )
        return self.scan_tokens(tokenised.drop("text"), kernel, fields)
