"""Weighted mixing of corpus sources with exact word budgets.

Each source is repeated for as many full epochs as its budget allows. For the remainder, documents
are ordered by a seeded hash, and prefix sums of their sizes locate where the budget runs out. The
plan only needs that cutoff for each source, so the texts themselves are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sluicebox.operators.ordering import with_position, with_running_totals
from sluicebox.operators.skew import lookup_join
from sluicebox.sources.scratch import materialize

# Default weights, assigned to sources round-robin when no weights table is provided.
SOURCE_WEIGHTS = (5, 2, 1)
WORD_END_PATTERN = r"(?<=\S)(?=\s)"


def _source_join_key() -> Column:
    """Build a null-safe join key that treats null as a separate source."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("key")


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text").alias("draw")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    sources_df = docs.select("source").distinct()
    ranked_df = with_position(sources_df, [asc_nulls_last("source")], start=0)
    weights = array(*[lit(float(weight)) for weight in cycle])
    return ranked_df.select(
        "source", weights[(col("pos") % len(cycle)).cast("int")].alias("weight")
    )


def _allocate_word_budgets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate words by weight, redistributing any excess over a source's cap to the others."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        total_words, n_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, cap)
            )
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _compute_cutoffs(sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Find the hash at which each source's last epoch ends and the words kept of that document."""
    aggs = [F.sum("size").alias("size"), count("*").alias("ties")]
    hash_sizes_df = sizes_df.groupBy("key", "draw").agg(*aggs)
    cumulative_df = with_running_totals(
        hash_sizes_df, ["key", "draw"], {"through": col("size")}
    )
    offsets_df = with_running_totals(budgets_df, ["key"], {"end": col("source_size")})
    cutoffs_df = offsets_df.filter("rest > 0").selectExpr(
        "key", "end - source_size + rest AS cut"
    )
    boundary_df = lookup_join(cumulative_df, cutoffs_df, ["key"]).filter(
        "through - size < cut AND cut <= through"
    )
    return boundary_df.selectExpr(
        "key", "draw AS cut_draw", "(cut - through + size) DIV ties AS cut_words"
    )


class SourceMixture:
    """Resamples ``docs`` (``doc_id``, ``source``, ``text``) to match per-source ``weights``.

    A document's size is its uncapped count of words split on ASCII whitespace; null text has size
    0. The budget, ``share`` times the total word count, is allocated by ``weight`` and capped at
    ``max_epochs`` times each source's size. Each source contributes its target, rounded to a word.

    Null is treated as a separate source. Sources without a positive weight contribute nothing, and
    duplicate weights are summed. Null ids are treated normally. Rows with the same id and text are
    sampled identically: at the cutoff, each contributes equally, and the source falls short by less
    than one word per row. Extra columns pass through ``documents`` regardless of their names. Empty
    input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        self.docs, self.seed = docs, seed
        word_count = (
            zeroifnull(regexp_count("text", lit(r"\S+"))).cast("bigint").alias("size")
        )
        self.sizes = materialize(
            docs.select(
                "doc_id", "source", _source_join_key(), _sampling_hash(seed), word_count
            )
        )
        totals_df = self.sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        valid_weights = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
            _source_join_key()
        )
        valid_weights = valid_weights.agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources_df = materialize(
            totals_df.join(valid_weights, "key", "left").fillna(0.0, "weight")
        )
        budgets_df = _allocate_word_budgets(sources_df, share, max_epochs).selectExpr(
            "*",
            "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS rest",
        )
        self.plan = materialize(
            budgets_df.join(_compute_cutoffs(self.sizes, budgets_df), "key", "left")
        )

    def _planned(self, df: DataFrame) -> DataFrame:
        """Add each row's number of full copies (``whole``) and partial-copy words (``part``)."""
        return lookup_join(df, self.plan, ["key"]).selectExpr(
            "*",
            "int(epochs) + IF(draw < cut_draw, 1, 0) AS whole",
            "IF(draw = cut_draw, cut_words, 0) AS part",
        )

    def allotments(self) -> DataFrame:
        """Return each row's ``size``, ``source_size``, ``target`` and sampled words (``taken``)."""
        taken_expr = "whole * size + least(part, size) AS taken"
        columns = ["doc_id", "size", "source_size", "target", taken_expr, "source"]
        return self._planned(self.sizes).selectExpr(*columns)

    def documents(self) -> DataFrame:
        """Return the mixed corpus with the columns of ``docs``, one row per sampled copy.

        The text at a source's cutoff is truncated after its last sampled word. Rows with no words
        are dropped.
        """
        non_blank_df = self.docs.filter(col("text").rlike(r"\S"))
        keyed_df = non_blank_df.select(
            _source_join_key(), _sampling_hash(self.seed), struct("*").alias("row")
        )
        n_copies = col("whole") + (col("part") > 0).cast("int")
        sampled_df = self._planned(keyed_df).filter(n_copies > 0)
        copies_df = sampled_df.withColumn("time", explode(sequence(lit(1), n_copies)))
        truncated = array_join(
            F.slice(split("row.text", WORD_END_PATTERN), 1, col("part")), ""
        )
        text = when(col("time") > col("whole"), truncated).otherwise(col("row.text"))
        return copies_df.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )
