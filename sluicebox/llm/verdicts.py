"""Apply keep/drop decisions to a table of any schema, matching rows by id and text hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from sluicebox.llm.key_filter import KeyFilter
from sluicebox.operators.skew import lookup_join
from sluicebox.session import fits_broadcast
from sluicebox.sources.scratch import ensure_materialized


def row_key(text_hash: Column | None = None) -> Column:
    """Build a composite join ``key`` from ``doc_id`` and ``text_hash`` that also matches null ids."""
    hash_col = col("text_hash") if text_hash is None else text_hash.alias("text_hash")
    return struct("doc_id", hash_col).alias("key")


def _split_by_key_filter(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs``, as (``key``, ``row``) pairs, into join candidates for ``keys`` and the rest."""
    keyed_rows = docs.select(row_key(xxhash64("text")), struct("*").alias("row"))
    if fits_broadcast(keys):
        return keyed_rows, keyed_rows.limit(0)
    return KeyFilter(keys, xxhash64("key")).split(keyed_rows)


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` matching ``keys``, which holds each ``key`` and its ``rows`` count."""
    keys = ensure_materialized(keys)
    candidates, non_candidates = _split_by_key_filter(docs, keys)
    unmatched = lookup_join(candidates, keys, ["key"], "left_anti", sizes=keys)
    return unmatched.union(non_candidates).select("row.*")


def join_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join one full ``row`` of ``docs`` to each ``key`` in ``keys``, whatever its ``rows`` count."""
    keys = ensure_materialized(keys)
    candidates, _ = _split_by_key_filter(docs, keys)
    return lookup_join(candidates, keys, ["key"], sizes=keys).dropDuplicates(["key"])
