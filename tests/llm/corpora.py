"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sluicebox.sources.scratch import literal_table
from sluicebox.sources.tables import table_path

TEXT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 345",
    "\0 nul \0\0 bytes",
    "no\u00a0break\u2003em\u3000wide \u0085 next",
    "ÉCOLE École école 東京 😀 İstanbul",
    "y" * 70_000,
    "again " * 30_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row key size score label draw node root found rest slot address entry part whole
    weight component_id kept n_shingles text_hash items fold _salt _splits a.b""".split()


def make_random_words(
    count: int, seed: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> list:
    rng = random.Random(seed)
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(count)]


def make_random_text(count: int, seed: int, **options) -> str:
    return " ".join(make_random_words(count, seed, **options))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_corpus(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(literal_table(spark, rows, schema).repartition(3))


def read_parquet_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
