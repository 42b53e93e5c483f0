"""Tests that the classifier queries avoid held-out label leakage and redundant text shuffles."""

from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq

from sluicebox.llm import queries
from sluicebox.llm.tables import repartition_for_reuse, read_table
from sluicebox.operators.skew import repartition_if_small
from sluicebox.sources.tables import table_path
from tests.support import assert_same_rows, get_executed_plan


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    def rewrite_held_out_rows(
        table_name: str, num_folds: int, held_out_fold: int, get_updates
    ) -> None:
        table = pq.read_table(table_path(small_dir, table_name))
        modified_rows = [
            (
                row | get_updates(row)
                if crc32(b"%d" % row["doc_id"]) % num_folds == held_out_fold
                else row
            )
            for row in table.to_pylist()
        ]
        assert modified_rows != table.to_pylist()
        pq.write_table(
            pa.Table.from_pylist(modified_rows, table.schema),
            table_path(tmp_path, table_name),
        )

    rewrite_held_out_rows(
        "labels",
        5,
        0,
        lambda row: {name: 1 - row[name] for name in ("quality", "toxic")},
    )
    rewrite_held_out_rows(
        "documents", 3, 1, lambda row: {"lang": "xx", "source": "elsewhere"}
    )
    classifiers = [
        queries.quality_scores,
        queries.toxicity_scores,
        queries.document_languages,
    ]
    runs = [
        (query, data_dir)
        for query in classifiers
        for data_dir in (small_dir, str(tmp_path))
    ]
    with ThreadPoolExecutor(len(runs)) as pool:
        results = list(pool.map(lambda run: run[0](spark, run[1]).toArrow(), runs))
    for original, modified in zip(results[::2], results[1::2]):
        assert_same_rows(modified, original)


def test_texts_are_shuffled_once_for_any_number_of_passes(spark, medium_dir):
    docs = repartition_for_reuse(read_table(spark, medium_dir, "documents"))
    assert len(docs.inputFiles()) > 1 and "Exchange" not in get_executed_plan(docs)
    assert repartition_if_small(docs) is docs and repartition_for_reuse(docs) is docs
