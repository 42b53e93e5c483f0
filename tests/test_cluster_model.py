"""Tests for saving a cluster model and using it to label files of synthetic reviews."""

import math

import pytest

from sluicebox import cli
from sluicebox.operators.cluster_model import ClusterModel
from sluicebox.sources.store import Store
from sluicebox.sources.tables import BASKET_PAIRS, CORPUS
from tests.support import collect_sorted


def test_saved_model_labels_reviews_without_training_corpus(spark, tmp_path):
    corpus_path, model_path, reviews_path, labels_path = (
        tmp_path / name for name in ("a.txt", "b", "c.txt", "d")
    )
    corpus_path.write_text("soup soup bread\ntyre brake\n")
    cli.main(["cluster-model", str(corpus_path), str(model_path), "--k", "2"], spark)
    corpus_path.write_text("something else\n")
    reviews_path.write_text(
        "meal,soup\nmeal,bread\ncar,tyre\nmeal,soup\ncar,wiper\nbroken\n"
    )
    cli.main(["label", str(reviews_path), str(model_path), str(labels_path)], spark)
    car, meal = collect_sorted(spark.read.parquet(str(labels_path)))
    assert (car[:3], meal[:3], {car[3], meal[3]}) == (
        ("car", 2, 1),
        ("meal", 3, 0),
        {1, 2},
    )
    assert (car[4], meal[4]) == pytest.approx((math.log(5 / 2) ** 2, 0))


def test_missing_model_raises_and_empty_model_returns_null_labels(
    spark, table, tmp_path
):
    store = Store(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        ClusterModel.load(store)
    ClusterModel.fit(table([(1, None)], CORPUS)).save(store)
    labels_df = ClusterModel.load(store).label(table([("r", "soup")], BASKET_PAIRS))
    assert collect_sorted(labels_df) == [("r", 1, 1, None, None)]
