"""Tests for readers and loaders using files on disk. The malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException
from sluicebox.sources import readers
from tests.support import collect_sorted, override_settings

RATING_LINES = 'user_id,business_id,stars\nu,b, 4 \n"u",b,2\nuser_id,business_id,stars\nu,c,NA\nu\n'


def test_read_csv_infers_schema_unless_provided(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,n\n"a, ""b""",1\n c\\ ,2\n')
    assert collect_sorted(readers.read_csv(spark, str(tmp_path))) == [
        (" c\\ ", 2),
        ('a, "b"', 1),
    ]
    assert (
        readers.read_csv(spark, str(tmp_path), "name string, n string").first().n == "1"
    )


def test_rating_readers_handle_repeated_headers_and_malformed_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(RATING_LINES)
    assert collect_sorted(readers.read_ratings(spark, str(tmp_path))) == [
        ('"u"', "b", 2),
        ("u", "b", 4),
    ]
    assert ("u", "c", None) in collect_sorted(
        readers.read_requests(spark, str(tmp_path))
    )
    with pytest.raises(PySparkException, match="malformed line: u,c,NA"):
        readers.read_ratings(spark, str(tmp_path), strict=True).collect()
