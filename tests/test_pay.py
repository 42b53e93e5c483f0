"""End-to-end tests for the pay reports."""

from collections import Counter

import pytest

from sluicebox import cli
from sluicebox.jobs import pay_reports
from sluicebox.plans import pay
from sluicebox.plans.pay_sql import SALARY_CTES
from tests.support import run_sql, read_report_text

HEADER = "Hobby,SalaryType,Country,Salary\n"
FILES = [
    'x,Monthly,A,"1,000"\nx,WEEKLY,A,100\nx,NA,A,50001\nx,Yearly,"B, Rep.",0.5\n',
    f'x,Yearly,"B, Rep.",3000000000\n{HEADER}x,,"C ""Old"" ",45k\nx,,,7\n',
    "x,Yearly,A,NA\nx,Yearly,A,0.00\n",
]


@pytest.fixture
def responses(tmp_path) -> str:
    input_dir = tmp_path / "responses"
    input_dir.mkdir()
    for index, text in enumerate(FILES):
        (input_dir / f"{index}.csv").write_text(HEADER + text)
    return str(input_dir)


def test_country_counts(spark, responses, tmp_path):
    cli.main(["country-counts", responses, str(tmp_path / "out")], spark)
    assert (
        read_report_text(tmp_path / "out")
        == 'Total,7\n,1\nA,3\n"B, Rep.",2\n"C ""Old"" ",1\n'
    )


def test_salary_report(spark, responses, tmp_path):
    cli.main(["salaries", responses, str(tmp_path / "out")], spark)
    assert read_report_text(tmp_path / "out").splitlines() == [
        ",1,7,7,7.0",
        "A,3,5200,50001,22400.34",
        '"B, Rep.",2,0,2147483647,1.50000000025E9',
        '"C ""Old"" ",1,,,',
    ]


def test_total_is_zero_without_valid_salaries(spark, responses, tmp_path):
    pay_reports.report_country_counts(
        spark, f"{responses}/2.csv", str(tmp_path / "out")
    )
    assert read_report_text(tmp_path / "out") == "Total,0\n"


def test_existing_output_is_not_overwritten(spark, responses):
    with pytest.raises(Exception, match="already exists"):
        pay_reports.report_country_counts(spark, responses, responses)


def test_multiline_option_allows_quoted_newlines(spark, tmp_path):
    (tmp_path / "in.csv").write_text(f'{HEADER}"two\nlines",Yearly,A,5\n')
    paths = [str(tmp_path / "in.csv"), str(tmp_path / "out")]
    cli.main(["country-counts", *paths, "--multiline"], spark)
    assert read_report_text(tmp_path / "out") == "Total,1\nA,1\n"


def test_both_partition_layouts_count_every_response(spark, responses, tmp_path):
    expected = Counter({"A": 3, "B, Rep.": 2, 'C "Old" ': 1, "": 1})
    report = pay_reports.report_partitions(
        spark, responses, str(tmp_path / "out")
    ).collect()
    standard, hashed = (
        sorted(
            (row for row in report if row.layout == name),
            key=lambda row: row.partition_id,
        )
        for name in ("standard", "partition")
    )
    assert sorted(row.row_count for row in standard) == [0, 3, 4]
    assert [row.partition_id for row in standard + hashed] == [0, 1, 2, 0, 1]
    assert {row.layout_total for row in report} == {7}
    assert {country for row in standard for country in row.countries} == set(expected)
    assert sorted(country for row in hashed for country in row.countries) == sorted(
        expected
    )
    assert all(
        row.row_count == sum(expected[c] for c in row.countries) for row in hashed
    )
    assert read_report_text(tmp_path / "out").splitlines() == [
        ",".join([layout[0].layout, *(str(row.row_count) for row in layout)])
        for layout in (standard, hashed)
    ]


def test_quartile_rank_error_is_within_one_percent(spark, medium_dir):
    sql = f"""
    WITH {SALARY_CTES} SELECT country, list(annual_pay) AS pay FROM paid WHERE amount NOTNULL GROUP BY 1"""
    exact = {
        row["country"]: sorted(row["pay"])
        for row in run_sql(sql, medium_dir).to_pylist()
    }
    estimates = pay.salary_quartiles_approx(spark, medium_dir).collect()
    assert {row.country: row.amounts for row in estimates} == {
        c: len(v) for c, v in exact.items()
    }
    for country, n, *quartiles in estimates:
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            ranks = [
                i
                for i, value in enumerate(exact[country], start=1)
                if value == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.01 * n + 1
