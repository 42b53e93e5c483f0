"""Queries on the salary survey."""

from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators import tabular
from sluicebox.sources.tables import read_table


def _load_salaried_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.clean_salary_responses(
        read_table(spark, data_dir, "survey_responses")
    )


def respondents_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents who reported a salary by country, reading the typed table directly."""
    return tabular.count_by(
        _load_salaried_respondents(spark, data_dir), "country", "respondents"
    )


def annual_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reported salary and annualize it for comparison."""
    valid_responses = tabular.filter_valid_amount(
        read_table(spark, data_dir, "survey_responses")
    )
    salaries = tabular.with_annual_pay(valid_responses)
    return salaries.select("respondent", "country", "amount", "factor", "annual_pay")


def salary_stats_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded salary statistics and parse failure counts by country and pay period."""
    salaries = tabular.with_annual_pay(_load_salaried_respondents(spark, data_dir))
    return tabular.amount_stats(salaries, ["country", "factor"])


def salary_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual salary quartiles by country, which are robust to outliers."""
    salaries = tabular.with_annual_pay(_load_salaried_respondents(spark, data_dir))
    return tabular.amount_quartiles(salaries, ["country"])
