"""Pay survey reports built from CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit

from sluicebox.functions.arrays import collect_in_order
from sluicebox.operators import tabular
from sluicebox.operators.ordering import with_position
from sluicebox.sources.readers import read_survey
from sluicebox.sources.scratch import checkpoint
from sluicebox.sources.writers import write_report_csv


def report_country_counts(
    spark: SparkSession, input_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Count respondents who reported a salary, with the total first and then sorted by country."""
    responses = tabular.clean_salary_responses(
        read_survey(spark, input_path, multiline)
    )
    counts = tabular.count_with_total(responses, "country", "respondents")
    report = with_position(counts, [desc("is_total"), "country"])
    write_report_csv(report, output_path, ["pos"], ["country", "respondents"])
    return report.select("pos", *counts.columns)


def report_salaries(
    spark: SparkSession, input_path: str, output_path: str, multiline: bool = False
) -> DataFrame:
    """Report count, minimum, maximum and mean annual pay, grouped and sorted by country."""
    responses = tabular.clean_salary_responses(
        read_survey(spark, input_path, multiline)
    )
    stats = tabular.formatted_amount_stats(
        tabular.with_annual_pay(responses), ["country"]
    )
    report = with_position(stats, ["country"])
    write_report_csv(report, output_path, ["pos"], stats.columns)
    return report.select("pos", *stats.columns)


def report_partitions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    partitions: int = 2,
    multiline: bool = False,
) -> DataFrame:
    """Report partition skew of responses with a salary, before and after partitioning by country.

    Writes one line for each of the two layouts: its name, followed by its partition sizes.
    """
    responses = tabular.filter_valid_amount(read_survey(spark, input_path, multiline))
    countries = responses.select(coalesce("country", lit("")).alias("country"))
    input_counts = checkpoint(tabular.count_by_partition(countries, "country"))
    repartitioned_counts = tabular.partitioned_count(
        input_counts, "country", partitions
    )

    def profile_layout(name: str, counts: DataFrame, num_partitions: int) -> DataFrame:
        profile = tabular.partition_profile(counts, "country", num_partitions)
        return profile.select(lit(name).alias("layout"), "*")

    input_profile = profile_layout(
        "standard", input_counts, max(countries.rdd.getNumPartitions(), 1)
    )
    profiles = input_profile.union(
        profile_layout("partition", repartitioned_counts, partitions)
    )
    total_rows = input_counts.selectExpr("nvl(sum(row_count), 0)").scalar()
    renamed = profiles.withColumnRenamed("keys", "countries")
    report = checkpoint(renamed.withColumn("layout_total", total_rows))

    sizes = collect_in_order(col("partition_id"), col("row_count").cast("string"))
    lines = report.groupBy("layout").agg(concat_ws(",", "layout", sizes).alias("line"))
    lines.orderBy(desc("layout")).select("line").write.text(output_path)
    return report
