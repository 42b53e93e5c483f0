"""Command-line interface for the end-to-end jobs: ``python -m sluicebox --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from sluicebox.jobs import (
    clustering,
    ingest,
    itemsets,
    live_feed,
    pay_reports,
    recommenders,
)
from sluicebox.session import build_session

COMMANDS: dict[str, Callable] = {
    "country-counts": pay_reports.report_country_counts,
    "partitions": pay_reports.report_partitions,
    "salaries": pay_reports.report_salaries,
    "predict": recommenders.predict_ratings,
    "evaluate": recommenders.evaluate_ratings,
    "blend": recommenders.blend_ratings,
    "list-quality": recommenders.report_ranking_metrics,
    "itemsets": itemsets.report_itemsets,
    "lloyd": clustering.report_lloyd_clusters,
    "cluster": clustering.report_tfidf_clusters,
    "cluster-model": clustering.store_cluster_model,
    "label": clustering.label_reviews,
    "reservoir": live_feed.run_reservoir_report,
    "bloom": live_feed.run_bloom_audit,
    "load": ingest.load_files,
    "load-corpus": ingest.load_corpus,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="sluicebox", description="Data mining jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("``", "'")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            flag = f"--{parameter.name.replace('_', '-')}"
            arg_type = parameter.annotation
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=arg_type)
            elif arg_type is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                help_text = "default: %(default)s"
                subparser.add_argument(
                    flag, type=arg_type, default=parameter.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified in ``argv``, creating a session if none is given."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    COMMANDS[command](spark or build_session(f"sluicebox {command}"), **arguments)
