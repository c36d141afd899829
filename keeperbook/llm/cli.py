"""Command-line interface for the corpus operators, with one subcommand per predefined query."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keeperbook.llm import queries
from keeperbook.session import build_session

_COMMANDS = (
    queries.url_verdicts,
    queries.main_texts,
    queries.quality_verdicts,
    queries.document_licenses,
    queries.secret_spans,
    queries.near_duplicates,
    queries.deduplicated_passages,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.source_mixture,
)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="keeperbook.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in _COMMANDS:
        name = query.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.set_defaults(run=query)
        subparser.add_argument(
            "--data", required=True, help="the folder with the corpus's tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the Parquet result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session or a new one. Never overwrites output."""
    args = _parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.run(spark, args.data).write.parquet(args.output)
