"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from salesfloor.cli import data, modelling, streams
from salesfloor.session import build_session

COMMANDS = (*data.COMMANDS, *modelling.COMMANDS, *streams.COMMANDS)
MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="salesfloor", description="Sales-goal analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and show the DataFrame it returns, if any."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("salesfloor").setLevel(logging.INFO)
    result_df = arguments.command.run(spark or build_session(), arguments)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
