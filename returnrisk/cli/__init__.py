"""Command-line interface with one subcommand per job."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from returnrisk.cli import data, scoring, streams
from returnrisk.session import build_session
from returnrisk.sources.schemas import InputError


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets a ``run(spark, arguments)`` handler."""
    parser = argparse.ArgumentParser(
        prog="returnrisk",
        description="Find customers who abuse an online shop's returns.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (scoring, data, streams):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid input, print a one-line error and return exit code 1."""
    arguments = build_parser().parse_args(argv)
    try:
        with build_session() as spark:
            arguments.run(spark, arguments)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        column = error.getMessageParameters()["objectName"]
        print(
            f"error: This command needs the column {column} in its input",
            file=sys.stderr,
        )
        return 1
    return 0
