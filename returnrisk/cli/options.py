"""Shared CLI options and helpers that build config objects from parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from returnrisk.sources.datasets import Shop, Source
from returnrisk.sources.files import CSV, PARQUET, CsvDialect
from returnrisk.sources.schemas import InputError

Command = Callable[[SparkSession, Namespace], None]


def add_command(subparsers, name: str, handler: Command) -> ArgumentParser:
    """Register ``handler`` as subcommand ``name``, using its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_dataclass_options(parser: ArgumentParser, config_cls: type) -> None:
    """Add one option per dataclass field. Every field must have a default."""
    for field in fields(config_cls):
        converter = date.fromisoformat if field.type is date else field.type
        option = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            option, type=converter, default=field.default, help="default: %(default)s"
        )


def dataclass_from_args(arguments: Namespace, config_cls: type):
    """Instantiate ``config_cls`` from the options added by ``add_dataclass_options``."""
    try:
        return config_cls(
            *(getattr(arguments, field.name) for field in fields(config_cls))
        )
    except ValueError as error:
        raise InputError(str(error)) from error


def add_dialect_options(parser: ArgumentParser) -> None:
    """Add options for parsing CSV input."""
    parser.add_argument(
        "--single-line-csv",
        action="store_true",
        help="no cell holds a line break, so that large CSV files can be read in parallel",
    )
    parser.add_argument(
        "--date-pattern", help="for dates not written year first, e.g. M/d/yyyy"
    )


def dialect_from_args(arguments: Namespace) -> CsvDialect:
    """Build the CSV dialect from the options added by ``add_dialect_options``."""
    return CsvDialect(not arguments.single_line_csv, arguments.date_pattern)


def add_source_options(parser: ArgumentParser) -> None:
    """Add options that locate the four shop tables, as one directory or individual paths."""
    parser.add_argument(
        "--data-dir", help="folder with customers, products, orders and returns"
    )
    for name in Shop._fields:
        parser.add_argument(f"--{name}", metavar="PATH", help="in place of --data-dir")
    add_dialect_options(parser)


def source(arguments: Namespace) -> Source:
    """Resolve the input source from the options added by ``add_source_options``."""
    paths = {name: getattr(arguments, name) for name in Shop._fields}
    if arguments.data_dir and any(paths.values()):
        raise InputError("Give either --data-dir or the four tables, not both")
    return arguments.data_dir or paths


def add_output_options(parser: ArgumentParser, required: bool = True) -> None:
    """Add options for the output directory and file format."""
    parser.add_argument(
        "--output-dir", required=required, help="gets one subfolder per table"
    )
    parser.add_argument(
        "--format", choices=(CSV, PARQUET), default=CSV, help="default: csv"
    )


def show(title: str, df: DataFrame, limit: int = 50) -> None:
    """Print a title followed by the first ``limit`` rows of ``df``."""
    print(title)
    df.show(limit, truncate=60)
