"""Commands that generate, convert and maintain the four shop tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from returnrisk.analytics.quality import dataset_summary
from returnrisk.cli import options
from returnrisk.config import DetectorSettings
from returnrisk.jobs import exchange, orders
from returnrisk.jobs.marketplace import run_marketplace_etl, run_marketplace_score_job
from returnrisk.labelled.planting import inject_returns
from returnrisk.labelled.synthetic import SyntheticSpec, synthetic_shop
from returnrisk.sources.datasets import (
    SHOP_PREFIX,
    read_shop,
    read_tables,
    require_distinct_paths,
    write_shop,
)
from returnrisk.sources.files import read_table, write_table
from returnrisk.sources.schemas import (
    CUSTOMERS,
    ORDER_UPLOADS,
    ORDERS,
    PRODUCTS,
    RETURNS,
)


def generate(spark: SparkSession, arguments: Namespace) -> None:
    """Generate a synthetic shop dataset with labelled fraudsters."""
    shop = synthetic_shop(spark, options.dataclass_from_args(arguments, SyntheticSpec))
    written_shop = read_shop(
        spark, write_shop(shop, arguments.output_dir, arguments.format)
    )
    options.show("Generated data", dataset_summary(written_shop))


def plant_returns(spark: SparkSession, arguments: Namespace) -> None:
    """Write a returns table with known fraud patterns for existing orders."""
    source = options.source(arguments)
    require_distinct_paths(spark, source, arguments.output_dir)
    tables = read_tables(
        spark,
        source,
        (CUSTOMERS, PRODUCTS, ORDERS),
        SHOP_PREFIX,
        options.dialect_from_args(arguments),
    )
    injected_returns = inject_returns(*tables, arguments.seed)
    print(
        "Wrote",
        write_table(
            injected_returns, arguments.output_dir, RETURNS.name, arguments.format
        ),
    )


def marketplace(spark: SparkSession, arguments: Namespace) -> None:
    """Convert a five-table marketplace export into the four shop tables."""
    job_args = (spark, arguments.data_dir, arguments.output_dir)
    format_args = (options.dialect_from_args(arguments), arguments.format)
    if arguments.score:
        settings = options.dataclass_from_args(arguments, DetectorSettings)
        result = run_marketplace_score_job(*job_args, settings, *format_args)
        options.show("Most suspicious customers", result.top_customers)
    else:
        options.show("Written tables", run_marketplace_etl(*job_args, *format_args))


def export(spark: SparkSession, arguments: Namespace) -> None:
    """Export the four shop tables to CSV or Parquet, and profile the output."""
    exported_shop = exchange.export_shop(
        spark,
        options.source(arguments),
        arguments.output_dir,
        options.dialect_from_args(arguments),
        arguments.format,
    )
    options.show("Written columns", exchange.column_profile(exported_shop._asdict()))


def store_orders(spark: SparkSession, arguments: Namespace) -> None:
    """Initialize an order table that uploads can be merged into."""
    orders_df = read_table(
        spark, arguments.orders, ORDERS, options.dialect_from_args(arguments)
    )
    orders.store_orders(orders.order_table(spark, arguments.table_dir), orders_df)
    print("Wrote", arguments.table_dir)


def uploads(spark: SparkSession, arguments: Namespace) -> None:
    """Validate uploaded order records, quarantine the invalid ones and merge the rest."""
    uploads_df = read_table(
        spark, arguments.uploads, ORDER_UPLOADS, options.dialect_from_args(arguments)
    )
    valid_df, quarantine_df = orders.validate_uploads(uploads_df, arguments.output_dir)
    if arguments.table_dir:
        table = orders.order_table(spark, arguments.table_dir)
        orders.merge_uploads(table, valid_df)
        if arguments.compact:
            table.compact()
    print("Valid records:", valid_df.count())
    options.show("Quarantined records", quarantine_df.groupBy("error").count())


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    parser = options.add_command(subparsers, "generate", generate)
    options.add_dataclass_options(parser, SyntheticSpec)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "plant-returns", plant_returns)
    options.add_source_options(parser)
    parser.add_argument("--seed", type=int, default=DetectorSettings.seed)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "marketplace", marketplace)
    parser.add_argument(
        "--data-dir", required=True, help="folder with the five raw tables"
    )
    options.add_dialect_options(parser)
    options.add_output_options(parser)
    parser.add_argument("--score", action="store_true", help="also score the customers")
    options.add_dataclass_options(parser, DetectorSettings)

    parser = options.add_command(subparsers, "export", export)
    options.add_source_options(parser)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "store-orders", store_orders)
    parser.add_argument("--orders", required=True, metavar="PATH")
    parser.add_argument(
        "--table-dir", required=True, help="where the order table is kept"
    )
    options.add_dialect_options(parser)

    parser = options.add_command(subparsers, "uploads", uploads)
    parser.add_argument("--uploads", required=True, metavar="PATH")
    parser.add_argument(
        "--output-dir", required=True, help="gets the valid and quarantine tables"
    )
    parser.add_argument("--table-dir", help="the order table to merge into")
    parser.add_argument(
        "--compact", action="store_true", help="fold all merges into one snapshot"
    )
    options.add_dialect_options(parser)
