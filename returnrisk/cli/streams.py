"""Command for running streaming jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from returnrisk.cli import options
from returnrisk.sources import schemas
from returnrisk.sources.files import read_table
from returnrisk.streaming import features, orders, returns, scores
from returnrisk.streaming.runtime import (
    FILES_PER_BATCH,
    StreamConfig,
    read_parquet_stream,
)

FEEDS = {
    "orders": schemas.ORDERS,
    "returns": schemas.RETURNS,
    "market-orders": schemas.MARKET_ORDERS,
    "reviews": schemas.MARKET_REVIEWS,
}
STATIC_TABLES = {"products": schemas.PRODUCTS, "items": schemas.MARKET_ITEMS}
MODEL = "model-dir"

# Job name -> (start function, CLI options that supply its leading positional arguments).
JOBS = {
    "ingest": (orders.start_order_ingest, ["orders"]),
    "match": (orders.start_order_return_match, ["orders", "returns"]),
    "monitor": (returns.start_daily_return_monitor, ["products", "returns"]),
    "bursts": (returns.start_return_burst_alerts, ["returns"]),
    "proxy-returns": (
        returns.start_proxy_returns,
        ["market-orders", "reviews", "items"],
    ),
    "features": (features.start_customer_features, ["products", "orders", "returns"]),
    "scores": (scores.start_live_scores, [MODEL, "orders", "returns"]),
    "alerts": (scores.start_risk_alerts, [MODEL, "orders", "returns"]),
    "adaptive": (scores.start_adaptive_scores, ["products", "orders", "returns"]),
}


def _open_input(spark: SparkSession, arguments: Namespace, name: str):
    path = vars(arguments)[name]
    if name in FEEDS:
        return read_parquet_stream(spark, path, FEEDS[name], arguments.files_per_batch)
    return (
        read_table(spark, path, STATIC_TABLES[name]) if name in STATIC_TABLES else path
    )


def stream(spark: SparkSession, arguments: Namespace) -> None:
    """Start or resume a streaming job over directories of incoming Parquet files."""
    start_job, input_names = JOBS[arguments.job]
    stream_config = StreamConfig(
        arguments.output_dir, arguments.interval, arguments.state_partitions
    )
    with start_job(
        *(_open_input(spark, arguments, name) for name in input_names), stream_config
    ) as job:
        if arguments.catch_up:
            options.show("Result so far", job.catch_up())
        else:
            job.run()


def add_commands(subparsers) -> None:
    """Register the ``stream`` command, with one subcommand per job."""
    stream_parser = options.add_command(subparsers, "stream", stream)
    job_subparsers = stream_parser.add_subparsers(
        dest="job", required=True, metavar="JOB"
    )
    for job_name, (start_job, input_names) in JOBS.items():
        parser = job_subparsers.add_parser(
            job_name, help=start_job.__doc__.splitlines()[0].replace("``", "'")
        )
        for name in input_names:
            parser.add_argument(f"--{name}", dest=name, required=True, metavar="PATH")
        parser.add_argument(
            "--output-dir", required=True, help="holds checkpoints and tables"
        )
        parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        parser.add_argument(
            "--interval", default="10 seconds", help="time between batches"
        )
        parser.add_argument(
            "--state-partitions", type=int, help="fixed at the first start"
        )
        parser.add_argument(
            "--catch-up", action="store_true", help="stop when no files are left"
        )
