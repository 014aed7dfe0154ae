"""Commands that score customers and report on the scores."""

import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from returnrisk import plans
from returnrisk.analytics import history
from returnrisk.cli import options
from returnrisk.config import DetectorSettings, Filters
from returnrisk.detectors.ensemble import score_customers
from returnrisk.features.labels import attach_labels
from returnrisk.jobs import models, reports, rescoring
from returnrisk.jobs.cases import look_up_case, run_case_job
from returnrisk.jobs.scoring import run_score_job
from returnrisk.sources.datasets import Shop, read_shop
from returnrisk.sources.files import write_table


def _load_shop(spark: SparkSession, arguments: Namespace) -> Shop:
    return read_shop(
        spark, options.source(arguments), options.dialect_from_args(arguments)
    )


def score(spark: SparkSession, arguments: Namespace) -> None:
    """Score every customer, save the scores, and print the top ten and the accuracy."""
    result = run_score_job(
        spark,
        options.source(arguments),
        arguments.output_dir,
        options.dataclass_from_args(arguments, DetectorSettings),
        options.dialect_from_args(arguments),
        arguments.format,
        arguments.exact_density,
    )
    options.show("Most suspicious customers", result.top_customers)
    if result.performance.isEmpty():
        print("The customers carry no labels, so accuracy was not measured.")
    else:
        options.show(
            "Accuracy against the labels", result.performance.orderBy("method")
        )


def report(spark: SparkSession, arguments: Namespace) -> None:
    """Score once and publish all dashboard tables as Parquet."""
    job_args = (spark, options.source(arguments), arguments.output_dir)
    filters = options.dataclass_from_args(arguments, Filters)
    dialect = options.dialect_from_args(arguments)
    if arguments.reuse_scores:
        published_reports = reports.rebuild_reports(*job_args, filters, dialect)
    else:
        settings = options.dataclass_from_args(arguments, DetectorSettings)
        published_reports = reports.run_report_job(
            *job_args, filters, settings, dialect
        )
    options.show("Published reports", published_reports)


def customer(spark: SparkSession, arguments: Namespace) -> None:
    """Print one customer's published profile and a preview of their orders and returns."""
    shop = reports.read_for_reports(
        spark, options.source(arguments), options.dialect_from_args(arguments)
    )
    customer_id = arguments.customer_id
    options.show(
        "Profile", reports.look_up_profile(spark, arguments.reports_dir, customer_id)
    )
    options.show("Orders", history.customer_orders(shop.orders, customer_id))
    options.show(
        "Returns",
        history.return_timeline(shop.returns, customer_id).orderBy("position"),
    )
    options.show(
        "Reasons",
        history.return_reason_counts(shop.returns, customer_id).orderBy("position"),
    )


def cases(spark: SparkSession, arguments: Namespace) -> None:
    """Publish ranked case files, with the orders and returns of every open case."""
    case_files = run_case_job(
        spark,
        options.source(arguments),
        arguments.output_dir,
        options.dataclass_from_args(arguments, DetectorSettings),
        options.dialect_from_args(arguments),
    )
    options.show(
        "Most urgent cases",
        case_files.cases.filter("priority <= 20").orderBy("priority"),
    )


def case(spark: SparkSession, arguments: Namespace) -> None:
    """Print one customer's published case and a preview of its orders and returns."""
    case_files = look_up_case(spark, arguments.cases_dir, arguments.customer_id)
    options.show("Case", case_files.cases)
    options.show("Orders", case_files.case_orders)
    options.show("Returns", case_files.case_returns.orderBy("position"))


def fit_model(spark: SparkSession, arguments: Namespace) -> None:
    """Fit the detectors and save them for use by apply-model and the scoring streams."""
    _, products, orders, returns = _load_shop(spark, arguments)
    if arguments.before:
        orders, returns = models.before(arguments.before, orders, returns)
    settings = options.dataclass_from_args(arguments, DetectorSettings)
    models.save_product_profiles(products, orders, returns, arguments.model_dir)
    model = models.fit_model(products, orders, returns, arguments.model_dir, settings)
    print(
        f"Saved a model of {model.scale.customers} customers to {arguments.model_dir}"
    )


def apply_model(spark: SparkSession, arguments: Namespace) -> None:
    """Score customers with a saved model, without refitting."""
    customers, *tables = _load_shop(spark, arguments)
    scores = attach_labels(
        models.score_with_model(*tables, arguments.model_dir), customers
    )
    print(
        "Wrote",
        write_table(
            scores, arguments.output_dir, reports.SCORES_TABLE, arguments.format
        ),
    )


def rescore(spark: SparkSession, arguments: Namespace) -> None:
    """Rescore customers and merge the result into a score table that tracks previous scores."""
    settings = options.dataclass_from_args(arguments, DetectorSettings)
    table = rescoring.score_table(spark, arguments.table_dir)
    scores = score_customers(_load_shop(spark, arguments), settings)
    rescoring.merge_scores(table, scores, arguments.run_id)
    table.compact()
    options.show("Customers by movement", table.read().groupBy("movement").count())


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all modules in ``returnrisk.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query and either print a preview or write the full result."""
    result_df = named_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output_dir:
        print(
            "Wrote",
            write_table(
                result_df, arguments.output_dir, arguments.name, arguments.format
            ),
        )
    else:
        options.show(arguments.name, result_df)


def add_commands(subparsers) -> None:
    """Register this module's commands."""
    parser = options.add_command(subparsers, "score", score)
    options.add_source_options(parser)
    options.add_output_options(parser)
    options.add_dataclass_options(parser, DetectorSettings)
    parser.add_argument(
        "--exact-density", action="store_true", help="run DBSCAN on all customers"
    )

    parser = options.add_command(subparsers, "report", report)
    options.add_source_options(parser)
    parser.add_argument(
        "--output-dir", required=True, help="gets one subfolder per report"
    )
    parser.add_argument(
        "--reuse-scores", action="store_true", help="only apply new filters"
    )
    options.add_dataclass_options(parser, Filters)
    options.add_dataclass_options(parser, DetectorSettings)

    parser = options.add_command(subparsers, "customer", customer)
    parser.add_argument("customer_id")
    parser.add_argument(
        "--reports-dir", required=True, help="the output of the report command"
    )
    options.add_source_options(parser)

    parser = options.add_command(subparsers, "cases", cases)
    options.add_source_options(parser)
    parser.add_argument(
        "--output-dir", required=True, help="gets the cases and their records"
    )
    options.add_dataclass_options(parser, DetectorSettings)

    parser = options.add_command(subparsers, "case", case)
    parser.add_argument("customer_id")
    parser.add_argument(
        "--cases-dir", required=True, help="the output of the cases command"
    )

    parser = options.add_command(subparsers, "fit-model", fit_model)
    options.add_source_options(parser)
    parser.add_argument("--model-dir", required=True)
    parser.add_argument(
        "--before", type=date.fromisoformat, help="fit on rows before this day"
    )
    options.add_dataclass_options(parser, DetectorSettings)

    parser = options.add_command(subparsers, "apply-model", apply_model)
    options.add_source_options(parser)
    parser.add_argument("--model-dir", required=True)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "rescore", rescore)
    options.add_source_options(parser)
    parser.add_argument(
        "--table-dir", required=True, help="where the score table is kept"
    )
    parser.add_argument(
        "--run-id", required=True, help="repeating a run's id changes nothing"
    )
    options.add_dataclass_options(parser, DetectorSettings)

    parser = options.add_command(subparsers, "query", query)
    parser.add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("--data-dir", required=True)
    options.add_output_options(parser, required=False)
