"""Publish fraud investigation cases with their supporting records, and look them up by customer."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.analytics.cases import fraud_cases
from returnrisk.analytics.history import return_timeline
from returnrisk.config import DetectorSettings
from returnrisk.detectors.ensemble import score_customers
from returnrisk.features.facts import nan_to_null
from returnrisk.operators.joins import lookup_join
from returnrisk.session import run_concurrently
from returnrisk.sources.datasets import Source, read_shop
from returnrisk.sources.files import CsvDialect, publish, read_published_table


class CaseTables(NamedTuple):
    """Output tables of the case job, each written under its field name."""

    cases: DataFrame
    case_orders: DataFrame
    case_returns: DataFrame


def run_case_job(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: DetectorSettings = DetectorSettings(),
    dialect: CsvDialect = CsvDialect(),
) -> CaseTables:
    """Write a case for every customer with a return, plus all orders and returns of open cases.

    Tables are sorted by customer so that a lookup can skip nearly all row groups. The order id is
    the secondary sort key, which lets a very large account span several files.
    """
    shop = read_shop(spark, source, dialect)
    cases = fraud_cases(shop, score_customers(shop, settings))
    cases = publish(cases.orderBy("customer_id"), output, "cases")
    open_cases = cases.filter("priority IS NOT NULL").select("customer_id")
    orders, returns = (
        lookup_join(df, open_cases, "customer_id", how="semi")
        for df in (shop.orders, shop.returns)
    )
    detail_tables = {
        "case_orders": nan_to_null(orders),
        "case_returns": return_timeline(returns),
    }
    write_tasks = (
        partial(publish, df.orderBy("customer_id", "order_id"), output, name)
        for name, df in detail_tables.items()
    )
    return CaseTables(cases, *run_concurrently(spark, write_tasks))


def look_up_case(spark: SparkSession, output: str, customer_id: str) -> CaseTables:
    """Read one customer's published case, orders and returns without rescoring."""
    tables = (read_published_table(spark, output, name) for name in CaseTables._fields)
    return CaseTables(
        *(df.filter(F.col("customer_id") == customer_id) for df in tables)
    )
