"""Convert a marketplace export and score its customers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from returnrisk.config import DetectorSettings
from returnrisk.functions.columns import literal
from returnrisk.ingest.marketplace import to_shop
from returnrisk.jobs.scoring import ScoreRun, run_score_job
from returnrisk.sources.datasets import (
    Shop,
    Source,
    publish_shop,
    read_marketplace,
    require_distinct_paths,
    write_shop,
)
from returnrisk.sources.files import CSV, PARQUET, CsvDialect

_AMOUNT_COLUMNS = {"products": "price", "orders": "total_amount"}


def _load_marketplace_shop(
    spark: SparkSession, source: Source, output: str, dialect: CsvDialect
) -> Shop:
    require_distinct_paths(spark, source, output)
    return to_shop(read_marketplace(spark, source, dialect))


def run_marketplace_etl(
    spark: SparkSession,
    source: Source,
    output: str,
    dialect: CsvDialect = CsvDialect(),
    file_format: str = CSV,
) -> DataFrame:
    """Write the four standard tables and return control totals for the output."""
    shop = _load_marketplace_shop(spark, source, output, dialect)
    return control_totals(publish_shop(shop, output, file_format))


def run_marketplace_score_job(
    spark: SparkSession,
    source: Source,
    output: str,
    settings: DetectorSettings = DetectorSettings(),
    dialect: CsvDialect = CsvDialect(),
    file_format: str = CSV,
) -> ScoreRun:
    """Write the four standard tables as Parquet, then run the scoring job on them."""
    tables = write_shop(
        _load_marketplace_shop(spark, source, output, dialect), output, PARQUET
    )
    return run_score_job(spark, tables, output, settings, file_format=file_format)


def control_totals(shop: Shop) -> DataFrame:
    """Compute the row count, distinct customers, distinct products and total amount per table."""

    def count_distinct(df: DataFrame, column: str) -> str:
        return f"count(DISTINCT {column})" if column in df.columns else "bigint(NULL)"

    totals = (
        df.selectExpr(
            f"{literal(name)} AS table_name",
            "count(*) AS row_count",
            f"{count_distinct(df, 'customer_id')} AS distinct_customers",
            f"{count_distinct(df, 'product_id')} AS distinct_products",
            f"sum({_AMOUNT_COLUMNS.get(name, 'double(NULL)')}) AS amount",
        )
        for name, df in shop._asdict().items()
    )
    return reduce(DataFrame.union, totals)
