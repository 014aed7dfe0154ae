"""Score customers and write the scores, the most suspicious customers and evaluation metrics."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from returnrisk.analytics.evaluation import evaluate_performance
from returnrisk.analytics.triage import top_suspicious
from returnrisk.config import DetectorSettings
from returnrisk.detectors.ensemble import score_customers, score_with_exact_density
from returnrisk.features.labels import has_labels
from returnrisk.session import run_concurrently
from returnrisk.sources.datasets import Source, read_shop
from returnrisk.sources.files import CSV, CsvDialect, write_table

TOP_CUSTOMERS = 10


@dataclass(frozen=True)
class ScoreRun:
    """Output tables of a scoring run. Each field name is used as the table name.

    ``performance`` is empty if the customers are unlabelled.
    """

    scores: DataFrame
    top_customers: DataFrame
    performance: DataFrame


def run_score_job(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    settings: DetectorSettings = DetectorSettings(),
    dialect: CsvDialect = CsvDialect(),
    file_format: str = CSV,
    exact_density: bool = False,
) -> ScoreRun:
    """Read and validate the input tables, score customers and write results to ``output_dir``."""
    shop = read_shop(spark, source, dialect)
    scores = (score_with_exact_density if exact_density else score_customers)(
        shop, settings
    )
    performance = evaluate_performance(scores)
    run = ScoreRun(
        scores,
        top_suspicious(scores, TOP_CUSTOMERS),
        performance if has_labels(shop.customers) else performance.filter("false"),
    )
    run_concurrently(
        spark,
        (
            partial(write_table, df, output_dir, name, file_format)
            for name, df in vars(run).items()
        ),
    )
    return run
