"""Score customers once and publish all tables used by the analyst dashboard."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.analytics import evaluation, history, patterns, segments, triage
from returnrisk.config import DetectorSettings, Filters
from returnrisk.detectors.ensemble import score_customers
from returnrisk.functions.columns import literal
from returnrisk.session import run_concurrently, materialize
from returnrisk.sources.datasets import Shop, Source, read_shop
from returnrisk.sources.files import CsvDialect, publish, read_published_table
from returnrisk.sources.schemas import RETURNS, require_columns

SCORES_TABLE = "scores"
PROFILES_TABLE = "customer_profiles"


def run_report_job(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    filters: Filters = Filters(),
    settings: DetectorSettings = DetectorSettings(),
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Publish the scores, build all reports from them, and return each report's row count."""
    shop = read_for_reports(spark, source, dialect)
    scored = publish(score_customers(shop, settings), output_dir, SCORES_TABLE)
    return _write_reports(scored, shop, output_dir, filters)


def rebuild_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    filters: Filters,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Rebuild the reports from the published scores with new filters, without refitting."""
    shop = read_for_reports(spark, source, dialect)
    return _write_reports(
        read_published_table(spark, output_dir, SCORES_TABLE), shop, output_dir, filters
    )


def read_for_reports(spark: SparkSession, source: Source, dialect: CsvDialect) -> Shop:
    """Read the four input tables, adding any missing optional returns columns as nulls."""
    shop = read_shop(spark, source, dialect)
    require_columns(shop.returns, RETURNS.name, ["customer_id"])
    missing_columns = (
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in RETURNS.columns.items()
        if column not in shop.returns.columns
    )
    return shop._replace(returns=shop.returns.selectExpr("*", *missing_columns))


def _write_reports(
    scored: DataFrame, shop: Shop, output_dir: str, filters: Filters
) -> DataFrame:
    scored_returns = materialize(
        patterns.returns_with_scores(
            scored, shop.returns, shop.products, filters
        ).select("return_date", "days_to_return", "category", "is_flagged")
    )
    report_builders = {
        "return_timing_summary": partial(
            patterns.return_timing_summary, scored_returns
        ),
        "return_timeline": partial(history.return_timeline, shop.returns),
        "return_reason_counts": partial(history.return_reason_counts, shop.returns),
        "return_rate_by_fraud_type": partial(
            segments.return_rate_by_fraud_type, scored
        ),
        "flagged_returns_by_category": partial(
            patterns.flagged_returns_by_category, scored_returns
        ),
        "monthly_return_trend": partial(patterns.monthly_return_trend, scored_returns),
        "feature_correlations": partial(triage.feature_correlations, scored),
        "evaluate_performance": partial(
            evaluation.evaluate_performance, scored, filters
        ),
        "score_histogram": partial(triage.score_histogram, scored),
        "overview_kpis": partial(triage.overview_kpis, scored, filters),
        "review_queue": partial(triage.review_queue, scored, filters),
        PROFILES_TABLE: partial(_sorted_profiles, scored),
    }

    def write_report(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        published = publish(build(), output_dir, name)
        return published.selectExpr(
            f"{literal(name)} AS report", "count(*) AS row_count"
        )

    write_tasks = (
        partial(write_report, name, build) for name, build in report_builders.items()
    )
    return reduce(DataFrame.union, run_concurrently(scored.sparkSession, write_tasks))


def _sorted_profiles(scored: DataFrame) -> DataFrame:
    """Return customer profiles sorted by id, so a point lookup reads only one row group."""
    return triage.customer_profiles(scored).orderBy("customer_id")


def publish_profiles(scored: DataFrame, output_dir: str) -> DataFrame:
    """Publish only the customer profiles, and return them."""
    return publish(_sorted_profiles(scored), output_dir, PROFILES_TABLE)


def look_up_profile(
    spark: SparkSession, output_dir: str, customer_id: str
) -> DataFrame:
    """Return a customer's published profile, or an empty DataFrame if the id is unknown."""
    return read_published_table(spark, output_dir, PROFILES_TABLE).filter(
        F.col("customer_id") == customer_id
    )
