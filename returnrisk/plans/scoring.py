"""Queries that run the scoring jobs and build reports and metrics for analysts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from returnrisk.analytics import drift, evaluation, history, patterns, triage
from returnrisk.detectors.ensemble import (
    FLAGS,
    fit_and_score,
    score_customers,
    score_with_exact_density,
)
from returnrisk.features.customers import engineer_features
from returnrisk.jobs import cases, models, reports, rescoring
from returnrisk.jobs.scoring import run_score_job
from returnrisk.session import run_concurrently, new_work_dir
from returnrisk.sources.datasets import read_shop, read_shop_tables
from returnrisk.sources.schemas import ORDERS, PRODUCTS, RETURNS

HISTORY_END_DATE = date(2024, 7, 1)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features, three flags, score and labels without saving them."""
    return score_customers(read_shop(spark, data_dir))


def exact_density_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers with the density detector run on all customers instead of a sample."""
    return score_with_exact_density(read_shop(spark, data_dir))


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer, save the scores, top ten and accuracy, and return the scores."""
    return run_score_job(spark, data_dir, new_work_dir(spark, "scores")).scores


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score once, publish the twelve dashboard tables, and return their row counts."""
    return reports.run_report_job(spark, data_dir, new_work_dir(spark, "reports"))


def fraud_case_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ranked fraud cases and supporting records for open cases, and return the cases."""
    return cases.run_case_job(spark, data_dir, new_work_dir(spark, "cases")).cases


def customer_trust_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign trust levels from each customer's share of orders kept, discounted by fraud score."""
    shop = read_shop(spark, data_dir)
    return history.customer_trust_levels(
        score_customers(shop), shop.orders, shop.returns
    )


def score_forward_backtest(
    spark: SparkSession, data_dir: str, cutoff_date: date = HISTORY_END_DATE
) -> DataFrame:
    """Backtest how well risk levels as of ``cutoff_date`` predict returns on later orders."""
    products, orders, returns = read_shop_tables(
        spark, data_dir, PRODUCTS, ORDERS, RETURNS
    )
    _, scored = fit_and_score(
        engineer_features(products, *models.before(cutoff_date, orders, returns))
    )
    holdout_orders = orders.filter(
        f"order_date >= TIMESTAMP_NTZ '{cutoff_date.isoformat()}'"
    )
    return evaluation.forward_backtest(scored, holdout_orders, returns)


def saved_model_scoring(
    spark: SparkSession, data_dir: str, cutoff_date: date = HISTORY_END_DATE
) -> DataFrame:
    """Fit and save a model on data before ``cutoff_date``, then reload it to score current data."""
    products, orders, returns = read_shop_tables(
        spark, data_dir, PRODUCTS, ORDERS, RETURNS
    )
    model_dir = new_work_dir(spark, "model")
    models.fit_model(products, *models.before(cutoff_date, orders, returns), model_dir)
    scored = models.score_with_model(products, orders, returns, model_dir)
    return scored.select("customer_id", "total_returns", *FLAGS, "fraud_score")


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff_date: date = HISTORY_END_DATE
) -> DataFrame:
    """Measure each feature's drift since ``cutoff_date`` to indicate when to retrain a model."""
    products, orders, returns = read_shop_tables(
        spark, data_dir, PRODUCTS, ORDERS, RETURNS
    )
    baseline_features = engineer_features(
        products, *models.before(cutoff_date, orders, returns)
    )
    return drift.feature_drift(
        baseline_features, engineer_features(products, orders, returns)
    )


def rescore_and_merge(
    spark: SparkSession, data_dir: str, cutoff_date: date = HISTORY_END_DATE
) -> DataFrame:
    """Store scores as of ``cutoff_date``, merge in the latest scores, and report what changed."""
    shop = read_shop(spark, data_dir)
    orders, returns = models.before(cutoff_date, shop.orders, shop.returns)
    run_inputs = {
        str(cutoff_date): shop._replace(orders=orders, returns=returns),
        "latest": shop,
    }
    run_scores = run_concurrently(
        spark, (partial(score_customers, tables) for tables in run_inputs.values())
    )
    table = rescoring.score_table(spark, new_work_dir(spark, "score-table"))
    for run_id, scores in zip(run_inputs, run_scores):
        rescoring.merge_scores(table, scores, run_id)
    return table.read().drop("run_id")


def top_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 customers with the highest fraud scores."""
    return triage.top_suspicious(detect_anomalies(spark, data_dir))


def suspicious_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers matching the score and return-rate filters."""
    return triage.suspicious_customers(detect_anomalies(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 suspicious customers matching the filters, with risk level and label."""
    return triage.review_queue(detect_anomalies(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each customer's score, risk level, label and key metrics for lookup."""
    return reports.publish_profiles(
        detect_anomalies(spark, data_dir), new_work_dir(spark, "profiles")
    )


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs.

    Includes counts of scored customers, suspicious customers and confirmed fraudsters, and the
    mean return rate of suspicious customers.
    """
    return triage.overview_kpis(detect_anomalies(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score distribution for fraudsters, non-fraudsters and unlabelled customers."""
    return triage.score_histogram(detect_anomalies(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the five main features and the fraud score."""
    return triage.feature_correlations(detect_anomalies(spark, data_dir))


def returns_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each return with the customer's score and the product's category."""
    shop = read_shop(spark, data_dir)
    return patterns.returns_with_scores(
        score_customers(shop), shop.returns, shop.products
    )


def monthly_return_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly returns for flagged and unflagged customers."""
    return patterns.monthly_return_trend(returns_with_scores(spark, data_dir))


def seasonal_flagged_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged customers' share of returns by month of year."""
    return patterns.seasonal_flagged_share(returns_with_scores(spark, data_dir))


def flagged_returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by returns from flagged customers."""
    return patterns.flagged_returns_by_category(returns_with_scores(spark, data_dir))


def return_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time to return for flagged and unflagged customers."""
    return patterns.return_timing_summary(returns_with_scores(spark, data_dir))
