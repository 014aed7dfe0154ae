"""Queries that evaluate the detectors against known labels and injected synthetic fraud."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.analytics import evaluation
from returnrisk.detectors.ensemble import score_customers
from returnrisk.features.scaling import materialize_and_fit_scaler
from returnrisk.labelled import planting
from returnrisk.plans.detectors import ZSCORE_OUTLIERS_SQL
from returnrisk.plans.features import (
    FEATURE_VALUES_SQL,
    LABELLED_FEATURES_SQL,
    labelled_features,
)
from returnrisk.plans.scoring import detect_anomalies
from returnrisk.session import new_work_dir
from returnrisk.sources.datasets import Shop, read_shop_tables
from returnrisk.sources.files import publish, write_table
from returnrisk.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, RETURNS


def evaluate_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Publish confusion matrices and metrics for each detector and the ensemble score.

    Writes wide- and long-format tables and returns the wide one.
    """
    output_dir = new_work_dir(spark, "evaluation")
    metrics_df = evaluation.evaluate_performance(detect_anomalies(spark, folder))
    metrics_df = publish(metrics_df, output_dir, "performance")
    write_table(evaluation.metrics_long(metrics_df), output_dir, "metrics_long")
    return metrics_df


def metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision, recall and F1 for the four methods as 12 (method, metric, score) rows."""
    return evaluation.metrics_long(
        evaluation.evaluate_performance(detect_anomalies(spark, folder))
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ensemble score's ROC curve, its AUC and the threshold that maximizes F1."""
    return evaluation.roc_curve(detect_anomalies(spark, folder))


def threshold_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute alert volume and accuracy over a grid of score and return-rate thresholds."""
    return evaluation.threshold_grid(detect_anomalies(spark, folder))


def detector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize agreement among the three detectors, including fraudsters only one detects."""
    return evaluation.detector_agreement(detect_anomalies(spark, folder))


def feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's AUC for separating labelled fraudsters from non-fraudsters."""
    return evaluation.feature_auc(labelled_features(spark, folder))


FEATURE_AUC_SQL = f"""
SELECT feature, count(*) FILTER (is_fraudster) AS fraudsters,
       count(*) FILTER (NOT is_fraudster) AS non_fraudsters,
       (sum(mid_rank) FILTER (is_fraudster) - fraudsters * (fraudsters + 1) / 2)
           / nullif(fraudsters * non_fraudsters, 0) AS auc
FROM (
    SELECT feature, is_fraudster, rank() OVER (PARTITION BY feature ORDER BY round(value, 8))
               + (count(*) OVER (PARTITION BY feature, round(value, 8)) - 1) / 2 AS mid_rank
    FROM ({FEATURE_VALUES_SQL}) JOIN shop_customers USING (customer_id)
    WHERE is_fraudster IS NOT NULL
) GROUP BY feature
"""


def zscore_cutoff_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute alert volume and accuracy of the z-score detector at cutoffs 1 to 6."""
    return evaluation.zscore_cutoff_sweep(
        *materialize_and_fit_scaler(labelled_features(spark, folder))
    )


ZSCORE_CUTOFF_SWEEP_SQL = f"""
SELECT cutoff, count(*) FILTER (hit) AS flagged, count(*) FILTER (hit AND is_fraudster) AS tp,
       count(*) FILTER (hit AND NOT is_fraudster) AS fp,
       count(*) FILTER (NOT hit AND is_fraudster) AS fn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (
    SELECT *, total_returns > 0 AND max_z > cutoff AS hit FROM (
        SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS cutoff
        FROM ({LABELLED_FEATURES_SQL}) JOIN ({ZSCORE_OUTLIERS_SQL}) USING (customer_id)
    )
) GROUP BY cutoff
"""


def dbscan_radius_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure noise and accuracy of exact DBSCAN at radii 0.25, 0.5, 1 and 2."""
    features, scaler = materialize_and_fit_scaler(labelled_features(spark, folder))
    return evaluation.dbscan_radius_sweep(
        scaler.vectors(features, "total_returns", "is_fraudster")
    )


def return_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's return probability from its product and its customer's fraud type."""
    return planting.return_propensity(
        *read_shop_tables(spark, folder, CUSTOMERS, PRODUCTS, ORDERS)
    )


RETURN_PROPENSITY_SQL = """
SELECT DISTINCT order_id, customer_id, product_id,
       CASE WHEN base IS NULL THEN NULL
            WHEN is_fraudster AND fraud_type = 'excessive_returner' THEN least(0.8, 4 * base)
            WHEN is_fraudster AND fraud_type IN ('wardrobing', 'empty_box')
                THEN least(0.6, 2.5 * base)
            ELSE base END AS return_probability
FROM shop_orders
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN (SELECT product_id, base_return_rate AS base FROM shop_products WHERE NOT isnan(base))
    USING (product_id)
"""


def _build_shop_with_injected_returns(spark: SparkSession, folder: str) -> Shop:
    tables = read_shop_tables(spark, folder, CUSTOMERS, PRODUCTS, ORDERS)
    injected_returns = planting.inject_returns(*tables)
    return Shop(
        *tables, publish(injected_returns, new_work_dir(spark, "planted"), RETURNS.name)
    )


def inject_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Generate and publish synthetic returns with known fraud patterns for the shop's orders."""
    return _build_shop_with_injected_returns(spark, folder).returns


def injected_returns_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Report detections per injected fraud pattern and false positives on legitimate customers."""
    return evaluation.flags_by_label(
        score_customers(_build_shop_with_injected_returns(spark, folder))
    )
