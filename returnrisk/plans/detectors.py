"""Queries that run a single detector. None of them unflags customers who have no returns."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.analytics import triage
from returnrisk.config import DetectorSettings
from returnrisk.detectors import (
    autoencoder,
    classifier,
    density,
    density_sample,
    isolation,
    zscore,
)
from returnrisk.features.counters import FEATURES
from returnrisk.features.scaling import materialize_and_fit_scaler
from returnrisk.operators import sampling
from returnrisk.plans.features import (
    FEATURE_VALUES_SQL,
    STANDARDIZE_FEATURES_SQL,
    engineer_features,
    labelled_features,
)
from returnrisk.session import materialize


def _load_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    features, scaler = materialize_and_fit_scaler(engineer_features(spark, folder))
    return scaler.vectors(features)


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag customers more than three standard deviations from the mean on any feature."""
    return zscore.zscore_outliers(
        *materialize_and_fit_scaler(engineer_features(spark, folder))
    )


ZSCORE_OUTLIERS_SQL = f"""
SELECT customer_id, max(size) AS max_z, (count(*) FILTER (size > 3))::INT AS outlying_features,
       max(size) > 3 AS statistical_anomaly
FROM (SELECT *, abs((value - mean) / (deviation + 1e-10)) AS size FROM ({FEATURE_VALUES_SQL}))
GROUP BY customer_id
"""


def risk_factor_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three features by absolute z-score for each customer with returns."""
    return triage.risk_factor_breakdown(
        *materialize_and_fit_scaler(engineer_features(spark, folder))
    )


RISK_FACTOR_BREAKDOWN_SQL = f"""
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY round(abs(z), 6) DESC, feature))::INT
           AS position,
       feature, value, z
FROM ({FEATURE_VALUES_SQL}) WHERE has_returns QUALIFY position <= 3
"""


def isolation_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Score all customers with an isolation forest and flag the most anomalous 10%."""
    return isolation.isolation_outliers(
        *materialize_and_fit_scaler(engineer_features(spark, folder))
    )


def radius_neighbor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each customer's neighbors within a fixed radius in standardized feature space."""
    return density.radius_neighbor_counts(_load_feature_vectors(spark, folder))


# All-pairs self-join, feasible only for small test tables.
_CLOSE_PAIRS_SQL = f"""
scaled AS MATERIALIZED ({STANDARDIZE_FEATURES_SQL}),
pairs AS MATERIALIZED (
    SELECT a.customer_id, b.customer_id AS other FROM scaled a JOIN scaled b
    ON {" + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in FEATURES)} <= 0.25
)
"""
RADIUS_NEIGHBOR_COUNTS_SQL = f"""
WITH {_CLOSE_PAIRS_SQL} SELECT customer_id, count(*) AS neighbors FROM pairs GROUP BY customer_id
"""


def dbscan_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Run exact DBSCAN on all customers and flag the noise points."""
    return density.dbscan_outliers(_load_feature_vectors(spark, folder))


DBSCAN_OUTLIERS_SQL = f"""
WITH {_CLOSE_PAIRS_SQL},
cores AS (SELECT customer_id AS other, true AS is_core FROM pairs GROUP BY 1 HAVING count(*) >= 5)
SELECT customer_id,
       CASE WHEN count(*) >= 5 THEN 'core' WHEN bool_or(is_core) THEN 'border' ELSE 'noise' END
           AS role,
       role = 'noise' AS dbscan_anomaly
FROM pairs LEFT JOIN cores USING (other) GROUP BY customer_id
"""


def dbscan_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Segment customers into DBSCAN clusters of similar behaviour."""
    return density.dbscan_clusters(_load_feature_vectors(spark, folder))


def fixed_size_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features of the customer sample used to fit the density detector."""
    features = materialize(engineer_features(spark, folder))
    settings = DetectorSettings()
    return sampling.fixed_size_sample(
        features, "customer_id", settings.sample_size, settings.seed
    )


def dbscan_sampled_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Run DBSCAN on a sample and assign each customer the flag of its nearest sampled neighbor."""
    return density_sample.dbscan_sampled_outliers(
        *materialize_and_fit_scaler(engineer_features(spark, folder))
    )


def approx_nearest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each customer's five nearest neighbors, for comparing cases."""
    return density.nearest_customers(_load_feature_vectors(spark, folder))


def autoencoder_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Train an autoencoder and flag the 10% of customers with the highest reconstruction error."""
    return autoencoder.autoencoder_outliers(
        *materialize_and_fit_scaler(engineer_features(spark, folder))
    )


def fraud_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each customer's fraud probability with a model trained on other customers' labels."""
    return classifier.fraud_classifier(labelled_features(spark, folder))
