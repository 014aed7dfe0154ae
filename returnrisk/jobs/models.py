"""Fit and save the detectors, then score new data without refitting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from returnrisk.config import DetectorSettings
from returnrisk.detectors.ensemble import RiskModel, fit_and_score
from returnrisk.features.customers import engineer_features
from returnrisk.features.products import product_profiles
from returnrisk.sources.keyed_table import VersionLog


def before(
    cutoff_date: date, orders: DataFrame, returns: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter orders and returns to those before ``cutoff_date``, dropping rows with null dates."""
    cutoff_ts = f"TIMESTAMP_NTZ '{cutoff_date.isoformat()}'"
    return orders.filter(f"order_date < {cutoff_ts}"), returns.filter(
        f"return_date < {cutoff_ts}"
    )


def fit_model(
    products: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    model_dir: str,
    settings: DetectorSettings = DetectorSettings(),
) -> RiskModel:
    """Fit the three detectors and save them as the latest model version in ``model_dir``."""
    model, _ = fit_and_score(engineer_features(products, orders, returns), settings)
    model.save(orders.sparkSession, model_dir)
    return model


def score_with_model(
    products: DataFrame, orders: DataFrame, returns: DataFrame, model_dir: str
) -> DataFrame:
    """Compute features from the given data and append the saved model's flags and score."""
    model = RiskModel.load(orders.sparkSession, model_dir)
    return model.score(engineer_features(products, orders, returns))


def _profile_log(spark: SparkSession, model_dir: str) -> VersionLog:
    return VersionLog(spark, f"{model_dir}/product_profiles")


def save_product_profiles(
    products: DataFrame, orders: DataFrame, returns: DataFrame, model_dir: str
) -> None:
    """Save product price flags and return statistics alongside a model for streaming scoring."""
    version_log = _profile_log(orders.sparkSession, model_dir)
    version_log.write(
        product_profiles(products, orders, returns),
        max(version_log.versions(), default=-1) + 1,
    )


def load_product_profiles(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the latest version of the product profiles from ``model_dir``."""
    version_log = _profile_log(spark, model_dir)
    return version_log.read(version_log.versions()[-1:]).drop("version")
