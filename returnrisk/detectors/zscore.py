"""Z-score detector: flags customers with any feature too many standard deviations from its mean."""

from pyspark.sql import DataFrame

from returnrisk.config import DetectorSettings
from returnrisk.features.scaling import FeatureScaler
from returnrisk.functions.columns import literal, named_columns

# Added to every standard deviation so that a constant feature never flags a customer.
STDDEV_EPSILON = 1e-10


def _abs_z_scores(scale: FeatureScaler) -> list[str]:
    return [
        f"abs(({name} - {literal(mean)}) / {literal(stddev + STDDEV_EPSILON)})"
        for name, mean, stddev in zip(scale.names, scale.means, scale.deviations)
    ]


def max_z(scale: FeatureScaler) -> str:
    """Return a SQL expression for a customer's largest absolute z-score."""
    return f"greatest(0D, {', '.join(_abs_z_scores(scale))})"


def is_zscore_outlier(scale: FeatureScaler, settings: DetectorSettings) -> str:
    """Return a SQL predicate that is true if any absolute z-score strictly exceeds ``z_limit``."""
    return f"({max_z(scale)} > {literal(float(settings.z_limit))})"


def zscore_outliers(
    features: DataFrame,
    scale: FeatureScaler,
    settings: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Return each customer's largest absolute z-score, outlying feature count and anomaly flag."""
    outlier_indicators = (
        f"int({z} > {literal(float(settings.z_limit))})" for z in _abs_z_scores(scale)
    )
    return features.select(
        "customer_id",
        *named_columns(
            max_z=max_z(scale),
            outlying_features=" + ".join(outlier_indicators),
            statistical_anomaly=is_zscore_outlier(scale, settings),
        ),
    )
