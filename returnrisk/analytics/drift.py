"""Feature drift between a model's training data and current data."""

from pyspark.sql import DataFrame

from returnrisk.features.scaling import unpivot_features
from returnrisk.functions.columns import named_columns
from returnrisk.operators.running import with_running_totals


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two feature tables by per-feature means and exact Kolmogorov-Smirnov ``distance``.

    The distance is the maximum absolute difference between the empirical CDFs: 0 for identical
    distributions and 1 for non-overlapping ones. It is null if either table is empty.
    """
    combined = baseline.selectExpr("*", "true AS is_past").unionByName(
        current.selectExpr("*", "false AS is_past")
    )
    counts = (
        unpivot_features(combined, "is_past")
        .groupBy("feature", *named_columns(value="round(value, 8)"))
        .agg(*named_columns(old="count_if(is_past)", new="count_if(NOT is_past)"))
    )
    cdf_diff = "try_divide(old_before + old, old_total) - try_divide(new_before + new, new_total)"
    return (
        with_running_totals(counts, ["feature"], ["value"], ["old", "new"])
        .groupBy("feature")
        .agg(
            *named_columns(
                past_mean="try_divide(sum(value * old), sum(old))",
                current_mean="try_divide(sum(value * new), sum(new))",
                distance=f"max(abs({cdf_diff}))",
            )
        )
    )
