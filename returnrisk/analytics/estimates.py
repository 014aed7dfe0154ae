"""Single-pass approximations using mergeable sketches. Shuffle size is independent of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from returnrisk.features.facts import with_category
from returnrisk.features.scaling import unpivot_features
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.dates import month


def _percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Return (keys, percent, row count, estimate), with rank error up to about 1 / ``accuracy``."""
    fractions = literal([percent / 100 for percent in percents])
    sketches = df.groupBy(*keys).agg(
        *named_columns(
            n="count(*)",
            found=f"percentile_approx({value_col}, {fractions}, {accuracy})",
        )
    )
    return sketches.selectExpr(
        "*", "posexplode(found) AS (index, estimate)"
    ).selectExpr(*keys, f"{literal(tuple(percents))}[index]", "n", "estimate")


def approx_feature_quantiles(
    features: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Compute approximate percentiles for each feature."""
    estimates = _percentiles(
        unpivot_features(features), ["feature"], "value", percents, accuracy
    )
    return estimates.toDF("feature", "percent", "customers", "value")


def _returns_with_month_and_category(
    products: DataFrame, returns: DataFrame
) -> DataFrame:
    dated_returns = with_category(returns.filter("return_date IS NOT NULL"), products)
    return dated_returns.selectExpr("*", f"{month('return_date')} AS month")


def approx_return_day_quantiles(
    products: DataFrame,
    returns: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 95),
    accuracy: int = 1_000,
) -> DataFrame:
    """Compute approximate percentiles of ``days_to_return`` per category and month."""
    enriched = _returns_with_month_and_category(
        products, returns.dropna(subset="days_to_return")
    )
    estimates = _percentiles(
        enriched, ["category", "month"], "days_to_return", percents, accuracy
    )
    return estimates.toDF("category", "month", "percent", "return_count", "days")


def approx_distinct_returners(
    products: DataFrame, returns: DataFrame, relative_error: float = 0.015
) -> DataFrame:
    """Estimate distinct customers with returns by month and category, with subtotals and total."""
    enriched = _returns_with_month_and_category(
        products, returns.filter("customer_id IS NOT NULL")
    )
    cubed = enriched.cube("month", "category").agg(
        *named_columns(
            grain="array('month_category', 'month', 'category', 'total')[int(grouping_id())]",
            return_count="count(*)",
            returners=f"approx_count_distinct(customer_id, {literal(relative_error)})",
        )
    )
    return cubed.fillna("all", ["month", "category"]).select(
        "grain", "month", "category", "return_count", "returners"
    )
