"""Feature means, standard deviations and z-score standardization."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.features.counters import FEATURES
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.numeric import stable_sum
from returnrisk.operators.sampling import fixed_size_sample
from returnrisk.session import materialize
from returnrisk.sources.schemas import InputError


def unpivot_features(
    features: DataFrame, *id_columns: str, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot to long format: ``id_columns`` plus one (feature, value) row per feature."""
    stack_args = ", ".join(f"{literal(name)}, double({name})" for name in names)
    return features.selectExpr(
        *id_columns, f"stack({len(names)}, {stack_args}) AS (feature, value)"
    )


def feature_moments(features: DataFrame, names: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the customer count, mean and population standard deviation of each feature.

    Scans ``features`` twice. Both sums are independent of row order. A feature whose values differ
    only by floating-point error is treated as constant, since scaling would amplify that error to
    whole standard deviations.
    """
    unpivoted = unpivot_features(features, names=names)
    value_range = "max(value) - min(value)"
    is_constant = f"{value_range} <= 1e-14 * least(abs(min(value)), abs(max(value)))"
    feature_stats = unpivoted.groupBy("feature").agg(
        *named_columns(
            mean=f"if({is_constant}, min(value), {stable_sum('value')} / count(*))",
            unit=f"if({is_constant}, NULL, ({value_range}) / 1024)",
        )
    )
    squared_deviations = unpivoted.join(
        F.broadcast(feature_stats), "feature"
    ).selectExpr("*", "((value - mean) / unit) * ((value - mean) / unit) AS square")
    return squared_deviations.groupBy("feature").agg(
        *named_columns(
            customers="count(*)",
            mean="min(mean)",
            deviation=f"coalesce(min(unit) * sqrt({stable_sum('square')} / count(*)), 0D)",
        )
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Fitted means and standard deviations of the features, in the order of ``names``."""

    names: list[str]
    means: list[float]
    deviations: list[float]
    customers: int

    @classmethod
    def fit(cls, features: DataFrame, names: Sequence[str] = FEATURES) -> Self:
        """Fit the scaler on a materialized feature table."""
        moments_by_feature = {
            row.feature: row for row in feature_moments(features, names).collect()
        }
        if not moments_by_feature:
            return cls(list(names), [0.0] * len(names), [0.0] * len(names), 0)
        rows = [moments_by_feature[name] for name in names]
        for row in rows:
            if not math.isfinite(row.mean):
                raise InputError(
                    f"Feature '{row.feature}' is infinite for some customer"
                )
        means = [row.mean for row in rows]
        deviations = [row.deviation for row in rows]
        return cls(list(names), means, deviations, rows[0].customers)

    def standardized(self) -> dict[str, str]:
        """Return a z-score expression per feature, dividing by 1 for constant features."""
        return {
            name: f"({name} - {literal(mean)}) / {literal(deviation or 1.0)}"
            for name, mean, deviation in zip(self.names, self.means, self.deviations)
        }

    def vector(self) -> str:
        """Return an array expression of all standardized features."""
        return f"array({', '.join(self.standardized().values())})"

    def vectors(self, features: DataFrame, *extra_columns: str) -> DataFrame:
        """Select ``customer_id``, ``extra_columns`` and the standardized ``vector``."""
        return features.selectExpr(
            "customer_id", *extra_columns, f"{self.vector()} AS vector"
        )

    def draw(self, features: DataFrame, size: int, seed: int) -> pa.Table:
        """Sample and collect up to ``size`` vectors from the fitted table, in random order."""
        vectors = self.vectors(features)
        return fixed_size_sample(
            vectors, "customer_id", size, seed, self.customers
        ).toArrow()


def materialize_and_fit_scaler(
    features: DataFrame, names: Sequence[str] = FEATURES
) -> tuple[DataFrame, FeatureScaler]:
    """Materialize the feature table and fit a scaler on it, the first step of every detector."""
    features = materialize(features)
    return features, FeatureScaler.fit(features, names)


def standardize_features(features: DataFrame, scaler: FeatureScaler) -> DataFrame:
    """Standardize every feature, keeping its column name."""
    return features.select("customer_id", *named_columns(**scaler.standardized()))
