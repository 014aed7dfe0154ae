"""Check that sketch-based approximations stay within their error bounds of the exact values."""

import math

import numpy as np
import pandas as pd
import pytest

from returnrisk.analytics import estimates
from returnrisk.features.counters import FEATURES
from returnrisk.session import materialize
from returnrisk.sources.datasets import read_shop
from tests.helpers import assert_rows_equal, get_data_dir


def assert_within_rank_error(
    estimate: float, values: pd.Series, percentile: int, rank_error: float
) -> None:
    sorted_values = np.sort(values)
    count = len(values)
    quantile = percentile / 100
    rank_bounds = [
        math.floor((quantile - rank_error) * count),
        math.ceil((quantile + rank_error) * count) + 1,
    ]
    low, high = sorted_values[np.clip(rank_bounds, 1, count) - 1]
    assert low <= estimate <= high


@pytest.fixture(scope="module")
def large_shop(spark):
    return read_shop(spark, get_data_dir("sf0.1"))


@pytest.fixture(scope="module")
def dated(large_shop) -> pd.DataFrame:
    returns_pdf = large_shop.returns.dropna(subset="return_date").toPandas()
    category_by_product = (
        large_shop.products.toPandas().set_index("product_id").category
    )
    return returns_pdf.assign(
        category=returns_pdf.product_id.map(category_by_product).fillna("unknown"),
        month=returns_pdf.return_date.dt.strftime("%Y-%m"),
    )


def test_feature_quantiles_within_rank_error_across_many_partitions(spark):
    feature_exprs = [
        f"floor(exp(randn({seed}) * 3)) AS {name}" for seed, name in enumerate(FEATURES)
    ]
    features_df = materialize(spark.range(0, 100_000, 1, 40).selectExpr(*feature_exprs))
    rows = estimates.approx_feature_quantiles(features_df).collect()
    features_pdf = features_df.toPandas()
    assert len(rows) == 75
    for row in rows:
        assert row.customers == 100_000
        assert_within_rank_error(
            row.value, features_pdf[row.feature], row.percent, 0.001
        )


def test_return_day_quantiles_within_rank_error(large_shop, dated):
    rows = estimates.approx_return_day_quantiles(
        large_shop.products, large_shop.returns
    ).collect()
    groups = dict(
        list(dated.dropna(subset="days_to_return").groupby(["category", "month"]))
    )
    assert len(rows) == 4 * len(groups)
    for row in rows:
        days = groups[row.category, row.month].days_to_return
        assert row.return_count == len(days)
        assert_within_rank_error(row.days, days, row.percent, 0.01)


def test_distinct_returners_are_within_tolerance_and_ignore_duplicates(
    large_shop, dated
):
    returns_pdf = dated.dropna(subset="customer_id")
    all_grains_pdf = pd.concat(
        [
            returns_pdf.assign(grain="month_category"),
            returns_pdf.assign(grain="month", category="all"),
            returns_pdf.assign(grain="category", month="all"),
            returns_pdf.assign(grain="total", month="all", category="all"),
        ]
    )
    group_keys = ["grain", "month", "category"]
    exact_pdf = all_grains_pdf.groupby(group_keys).customer_id.agg(["size", "nunique"])
    result_df = estimates.approx_distinct_returners(
        large_shop.products, large_shop.returns
    )
    result_pdf = result_df.toPandas().set_index(group_keys).sort_index()
    assert result_pdf.return_count.equals(exact_pdf["size"])
    normalized_errors = (
        result_pdf.returners - exact_pdf["nunique"]
    ).abs() / np.maximum(0.05 * exact_pdf["nunique"], 2)
    assert (normalized_errors <= 1).mean() >= 0.99 and normalized_errors.max() <= 2

    duplicated_df = large_shop.returns.union(large_shop.returns).repartition(5)
    duplicated_result_df = estimates.approx_distinct_returners(
        large_shop.products, duplicated_df
    )
    assert_rows_equal(
        duplicated_result_df.drop("return_count"), result_df.drop("return_count")
    )
