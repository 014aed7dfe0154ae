"""Tests that synthetic shop data and injected returns match their configured rules and rates."""

import numpy as np
import pandas as pd
import pytest

from returnrisk.analytics.quality import dataset_integrity_audit
from returnrisk.labelled import planting
from returnrisk.labelled.synthetic import CATEGORIES, SyntheticSpec, synthetic_shop
from returnrisk.plans.evaluation import injected_returns_backtest
from returnrisk.session import materialize
from returnrisk.sources.datasets import Shop, read_shop
from returnrisk.sources.schemas import SHOP_TABLES
from tests.helpers import assert_rows_equal, get_data_dir

SPEC = SyntheticSpec(customers=4_000, orders=60_000, fraud_ratio=0.3)


def assert_rate(outcomes: pd.Series, probability) -> None:
    """Assert that the observed count is within five standard errors of the expected count."""
    probability = np.broadcast_to(probability, len(outcomes))
    assert abs(outcomes.sum() - probability.sum()) <= 5 * np.sqrt(
        (probability * (1 - probability)).sum()
    )


def assert_uniform(values: pd.Series, expected_values) -> None:
    assert set(values) == set(expected_values)
    for value in expected_values:
        assert_rate(values == value, 1 / len(expected_values))


@pytest.fixture(scope="module")
def synthetic(spark) -> Shop:
    return Shop(*map(materialize, synthetic_shop(spark, SPEC)))


@pytest.fixture(scope="module")
def sales(synthetic) -> pd.DataFrame:
    """Join each order to its customer, product and return, if any."""
    customers, products, orders, returns = (df.toPandas() for df in synthetic)
    joined = orders.merge(customers).merge(products).merge(returns, how="left")
    return joined.fillna({"fraud_type": "honest"})


def test_synthetic_tables_match_schemas_and_pass_integrity_checks(synthetic, sales):
    assert [df.dtypes for df in synthetic] == [
        list(t.columns.items()) for t in SHOP_TABLES
    ]
    assert [df.count() for df in synthetic[:3]] == [4_000, 500, 60_000] and len(
        sales
    ) == 60_000
    assert dataset_integrity_audit(synthetic).where("failing_rows > 0").isEmpty()
    assert np.allclose(sales.total_amount, sales.price * sales.quantity)
    assert sales.order_date.between("2024-01-01", "2025-01-01").all()
    assert_uniform((sales.delivery_date - sales.order_date).dt.days, range(1, 7))
    assert_uniform(sales.quantity, (1, 2, 3))


def test_synthetic_customer_and_product_distributions(synthetic):
    customers = synthetic.customers.toPandas()
    products = synthetic.products.toPandas()
    assert_rate(customers.is_fraudster, SPEC.fraud_ratio)
    assert customers.fraud_type.notna().equals(customers.is_fraudster)
    assert_uniform(customers.fraud_type.dropna(), planting.FRAUD_TYPES)
    assert_uniform(products.category, CATEGORIES)
    assert products.price.between(10, 500).all()
    assert set(products.category[products.base_return_rate == 0.15]) == {
        "Fashion",
        "Jewelry",
    }


LEGITIMATE_RETURN_REASONS = set(planting.RETURN_REASONS) - set(
    planting.FRAUD_ONLY_REASONS
)


@pytest.mark.parametrize(
    ("fraud_type", "factor", "days", "reasons", "rejected"),
    [
        ("honest", 1, None, LEGITIMATE_RETURN_REASONS, 0),
        ("wardrobing", 2.5, range(25, 31), planting.WARDROBING_REASONS, 0.3),
        ("empty_box", 2.5, range(1, 15), ["Empty box received"], 0.3),
        ("excessive_returner", 4, range(1, 15), planting.RETURN_REASONS, 0.3),
        ("fake_tracking", 1, range(1, 15), planting.RETURN_REASONS, 0.3),
    ],
)
def test_injected_returns_match_fraud_patterns(
    sales, fraud_type, factor, days, reasons, rejected
):
    cohort_sales = sales[sales.fraud_type == fraud_type]
    assert_rate(cohort_sales.return_id.notna(), factor * cohort_sales.base_return_rate)
    returns = cohort_sales.dropna(subset="return_id")
    if days:
        assert_uniform(returns.days_to_return, days)
    else:
        assert returns.days_to_return.mean() == pytest.approx(
            7, abs=35 / len(returns) ** 0.5
        )
    elapsed = returns.return_date - returns.delivery_date
    assert (elapsed.dt.days == returns.days_to_return // 1).all()
    assert_uniform(returns.return_reason, reasons)
    is_rejected = returns.return_status == "Rejected"
    assert_rate(is_rejected, rejected)
    refund_ratio = returns.refund_amount / returns.total_amount
    assert np.where(is_rejected, refund_ratio == 0, refund_ratio.between(0.8, 1)).all()
    assert_rate(returns.tracking_id.isna(), 0.1)
    assert returns.tracking_id.dropna().is_unique


def test_inject_returns_ignores_row_order_and_skips_incomplete_orders(
    spark, messy_folder
):
    tables = read_shop(spark, messy_folder)[:3]
    injected = materialize(planting.inject_returns(*tables))
    assert_rows_equal(
        planting.inject_returns(*(df.repartition(5) for df in tables)), injected
    )
    assert injected.count() == injected.select("order_id").distinct().count() > 1_000
    propensities = planting.return_propensity(*tables).join(tables[2], "order_id")
    incomplete_orders = propensities.where(
        "return_probability IS NULL OR delivery_date IS NULL"
    )
    assert injected.join(incomplete_orders, "order_id").isEmpty()


def test_detectors_flag_injected_fraud_patterns(spark):
    actual = injected_returns_backtest(spark, get_data_dir("sf0.1")).toPandas()
    flag_rates = actual.set_index("label_status").flagged_share
    assert (
        flag_rates[["wardrobing", "empty_box", "excessive_returner"]]
        > 1.5 * flag_rates["No"]
    ).all()
