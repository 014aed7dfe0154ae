"""Report tests with hand-computed results, covering ties, NaN, duplicates and boundary values."""

from datetime import datetime

import pytest

from returnrisk.analytics import (
    evaluation,
    history,
    policies,
    quality,
    reasons,
    rings,
    segments,
    triage,
)
from returnrisk.features import facts
from returnrisk.features.counters import FEATURES
from returnrisk.features.scaling import FeatureScaler
from returnrisk.ingest import marketplace
from returnrisk.sources import schemas
from returnrisk.sources.datasets import Shop
from returnrisk.sources.schemas import (
    CUSTOMERS,
    ORDERS,
    POLICY_RULES,
    PRODUCTS,
    RETURNS,
)
from tests.helpers import NAN, assert_rows_equal, table

EMPTY_BOX_REASON = "Empty box received"


@pytest.fixture(scope="module")
def tiny(spark) -> Shop:
    """Build a small shop dataset with edge cases.

    Product Q is priced exactly at the expensive-item threshold. Order O1 and its first return
    are duplicated.
    """
    customers = table(
        spark,
        CUSTOMERS,
        "customer_id location ip_address is_fraudster",
        ("A", " New  York", "1.1.1.1", True),
        ("B", "new york", " 1.1.1.1 ", False),
        ("C", " ", "", None),
        ("D", None, "", True),
    )
    products = table(
        spark,
        PRODUCTS,
        "product_id category price base_return_rate",
        ("P", "Toys", 10, 0.1),
        ("Q", "Gems", 50, 0.5),
        ("R", "Gems", 50, 1),
        ("S", None, NAN, NAN),
    )
    orders = table(
        spark,
        ORDERS,
        "order_id customer_id product_id total_amount order_date shipping_address",
        *[("O1", "A", "Q", 50, "2024-01-01 12:00", "1 Main\nSt")] * 2,
        ("O2", "A", "Q", NAN, "2024-01-05", None),
        ("O3", "B", "P", 10, None, "2 Side St"),
        ("O4", "C", "R", 50, "2024-01-02", None),
        ("O5", None, "S", 5, "2024-01-02", None),
    )
    returns = table(
        spark,
        RETURNS,
        "order_id customer_id product_id return_status return_reason refund_amount days_to_return"
        " return_date return_address",
        *[
            (
                "O1",
                "A",
                "Q",
                "Approved",
                EMPTY_BOX_REASON,
                40,
                25,
                "2024-01-03 11:59",
                "1 main st",
            )
        ]
        * 2,
        (
            "O1",
            "B",
            "Q",
            "Rejected",
            EMPTY_BOX_REASON,
            NAN,
            7,
            "2024-01-01 11:00",
            " 1  MAIN St",
        ),
        (
            "O3",
            "B",
            "P",
            "Approved",
            "empty box, BOX",
            10,
            7,
            "2024-01-09",
            "2 side st",
        ),
        ("O4", "C", "R", "Approved", None, NAN, NAN, None, ""),
        ("O9", "B", "X", "Approved", EMPTY_BOX_REASON, 3, 7.5, None, ""),
    )
    return Shop(customers, products, orders, returns)


@pytest.fixture(scope="module")
def figures(spark):
    rows = [
        ("A", 4, 3, 40.0, 0.75, 0.0),
        ("B", 2, 1, 10.0, 0.5, 1 / 3),
        ("C", 1, 0, 0.0, 0.0, 1.0),
    ]
    columns = (
        "customer_id total_orders total_returns total_refunded return_rate fraud_score"
    )
    return spark.createDataFrame(rows, columns.split())


def test_dataset_summary(tiny):
    assert_rows_equal(quality.dataset_summary(tiny), [(4, 4, 6, 6, 1.0, 2)])


def test_facts_join_preserves_duplicates_and_order_customer_id(tiny):
    actual = facts.order_return_facts(*tiny[1:])
    assert_rows_equal(
        actual.select(
            "order_id", "customer_id", "customer_id_return", "refund_amount", "price"
        ),
        [
            *[("O1", "A", "A", 40.0, 50.0)] * 4,
            *[("O1", "A", "B", None, 50.0)] * 2,
            ("O2", "A", None, None, 50.0),
            ("O3", "B", "B", 10.0, 10.0),
            ("O4", "C", "C", None, 50.0),
            ("O5", None, None, None, None),
        ],
    )


def test_days_to_return_floors_positive_and_negative_intervals(tiny):
    actual = facts.derive_days_to_return(tiny.orders, tiny.returns)
    assert_rows_equal(
        actual.select("order_id", "return_date", "days_to_return").distinct(),
        [
            ("O1", datetime(2024, 1, 3, 11, 59), 1),
            ("O1", datetime(2024, 1, 1, 11), -1),
            ("O3", datetime(2024, 1, 9), None),
            ("O4", None, None),
        ],
    )


def test_category_return_rates(tiny):
    assert_rows_equal(
        segments.category_return_rates(*tiny[1:]),
        [
            ("Gems", 3, 2, 2 / 3, 100.0, 40.0),
            ("Toys", 1, 1, 1.0, 10.0, 10.0),
            ("unknown", 1, 0, 0.0, 5.0, 0.0),
        ],
    )


def test_location_return_rates_group_by_normalized_location(tiny, figures):
    assert_rows_equal(
        segments.location_return_rates(figures, tiny.customers),
        [("new york", 2, 1, 6, 4, 50.0, 2 / 3), ("unknown", 1, 0, 1, 0, 0.0, 0.0)],
    )


@pytest.mark.parametrize(("tied", "cutoff", "above"), [(9, 0.2, 1), (8, 0.9, 0)])
def test_dynamic_threshold_is_90th_percentile_of_location(
    spark, tiny, tied, cutoff, above
):
    rows = [(str(i), rate) for i, rate in enumerate([0.2] * tied + [0.9])]
    rates = spark.createDataFrame(rows, ["customer_id", "return_rate"])
    actual = segments.dynamic_thresholds(rates, tiny.customers)
    summary = actual.selectExpr("max(peers)", "max(cutoff)", "count_if(above_cutoff)")
    assert_rows_equal(summary, [(tied + 1, cutoff, above)])


def test_return_window_includes_last_day(tiny):
    assert_rows_equal(
        policies.policy_window_impact(tiny.products, tiny.returns, [7]),
        [
            ("Gems", 7, 2, 1, 40.0, 1),
            ("Toys", 7, 1, 0, 0.0, 0),
            ("unknown", 7, 1, 1, 3.0, 1),
        ],
    )


def test_category_rules_count_distinct_customers_across_categories(spark, tiny):
    rules = [("Toys", 90, False), ("gems", 0, False), ("unknown", 7, None)]
    rules = table(spark, POLICY_RULES, "category window_days returnable", *rules)
    assert_rows_equal(
        policies.policy_category_rules(
            tiny.customers, tiny.products, tiny.returns, rules
        ),
        [
            ("Gems", None, None, 2, 0, 0.0, 0, 0, 0, 1),
            ("Toys", 90, False, 1, 1, 10.0, 1, 0, 1, 1),
            ("unknown", 7, None, 1, 1, 3.0, 1, 0, 1, 1),
        ],
    )


def test_shared_ip_accounts_ignores_blank_addresses(tiny, figures):
    actual = rings.shared_ip_accounts(tiny.customers, tiny.orders, figures)
    assert_rows_equal(actual, [("1.1.1.1", 2, 1, 6, 4, 50.0)])


def test_shared_return_addresses(tiny):
    assert_rows_equal(
        rings.shared_return_addresses(tiny.customers, tiny.orders, tiny.returns),
        [
            ("1 main st", "A", 2, 1, 1, 40.0, True),
            ("1 main st", "B", 2, 1, 1, 0.0, False),
        ],
    )


def test_keyword_counts_separate_occurrences_returns_and_customers(tiny):
    assert_rows_equal(
        reasons.reason_keyword_counts(tiny.customers, tiny.returns),
        [("empty", 5, 5, 2, 2), ("box", 6, 5, 2, 2), ("received", 4, 4, 2, 2)],
    )


def test_trust_is_discounted_by_fraud_score(tiny, figures):
    assert_rows_equal(
        history.customer_trust_levels(figures, tiny.orders, tiny.returns),
        [
            ("A", 4, 1, 0.75, 0.0, 0.75, "HIGH"),
            ("B", 2, 1, 0.5, 1 / 3, 1 / 3, "MEDIUM"),
            ("C", 1, 1, 0.0, 1.0, 0.0, "LOW"),
        ],
    )


def test_backtest_includes_inactive_and_unscored_customers(tiny, figures):
    scored = figures.filter("customer_id != 'B'")
    future_orders = tiny.orders.filter("order_id != 'O4'")
    assert_rows_equal(
        evaluation.forward_backtest(scored, future_orders, tiny.returns),
        [
            ("LOW", 1, 1, 2, 1, 0.5, 2 / 3, 0.5, 50.0, 40.0),
            ("MEDIUM", 0, 0, 0, 0, 0.0, 2 / 3, 0.0, 0.0, 0.0),
            ("HIGH", 1, 0, 0, 0, 0.0, 2 / 3, 0.0, 0.0, 0.0),
            ("NEW", 1, 1, 1, 1, 1.0, 2 / 3, 1.0, 10.0, 10.0),
        ],
    )


def test_feature_auc_counts_ties_as_half(spark):
    rows = [(True, 0.3), (True, 1.0), (False, 0.1 + 0.2), (False, 0.0), (None, 9.0)]
    labelled = spark.createDataFrame(rows, "is_fraudster boolean, return_rate double")
    constant_features = [name for name in FEATURES if name != "return_rate"]
    actual = evaluation.feature_auc(
        labelled.selectExpr("*", *(f"0 AS {n}" for n in constant_features))
    )
    assert_rows_equal(
        actual,
        [
            ("return_rate", 2, 2, 0.875),
            *((name, 2, 2, 0.5) for name in constant_features),
        ],
    )


@pytest.fixture(scope="module")
def outlier(spark):
    """Return five labelled customers and a scaler fitted on them.

    The first customer is exactly two standard deviations from the mean in ``a`` and ``b``.
    """
    rows = [
        ("odd", 0, 5, 7, 1, True),
        *((name, 5, 0, 7, 0, name == "x") for name in "wxyz"),
    ]
    labelled = spark.createDataFrame(
        rows, "customer_id b a c total_returns is_fraudster".split()
    )
    return labelled, FeatureScaler.fit(labelled, ["b", "a", "c"])


def test_zscore_equal_to_cutoff_is_not_flagged(outlier):
    actual = evaluation.zscore_cutoff_sweep(*outlier, cutoffs=[0, 1, 2])
    assert_rows_equal(
        actual, [(0, 1, 1, 0, 1, 2 / 3), (1, 1, 1, 0, 1, 2 / 3), (2, 0, 0, 0, 2, 0.0)]
    )


def test_risk_factors_break_ties_by_feature_name(outlier):
    assert_rows_equal(
        triage.risk_factor_breakdown(*outlier),
        [
            ("odd", 1, "a", 5.0, 2.0),
            ("odd", 2, "b", 0.0, -2.0),
            ("odd", 3, "c", 7.0, 0.0),
        ],
    )


def test_marketplace_rates_prioritize_negative_review_over_cancellation(spark):
    statuses = [
        ("1", "canceled"),
        ("2", "canceled"),
        ("3", "Canceled"),
        ("4", "delivered"),
    ]
    raw_orders = table(spark, schemas.MARKET_ORDERS, "order_id order_status", *statuses)
    review_scores = [("1", 2), ("1", 2), ("1", 5), ("3", 3), ("4", None), ("9", 1)]
    reviews = table(
        spark, schemas.MARKET_REVIEWS, "order_id review_score", *review_scores
    )
    orders = table(
        spark, ORDERS, "order_id product_id", *zip("1234", ["P", "P", "P", None])
    )
    categories = spark.createDataFrame(
        [("P", "toys")], ["product_id", "category_english"]
    )
    assert_rows_equal(
        marketplace.category_return_rates(
            orders, marketplace.return_candidates(raw_orders, reviews), categories
        ),
        [("toys", 3, 1, 1, 2 / 3), ("unknown", 1, 0, 0, 0.0)],
    )
