"""Check feature engineering and scaling against hand-computed expected values."""

import re

import pytest

from returnrisk.config import FeatureRules
from returnrisk.features.counters import FEATURES
from returnrisk.features.customers import engineer_features
from returnrisk.features.labels import attach_labels
from returnrisk.features.products import expensive_threshold
from returnrisk.features.scaling import FeatureScaler, standardize_features
from returnrisk.sources.datasets import read_shop
from returnrisk.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS, RETURNS, InputError
from tests.helpers import NAN, assert_rows_equal, table


@pytest.fixture(scope="module")
def products(spark):
    return table(
        spark,
        PRODUCTS,
        "product_id category price",
        ("P1", "Books", 10),
        ("P2", "Toys", 20),
        ("P3", "Toys", 30),
        ("P4", "Jewelry", 100),
        ("P5", None, NAN),
    )


@pytest.fixture(scope="module")
def orders(spark):
    return table(
        spark,
        ORDERS,
        "order_id customer_id product_id total_amount order_date",
        ("O1", "C1", "P4", 100, "2024-01-01 12:00"),
        ("O2", "C1", "P1", 10, None),
        ("O3", "C1", "P2", 40, "2024-01-03"),
        ("O4", "C2", "P1", 20, "2024-01-04"),
        ("O5", "C2", None, NAN, "2024-01-05"),
        ("O6", "C3", "P4", 200, "2024-01-06"),
    )


@pytest.fixture(scope="module")
def returns(spark):
    return table(
        spark,
        RETURNS,
        "return_id order_id product_id return_reason return_status refund_amount days_to_return"
        " return_date",
        ("R0", "O1", "P4", "Item used/worn", "Rejected", 0, 25, "2024-01-09 11:00"),
        ("R0", "O1", "P4", "Wrong size", "Approved", 90, 7, "2024-01-30 12:00"),
        ("R0", "O2", "P1", "Defective item", "Approved", 10, NAN, "2024-01-05"),
        (
            "R0",
            "O6",
            "P4",
            "Empty box received",
            "Approved",
            None,
            7.5,
            "2024-01-05 22:00",
        ),
    )


def collect_approx_features(features_df) -> dict[str, list]:
    pdf = features_df.orderBy("customer_id").toPandas()
    return {name: pytest.approx(pdf[name].tolist()) for name in FEATURES}


EXPECTED_FEATURES = {
    "total_orders": [3, 2, 1],
    "total_returns": [3, 0, 1],
    "return_rate": [1, 0, 1],
    "total_spent": [250, 20, 200],
    "total_refunded": [100, 0, 0],
    "avg_order_value": [62.5, 20, 200],
    "avg_return_days": [16, 0, 7.5],
    "returns_within_7_days": [1, 0, 0],
    "late_return_rate": [1 / 3, 0, 0],
    "returned_categories": [3, 1, 1],
    "expensive_return_rate": [2 / 3, 0, 1],
    "rejection_rate": [1 / 3, 0, 0],
    "suspicious_reason_rate": [1 / 3, 0, 1],
    "avg_product_return_rate": [2 / 3, 0.5, 1.5],
    "avg_product_refund": [55 / 3, 10, 45],
}


def test_all_features_match_expected_values(products, orders, returns):
    assert (
        collect_approx_features(engineer_features(products, orders, returns))
        == EXPECTED_FEATURES
    )


def test_minimal_schema_derives_return_days_from_order_date(products, orders, returns):
    minimal_returns_df = returns.drop(
        "days_to_return", "return_status", "return_reason"
    )
    assert collect_approx_features(
        engineer_features(products, orders, minimal_returns_df)
    ) == EXPECTED_FEATURES | {
        "avg_return_days": [18, 0, -1],
        "returns_within_7_days": [1, 0, 1],
        "rejection_rate": [0, 0, 0],
        "suspicious_reason_rate": [0, 0, 0],
    }


def test_timing_features_are_zero_without_date_columns(products, orders, returns):
    undated_returns_df = returns.drop("days_to_return", "return_date")
    timing_features = ("avg_return_days", "returns_within_7_days", "late_return_rate")
    actual = collect_approx_features(
        engineer_features(products, orders.drop("order_date"), undated_returns_df)
    )
    assert actual == EXPECTED_FEATURES | dict.fromkeys(timing_features, [0, 0, 0])


def test_handles_empty_returns_table(products, orders, returns):
    actual = collect_approx_features(
        engineer_features(products, orders, returns.limit(0))
    )
    assert actual == dict.fromkeys(FEATURES, [0, 0, 0]) | {
        "total_orders": [3, 2, 1],
        "total_spent": [150, 20, 200],
        "avg_order_value": [50, 20, 200],
        "returned_categories": [3, 1, 1],
    }


def test_applies_custom_feature_rules(products, orders, returns):
    rules = FeatureRules(7.5, 7, 0.0, ("Wrong size", "Defective item"))
    assert collect_approx_features(
        engineer_features(products, orders, returns, rules)
    ) == EXPECTED_FEATURES | {
        "returns_within_7_days": [1, 0, 1],
        "late_return_rate": [2 / 3, 0, 1],
        "expensive_return_rate": [1, 0, 1],
        "suspicious_reason_rate": [2 / 3, 0, 0],
    }


def test_multi_line_order_counts_once_and_joins_return_to_each_line(
    spark, products, returns
):
    order_lines = [
        ("O6", "C", "P1", 10),
        ("O6", "C", "P4", 100),
        ("O6", "C", "P4", 100),
    ]
    orders_df = table(
        spark, ORDERS, "order_id customer_id product_id total_amount", *order_lines
    )
    row = engineer_features(products, orders_df, returns).first()
    assert (row.total_orders, row.total_returns, row.total_spent) == (1, 3, 210)
    assert (row.returned_categories, row.expensive_return_rate) == (2, 2 / 3)


@pytest.mark.parametrize("hot_rows", [1_000, 10**9], ids=["added_up_early", "shuffled"])
def test_duplicate_orders_and_returns_do_not_cause_join_explosion(
    spark, products, monkeypatch, hot_rows
):
    monkeypatch.setattr("returnrisk.features.customers.HOT_ORDER_ROWS", hot_rows)
    duplicates_df = spark.range(300_000).selectExpr(
        "'O' AS order_id", "'P1' AS product_id"
    )
    orders_df = duplicates_df.selectExpr(
        "*", "'C' AS customer_id", "2D AS total_amount"
    )
    returns_df = duplicates_df.selectExpr(
        "*", "'R' AS return_id", "1D AS refund_amount"
    )
    row = engineer_features(products, orders_df, returns_df).first()
    assert (row.total_orders, row.total_returns, row.total_spent) == (1, 9e10, 18e10)


def test_shared_order_id_counts_once_per_customer(spark, products, returns):
    rows = [("O", "A"), ("O", "B"), ("O", "A"), ("Z", "B")]
    features_df = engineer_features(
        products, table(spark, ORDERS, "order_id customer_id", *rows), returns
    )
    assert collect_approx_features(features_df)["total_orders"] == [1, 2]


def test_plan_scans_and_shuffles_orders_twice_and_uses_skew_join(
    spark, messy_folder, spread_out, settings, tmp_path
):
    shop = read_shop(spark, messy_folder)
    shop.orders.repartition(8).write.parquet(orders_path := f"{tmp_path}/sales")
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    features_df = engineer_features(
        shop.products, spark.read.parquet(orders_path), shop.returns
    )
    features_df.collect()
    plan = features_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count(f"{orders_path}]") == 2
    assert re.search(r"SortMergeJoin\(skew=true\) \[_key_hash#\w+, product_id", plan)
    # One of the order_id shuffles is for returns; none partitions by (customer_id, order_id).
    leading_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(([^)]*)order_id#\d+, \d+\)", plan
    )
    assert leading_shuffle_keys == ["", ""]


@pytest.mark.parametrize("categories", [64, 65, 256, 257])
def test_distinct_category_count_is_exact_at_any_cardinality(
    spark, returns, categories
):
    ids_df = spark.range(categories + 1).selectExpr("id", "string(id) AS product_id")
    products_df = ids_df.selectExpr(
        "*", "concat('it''s ', nullif(id, 0)) AS category", "1D AS price"
    )
    orders_df = ids_df.selectExpr(
        "*", "product_id AS order_id", "1D AS total_amount"
    ).selectExpr(
        "*", "explode(array('all', 'all', if(id = 0, 'none', NULL))) AS customer_id"
    )
    features_df = engineer_features(products_df, orders_df, returns)
    assert collect_approx_features(features_df)["returned_categories"] == [
        categories,
        0,
    ]


def test_rejection_rate_is_zero_without_return_ids(spark, products, orders):
    returns_df = table(spark, RETURNS, "order_id return_status", ("O6", "Rejected"))
    assert collect_approx_features(engineer_features(products, orders, returns_df))[
        "rejection_rate"
    ] == [0, 0, 0]


@pytest.mark.parametrize("kind", ["int", "double", "decimal(9, 0)"])
def test_join_keys_match_across_numeric_types(products, orders, returns, kind):
    orders, returns = (
        df.withColumn("order_id", df.order_id.substr(2, 1).cast(key_type))
        for df, key_type in ((orders, "bigint"), (returns, kind))
    )
    assert (
        collect_approx_features(engineer_features(products, orders, returns))
        == EXPECTED_FEATURES
    )


def test_missing_column_error_names_table_and_column(products, orders, returns):
    with pytest.raises(InputError, match="'returns'.*refund_amount"):
        engineer_features(products, orders, returns.drop("refund_amount"))
    with pytest.raises(InputError, match="'orders'.*order_date"):
        engineer_features(
            products, orders.drop("order_date"), returns.drop("days_to_return")
        )


def test_extra_columns_do_not_shadow_joined_columns(products, orders, returns):
    orders = orders.selectExpr(
        "*", "999D AS refund_amount", "'x' AS category", "1D AS price"
    )
    assert (
        collect_approx_features(engineer_features(products, orders, returns))
        == EXPECTED_FEATURES
    )


def test_expensive_threshold(products):
    assert_rows_equal(expensive_threshold(products), [(47.5, 4, 1)])
    assert_rows_equal(
        expensive_threshold(products.where("category IS NULL")), [(None, 0, 0)]
    )


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    rows = [("a", 1, 0.1, 0.3), ("b", 2, 0.1, 0.1 + 0.2), ("c", 3, 0.1, 0.3)]
    features_df = spark.createDataFrame(
        rows, "customer_id string, x int, y double, z double"
    )
    scaler = FeatureScaler.fit(features_df, ["x", "y", "z"])
    zscore = 1.5**0.5
    assert scaler.deviations[1:] == [0, 0]
    expected = [("a", -zscore, 0.0, 0.0), ("b", 0.0, 0.0, 0.0), ("c", zscore, 0.0, 0.0)]
    assert_rows_equal(standardize_features(features_df, scaler), expected)


@pytest.mark.parametrize("infinity", ["inf", "-inf"])
def test_infinite_value_error_names_feature(spark, infinity):
    features_df = spark.createDataFrame(
        [(1.0,), (float(infinity),)], "total_spent double"
    )
    with pytest.raises(InputError, match="total_spent"):
        FeatureScaler.fit(features_df, ["total_spent"])


def test_labels_are_null_for_unmatched_customer_or_missing_column(spark):
    ids_df = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    customers_df = table(
        spark, CUSTOMERS, "customer_id is_fraudster fraud_type", ("a", True, "x")
    )
    assert_rows_equal(
        attach_labels(ids_df, customers_df), [("a", True, "x"), ("b", None, None)]
    )
    unlabelled_df = attach_labels(ids_df, customers_df.drop("fraud_type"))
    assert_rows_equal(unlabelled_df, [("a", None, None), ("b", None, None)])
