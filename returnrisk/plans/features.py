"""Queries for customer features and the intermediate tables they are derived from."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.analytics import estimates
from returnrisk.features import customers, facts, products, scaling
from returnrisk.features.counters import BEHAVIOUR_FEATURES, FEATURES
from returnrisk.features.labels import attach_labels
from returnrisk.session import materialize, new_work_dir
from returnrisk.sources.datasets import read_shop, read_shop_tables
from returnrisk.sources.files import publish
from returnrisk.sources.schemas import ORDERS, PRODUCTS, RETURNS


def order_return_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a denormalized fact table of orders joined with returns and product details."""
    facts_df = facts.order_return_facts(
        *read_shop_tables(spark, folder, PRODUCTS, ORDERS, RETURNS)
    )
    return publish(facts_df, new_work_dir(spark, "facts"), "order_return_facts")


ORDER_RETURN_FACTS_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.order_date,
       if(isnan(o.total_amount), NULL, o.total_amount) AS total_amount,
       r.return_id, r.customer_id AS customer_id_return, r.product_id AS product_id_return,
       r.return_date, r.return_reason, r.return_status,
       if(isnan(r.refund_amount), NULL, r.refund_amount) AS refund_amount,
       if(isnan(r.days_to_return), NULL, r.days_to_return) AS days_to_return,
       p.category, if(isnan(p.price), NULL, p.price) AS price
FROM shop_orders o
LEFT JOIN shop_returns r ON r.order_id = o.order_id
LEFT JOIN shop_products p ON p.product_id = o.product_id
"""


def derive_days_to_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of whole days between each order and each of its returns."""
    return facts.derive_days_to_return(
        *read_shop_tables(spark, folder, ORDERS, RETURNS)
    )


DAYS_FROM_ORDER_SQL = (
    "floor((epoch_us(return_date) - epoch_us(order_date)) / 86400000000)"
)
DERIVE_DAYS_TO_RETURN_SQL = f"""
SELECT order_id, return_id, order_date, return_date, {DAYS_FROM_ORDER_SQL}::BIGINT AS days_to_return
FROM shop_orders JOIN shop_returns USING (order_id)
"""


def expensive_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the catalogue price at or above which a product is considered expensive."""
    return products.expensive_threshold(*read_shop_tables(spark, folder, PRODUCTS))


PRICE_THRESHOLD_SQL = """
(SELECT quantile_cont(price, 0.75) FROM shop_products WHERE NOT isnan(price))
"""
EXPENSIVE_THRESHOLD_SQL = f"""
SELECT {PRICE_THRESHOLD_SQL} AS threshold, count(*) AS priced_products,
       count(*) FILTER (price >= {PRICE_THRESHOLD_SQL}) AS expensive_products
FROM shop_products WHERE NOT isnan(price)
"""


def product_return_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute order count, return count, return rate and mean refund per ordered product."""
    return products.product_return_stats(
        *read_shop_tables(spark, folder, ORDERS, RETURNS)
    )


PRODUCT_RETURN_STATS_SQL = """
SELECT product_id, order_count, coalesce(returned, 0) AS return_count,
       coalesce(returned, 0) / order_count AS return_rate, coalesce(refund, 0) AS avg_refund
FROM (SELECT product_id, count(*) AS order_count FROM shop_orders GROUP BY ALL)
LEFT JOIN (
    SELECT product_id, count(return_id) AS returned,
           avg(if(isnan(refund_amount), NULL, refund_amount)) AS refund
    FROM shop_returns GROUP BY ALL
) USING (product_id)
WHERE product_id IS NOT NULL
"""


def customer_product_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average return rate and refund of the products each customer orders."""
    return customers.customer_product_exposure(
        *read_shop_tables(spark, folder, ORDERS, RETURNS)
    )


CUSTOMER_PRODUCT_EXPOSURE_SQL = f"""
SELECT customer_id, coalesce(avg(return_rate), 0) AS avg_product_return_rate,
       coalesce(avg(avg_refund), 0) AS avg_product_refund
FROM shop_orders LEFT JOIN ({PRODUCT_RETURN_STATS_SQL}) USING (product_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 13 features derived from each customer's own orders and returns."""
    return customers.customer_features(
        *read_shop_tables(spark, folder, PRODUCTS, ORDERS, RETURNS)
    )


CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, {", ".join(BEHAVIOUR_FEATURES)} FROM (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders,
           count(return_id) AS total_returns, nullif(total_returns, 0) AS divisor,
           total_returns / total_orders AS return_rate,
           coalesce(sum(total_amount), 0) AS total_spent,
           coalesce(sum(refund_amount), 0) AS total_refunded,
           coalesce(avg(total_amount), 0) AS avg_order_value,
           coalesce(avg(days_to_return) FILTER (return_id IS NOT NULL), 0) AS avg_return_days,
           count(return_id) FILTER (days_to_return <= 7) AS returns_within_7_days,
           coalesce(count(return_id) FILTER (days_to_return >= 25) / divisor, 0)
               AS late_return_rate,
           count(DISTINCT category) AS returned_categories,
           coalesce(count(return_id) FILTER (price >= {PRICE_THRESHOLD_SQL}) / divisor, 0)
               AS expensive_return_rate,
           coalesce(count(*) FILTER (return_status = 'Rejected') / divisor, 0) AS rejection_rate,
           coalesce(count(*) FILTER (return_reason IN ('Empty box received', 'Item used/worn'))
               / divisor, 0) AS suspicious_reason_rate
    FROM ({ORDER_RETURN_FACTS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""


def engineer_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 15 per-customer behavioural features used by all detectors."""
    return customers.engineer_features(
        *read_shop_tables(spark, folder, PRODUCTS, ORDERS, RETURNS)
    )


ENGINEER_FEATURES_SQL = f"""
SELECT * FROM ({CUSTOMER_FEATURES_SQL}) JOIN ({CUSTOMER_PRODUCT_EXPOSURE_SQL}) USING (customer_id)
"""


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features joined with each customer's known label and fraud type."""
    shop = read_shop(spark, folder)
    features = customers.engineer_features(shop.products, shop.orders, shop.returns)
    return attach_labels(features, shop.customers)


LABELLED_FEATURES_SQL = f"""
SELECT f.*, is_fraudster, fraud_type
FROM ({ENGINEER_FEATURES_SQL}) f LEFT JOIN shop_customers USING (customer_id)
"""

# One row per customer and feature, with the feature's global mean and standard deviation.
FEATURE_VALUES_SQL = f"""
SELECT *, avg(value) OVER same AS mean,
       if(min(value) OVER same = max(value) OVER same, 0, stddev_pop(value) OVER same) AS deviation,
       if(deviation = 0, 0, (value - mean) / deviation) AS z
FROM (
    SELECT customer_id, total_returns > 0 AS has_returns, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]) AS value
    FROM ({ENGINEER_FEATURES_SQL})
)
WINDOW same AS (PARTITION BY feature)
"""


def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's mean and population standard deviation."""
    return scaling.feature_moments(materialize(engineer_features(spark, folder)))


FEATURE_MOMENTS_SQL = f"""
SELECT feature, count(*) AS customers, min(mean) AS mean, min(deviation) AS deviation
FROM ({FEATURE_VALUES_SQL}) GROUP BY feature
"""


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the features to zero mean and unit variance."""
    return scaling.standardize_features(
        *scaling.materialize_and_fit_scaler(engineer_features(spark, folder))
    )


STANDARDIZE_FEATURES_SQL = f"""
SELECT customer_id, {", ".join(f"min(z) FILTER (feature = '{f}') AS {f}" for f in FEATURES)}
FROM ({FEATURE_VALUES_SQL}) GROUP BY customer_id
"""


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of every feature, for choosing cutoffs."""
    return estimates.approx_feature_quantiles(engineer_features(spark, folder))
