"""Queries that compare categories, locations and fraud types, and simulate return policies."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.analytics import estimates, policies, segments
from returnrisk.features.customers import engineer_features
from returnrisk.plans.features import (
    ENGINEER_FEATURES_SQL,
    LABELLED_FEATURES_SQL,
    labelled_features,
)
from returnrisk.sources.datasets import read_shop, read_shop_tables
from returnrisk.sources.schemas import (
    CUSTOMERS,
    ORDERS,
    POLICY_RULES,
    PRODUCTS,
    RETURNS,
)


def category_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and refund total per category."""
    return segments.category_return_rates(
        *read_shop_tables(spark, data_dir, PRODUCTS, ORDERS, RETURNS)
    )


CATEGORY_RETURN_RATES_SQL = """
SELECT coalesce(category, 'unknown') AS category, count(*) AS order_count,
       count(r.order_id) AS returned_orders, returned_orders / order_count AS return_rate,
       coalesce(sum(if(isnan(total_amount), NULL, total_amount)), 0) AS revenue,
       coalesce(sum(refund), 0) AS refunded
FROM (SELECT DISTINCT * FROM shop_orders) o
LEFT JOIN shop_products USING (product_id)
LEFT JOIN (
    SELECT order_id, sum(if(isnan(refund_amount), NULL, refund_amount)) AS refund
    FROM (SELECT DISTINCT * FROM shop_returns) GROUP BY order_id
) r ON r.order_id = o.order_id
GROUP BY 1
"""


def location_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns, refunds and confirmed fraudsters by location."""
    customers, *tables = read_shop(spark, data_dir)
    return segments.location_return_rates(engineer_features(*tables), customers)


_LOCATED_FEATURES_SQL = rf"""
SELECT f.*, is_fraudster, coalesce(
    nullif(trim(regexp_replace(lower(location), '[ \t\r\n]+', ' ', 'g'), ' '), ''), 'unknown'
) AS location
FROM ({ENGINEER_FEATURES_SQL}) f LEFT JOIN shop_customers USING (customer_id)
"""
LOCATION_RETURN_RATES_SQL = f"""
SELECT location, count(*) AS customers, count(*) FILTER (is_fraudster) AS fraudsters,
       sum(total_orders)::BIGINT AS total_orders, sum(total_returns)::BIGINT AS total_returns,
       sum(total_refunded) AS total_refunded, sum(total_returns) / sum(total_orders) AS return_rate
FROM ({_LOCATED_FEATURES_SQL}) GROUP BY location
"""


def dynamic_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's return rate with the 90th percentile for their location."""
    customers, *tables = read_shop(spark, data_dir)
    return segments.dynamic_thresholds(engineer_features(*tables), customers)


DYNAMIC_THRESHOLDS_SQL = f"""
SELECT customer_id, location, return_rate, peers,
       min(return_rate) FILTER (10 * at_most >= 9 * peers) OVER (PARTITION BY location) AS cutoff,
       return_rate > cutoff AS above_cutoff
FROM (
    SELECT *, count(*) OVER (PARTITION BY location) AS peers,
           count(*) OVER (PARTITION BY location ORDER BY return_rate) AS at_most
    FROM ({_LOCATED_FEATURES_SQL})
)
"""


def return_rate_by_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of confirmed fraudsters' return rates by fraud type."""
    return segments.return_rate_by_fraud_type(labelled_features(spark, data_dir))


RETURN_RATE_BY_FRAUD_TYPE_SQL = f"""
SELECT fraud_type, count(*) AS customers, q1, median, q3,
       min(return_rate) FILTER (inside) AS lower_whisker,
       max(return_rate) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, quantile_cont(return_rate, 0.25) OVER same AS q1,
           quantile_cont(return_rate, 0.5) OVER same AS median,
           quantile_cont(return_rate, 0.75) OVER same AS q3,
           return_rate BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM ({LABELLED_FEATURES_SQL}) WHERE is_fraudster AND fraud_type IS NOT NULL
    WINDOW same AS (PARTITION BY fraud_type)
) GROUP BY ALL
"""


def policy_window_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate refund savings and affected customers per category under shorter return windows."""
    return policies.policy_window_impact(
        *read_shop_tables(spark, data_dir, PRODUCTS, RETURNS)
    )


POLICY_WINDOW_IMPACT_SQL = """
SELECT coalesce(category, 'unknown') AS category, window_days, count(*) AS approved,
       count(*) FILTER (days > window_days) AS refused,
       coalesce(sum(refund_amount) FILTER (days > window_days AND NOT isnan(refund_amount)), 0)
           AS refunds_saved,
       count(DISTINCT customer_id) FILTER (days > window_days) AS customers_affected
FROM (
    SELECT *, if(isnan(days_to_return), NULL, days_to_return) AS days,
           unnest([7, 14, 21, 30]) AS window_days
    FROM (SELECT DISTINCT * FROM shop_returns WHERE return_status = 'Approved')
) LEFT JOIN shop_products USING (product_id)
GROUP BY 1, 2
"""


def policy_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate savings and affected customers under ``policy_rules`` windows and exclusions."""
    tables = read_shop_tables(
        spark, data_dir, CUSTOMERS, PRODUCTS, RETURNS, POLICY_RULES
    )
    return policies.policy_category_rules(*tables)


POLICY_CATEGORY_RULES_SQL = """
WITH judged AS (
    SELECT *, NOT returnable OR (days_to_return > window_days AND NOT isnan(days_to_return)) AS hit
    FROM (
        SELECT DISTINCT r.*, coalesce(category, 'unknown') AS category
        FROM shop_returns r LEFT JOIN shop_products USING (product_id)
        WHERE return_status = 'Approved'
    ) LEFT JOIN policy_rules USING (category) LEFT JOIN shop_customers USING (customer_id)
)
SELECT category, window_days, returnable, count(*) AS approved, count(*) FILTER (hit) AS refused,
       coalesce(sum(refund_amount) FILTER (hit AND NOT isnan(refund_amount)), 0) AS refunds_saved,
       count(DISTINCT customer_id) FILTER (hit) AS customers_affected,
       count(DISTINCT customer_id) FILTER (hit AND is_fraudster) AS fraudsters_affected,
       count(DISTINCT customer_id) FILTER (hit AND NOT is_fraudster) AS non_fraudsters_affected,
       (SELECT count(DISTINCT customer_id) FROM judged WHERE hit) AS customers_affected_overall
FROM judged GROUP BY 1, 2, 3
"""


def policy_rejection_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate refund savings and affected customers under an annual per-customer return limit."""
    return policies.policy_rejection_impact(
        *read_shop_tables(spark, data_dir, CUSTOMERS, RETURNS)
    )


POLICY_REJECTION_IMPACT_SQL = """
SELECT allowance, count(position) AS approved, count(*) FILTER (position > allowance) AS refused,
       coalesce(sum(refund) FILTER (position > allowance), 0) AS refunds_saved,
       count(DISTINCT customer_id) FILTER (position > allowance) AS customers_affected,
       count(DISTINCT customer_id) FILTER (position > allowance AND is_fraudster)
           AS fraudsters_affected,
       count(DISTINCT customer_id) FILTER (position > allowance AND NOT is_fraudster)
           AS non_fraudsters_affected
FROM (SELECT unnest([1, 2, 3, 5, 10]) AS allowance)
LEFT JOIN (
    SELECT customer_id, is_fraudster,
           coalesce(if(isnan(refund_amount), NULL, refund_amount), 0) AS refund,
           row_number() OVER (
               PARTITION BY customer_id, year(return_date) ORDER BY return_date, order_id, refund
           ) AS position
    FROM (SELECT DISTINCT * FROM shop_returns) LEFT JOIN shop_customers USING (customer_id)
    WHERE return_status = 'Approved' AND customer_id IS NOT NULL AND return_date IS NOT NULL
) ON true
GROUP BY allowance
"""


def approx_return_day_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of days to return per category and month."""
    return estimates.approx_return_day_quantiles(
        *read_shop_tables(spark, data_dir, PRODUCTS, RETURNS)
    )


def approx_distinct_returners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of customers with returns by month, by category and overall."""
    return estimates.approx_distinct_returners(
        *read_shop_tables(spark, data_dir, PRODUCTS, RETURNS)
    )
