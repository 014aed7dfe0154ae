"""Queries over a raw marketplace export."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.ingest import marketplace
from returnrisk.jobs.marketplace import run_marketplace_etl, run_marketplace_score_job
from returnrisk.session import new_work_dir
from returnrisk.sources.datasets import read_market_tables
from returnrisk.sources.schemas import (
    CATEGORY_NAMES,
    MARKET_CUSTOMERS,
    MARKET_ITEMS,
    MARKET_ORDERS,
    MARKET_PRODUCTS,
    MARKET_REVIEWS,
)


def marketplace_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map marketplace customers to the standard customer schema."""
    return marketplace.standardize_customers(
        *read_market_tables(spark, data_dir, MARKET_CUSTOMERS)
    )


MARKETPLACE_CUSTOMERS_SQL = """
SELECT customer_id, customer_city AS location, NULL::TIMESTAMP AS registration_date,
       NULL::VARCHAR AS ip_address, NULL::BOOLEAN AS is_fraudster, NULL::VARCHAR AS fraud_type
FROM market_customers
"""


def marketplace_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map marketplace products to the standard product schema, using the mean sale price."""
    products, items = read_market_tables(spark, data_dir, MARKET_PRODUCTS, MARKET_ITEMS)
    return marketplace.standardize_products(products, items)


MARKETPLACE_PRODUCTS_SQL = """
SELECT product_id, product_category_name AS category, avg(if(isnan(price), NULL, price)) AS price,
       NULL::DOUBLE AS base_return_rate
FROM market_products LEFT JOIN market_order_items USING (product_id) GROUP BY 1, 2
"""


def marketplace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each marketplace order and its line items into one standard single-product order."""
    orders, items = read_market_tables(spark, data_dir, MARKET_ORDERS, MARKET_ITEMS)
    return marketplace.standardize_orders(
        orders, marketplace.first_item_per_order(items)
    )


MARKETPLACE_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, order_purchase_timestamp AS order_date,
       order_delivered_customer_date AS delivery_date, quantity, unit_price,
       unit_price * quantity AS total_amount,
       NULL::VARCHAR AS shipping_address, NULL::VARCHAR AS ip_address
FROM market_orders LEFT JOIN (
    SELECT order_id, min(order_item_id) AS quantity,
           first(product_id ORDER BY order_item_id) FILTER (product_id IS NOT NULL) AS product_id,
           first(price ORDER BY order_item_id) FILTER (NOT isnan(price)) AS unit_price
    FROM market_order_items GROUP BY order_id
) USING (order_id)
"""


def marketplace_proxy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer proxy returns from negative reviews and cancellations."""
    orders, items, reviews = read_market_tables(
        spark, data_dir, MARKET_ORDERS, MARKET_ITEMS, MARKET_REVIEWS
    )
    return marketplace.proxy_returns(
        marketplace.return_candidates(orders, reviews),
        marketplace.first_item_per_order(items),
    )


MARKETPLACE_PROXY_RETURNS_SQL = f"""
SELECT 'RET_' || order_id AS return_id, order_id, o.customer_id, product_id,
       order_date + INTERVAL 30 DAY AS return_date,
       if(worst <= 2, 'Negative review', 'Order canceled') AS return_reason,
       1 AS quantity_returned, NULL::DOUBLE AS refund_amount, 'Approved' AS return_status,
       NULL::BOOLEAN AS is_fraud, if(order_date IS NULL, NULL, 30)::DOUBLE AS days_to_return,
       NULL::VARCHAR AS return_shipping_address
FROM ({MARKETPLACE_ORDERS_SQL}) o
JOIN market_orders USING (order_id)
LEFT JOIN (SELECT order_id, min(review_score) AS worst FROM market_reviews GROUP BY order_id)
    USING (order_id)
WHERE worst <= 2 OR order_status = 'canceled'
"""


def marketplace_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export into the four standard tables as CSV, and return control totals."""
    return run_marketplace_etl(spark, data_dir, new_work_dir(spark, "marketplace"))


# Empty-string IDs are read back from CSV as null.
_CUSTOMERS_SQL = "count(DISTINCT nullif(customer_id, ''))"
_PRODUCTS_SQL = "count(DISTINCT nullif(product_id, ''))"
MARKETPLACE_ETL_SQL = f"""
SELECT 'customers' AS table_name, count(*) AS row_count, {_CUSTOMERS_SQL} AS distinct_customers,
       NULL::BIGINT AS distinct_products, NULL::DOUBLE AS amount
FROM ({MARKETPLACE_CUSTOMERS_SQL})
UNION ALL
SELECT 'products', count(*), NULL, {_PRODUCTS_SQL}, sum(price) FROM ({MARKETPLACE_PRODUCTS_SQL})
UNION ALL
SELECT 'orders', count(*), {_CUSTOMERS_SQL}, {_PRODUCTS_SQL}, sum(total_amount)
FROM ({MARKETPLACE_ORDERS_SQL})
UNION ALL
SELECT 'returns', count(*), {_CUSTOMERS_SQL}, {_PRODUCTS_SQL}, NULL
FROM ({MARKETPLACE_PROXY_RETURNS_SQL})
"""


def marketplace_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw, unlabelled export end to end, then save and return the scores."""
    return run_marketplace_score_job(
        spark, data_dir, new_work_dir(spark, "marketplace")
    ).scores


def category_translation(
    spark: SparkSession, data_dir: str, lookup_file: str | None = None
) -> DataFrame:
    """Translate category names using the lookup in ``data_dir`` or a given CSV or Parquet file."""
    (products,) = read_market_tables(spark, data_dir, MARKET_PRODUCTS)
    lookup_source = {CATEGORY_NAMES.name: lookup_file} if lookup_file else data_dir
    return marketplace.category_translation(
        products, *read_market_tables(spark, lookup_source, CATEGORY_NAMES)
    )


CATEGORY_TRANSLATION_SQL = """
SELECT product_id, product_category_name AS category,
       coalesce(product_category_name_english, product_category_name) AS category_english,
       product_category_name_english IS NOT NULL AS translated
FROM market_products LEFT JOIN market_category_names USING (product_category_name)
"""


def marketplace_category_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute negative reviews, cancellations and the proxy return rate per translated category."""
    products, orders, items, reviews, category_names = read_market_tables(
        spark,
        data_dir,
        MARKET_PRODUCTS,
        MARKET_ORDERS,
        MARKET_ITEMS,
        MARKET_REVIEWS,
        CATEGORY_NAMES,
    )
    return marketplace.category_return_rates(
        marketplace.standardize_orders(orders, marketplace.first_item_per_order(items)),
        marketplace.return_candidates(orders, reviews),
        marketplace.category_translation(products, category_names),
    )


MARKETPLACE_CATEGORY_RETURN_RATES_SQL = f"""
SELECT coalesce(category_english, 'unknown') AS category, count(*) AS order_count,
       count(*) FILTER (return_reason = 'Negative review') AS negative_reviews,
       count(*) FILTER (return_reason = 'Order canceled') AS cancellations,
       (negative_reviews + cancellations) / order_count AS return_rate
FROM ({MARKETPLACE_ORDERS_SQL})
LEFT JOIN ({CATEGORY_TRANSLATION_SQL}) USING (product_id)
LEFT JOIN ({MARKETPLACE_PROXY_RETURNS_SQL}) USING (order_id)
GROUP BY 1
"""
