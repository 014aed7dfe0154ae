"""Queries that load, validate and maintain the shop tables."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.analytics import quality
from returnrisk.ingest.uploads import parse_uploads, valid_records
from returnrisk.jobs import exchange, orders
from returnrisk.session import new_work_dir
from returnrisk.sources.datasets import SHOP_PREFIX, read_shop, read_shop_tables
from returnrisk.sources.schemas import ORDER_UPLOADS, ORDERS, SHOP_TABLES


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts, the overall return rate and the number of confirmed fraudsters."""
    return quality.dataset_summary(read_shop(spark, data_dir))


DATASET_SUMMARY_SQL = """
SELECT * EXCLUDE (fraudsters), coalesce(return_rows / nullif(order_rows, 0), 0) AS return_rate,
       fraudsters
FROM (
    SELECT count(*) AS customer_rows, (SELECT count(*) FROM shop_products) AS product_rows,
           (SELECT count(*) FROM shop_orders) AS order_rows,
           (SELECT count(*) FROM shop_returns) AS return_rows,
           count(*) FILTER (is_fraudster) AS fraudsters
    FROM shop_customers
)
"""


def dataset_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, orphaned foreign keys and inconsistencies that would distort features."""
    return quality.dataset_integrity_audit(read_shop(spark, data_dir))


DATASET_INTEGRITY_AUDIT_SQL = """
WITH order_checks AS (
    SELECT count(*) AS checked_rows, count(*) - count(DISTINCT order_id) AS order_repeated,
           count(*) - count(c.customer_id) AS order_customer_unknown,
           count(*) - count(p.product_id) AS order_product_unknown,
           count(*) FILTER (delivery_date < order_date) AS order_delivered_early
    FROM shop_orders o
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN shop_products p ON p.product_id = o.product_id
), return_checks AS (
    SELECT count(*) AS checked_rows, count(*) - count(return_id) AS return_id_missing,
           count(return_id) - count(DISTINCT return_id) AS return_id_repeated,
           count(*) - count(o.order_id) AS return_order_unknown,
           count(*) FILTER (r.customer_id <> o.customer_id) AS return_customer_differs,
           count(*) FILTER (r.product_id <> o.product_id) AS return_product_differs,
           count(*) FILTER (return_date < delivery_date) AS return_before_delivery,
           count(*) FILTER (refund_amount > total_amount AND NOT isnan(refund_amount))
               AS return_overpaid
    FROM shop_returns r LEFT JOIN (SELECT DISTINCT * FROM shop_orders) o ON o.order_id = r.order_id
)
SELECT check_name, failing_rows, checked_rows FROM (
    UNPIVOT (FROM order_checks UNION ALL BY NAME FROM return_checks)
    ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME check_name VALUE failing_rows
)
"""


def csv_exchange_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four tables as CSV, read them back, and profile every column."""
    reloaded_shop = exchange.export_shop(spark, data_dir, new_work_dir(spark, "export"))
    return exchange.column_profile(
        {SHOP_PREFIX + name: df for name, df in reloaded_shop._asdict().items()}
    )


_NULL_ON_LOAD_CONDITIONS = {"string": "cell = ''", "double": "isnan(cell)"}
CSV_EXCHANGE_TABLES_SQL = "UNION ALL".join(f"""
    SELECT 'shop_{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(value) AS filled, count(DISTINCT value) AS distinct_values,
           ({"coalesce(sum(length(value)), 0)" if dtype == "string" else "NULL"})::BIGINT
               AS total_chars
    FROM (SELECT {column} AS cell, if({_NULL_ON_LOAD_CONDITIONS.get(dtype, "false")}, NULL, cell) AS value
          FROM shop_{table.name})
    """ for table in SHOP_TABLES for column, dtype in table.columns.items())


def upload_orders_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploads into valid and quarantined records; return both with their parsed fields."""
    (uploads,) = read_shop_tables(spark, data_dir, ORDER_UPLOADS)
    valid, quarantined = orders.validate_uploads(
        uploads, new_work_dir(spark, "uploads")
    )
    partially_parsed = parse_uploads(quarantined.drop("error")).select(
        "record_id", "parsed.*", "error"
    )
    return partially_parsed.unionByName(
        valid.drop("received_at"), allowMissingColumns=True
    )


_DATE_SQL = "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_NUMBER_SQL = "-?[0-9]+([.][0-9]+)?"
UPLOAD_ORDERS_VALIDATE_SQL = f"""
SELECT record_id, order_id, customer_id, product_id, ordered AS order_date,
       delivered AS delivery_date, pieces AS quantity, paid AS total_amount,
       shipping_address, ip_address,
       CASE WHEN order_id IS NULL THEN 'order_id'
            WHEN t.order_date IS NOT NULL AND ordered IS NULL THEN 'order_date'
            WHEN t.delivery_date IS NOT NULL AND delivered IS NULL THEN 'delivery_date'
            WHEN t.quantity IS NOT NULL AND pieces IS NULL THEN 'quantity'
            WHEN t.total_amount IS NOT NULL AND paid IS NULL THEN 'total_amount' END AS error
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '{_DATE_SQL}') AND order_date >= '0001'
             THEN try_cast(order_date AS TIMESTAMP) END AS ordered,
        CASE WHEN regexp_full_match(delivery_date, '{_DATE_SQL}') AND delivery_date >= '0001'
             THEN try_cast(delivery_date AS TIMESTAMP) END AS delivered,
        CASE WHEN regexp_full_match(quantity, '{_NUMBER_SQL}')
                  AND rtrim(split_part(quantity, '.', 2), '0') = ''
             THEN try_cast(split_part(quantity, '.', 1) AS INT) END AS pieces,
        CASE WHEN regexp_full_match(total_amount, '{_NUMBER_SQL}')
             THEN try_cast(total_amount AS DOUBLE) END AS paid
    FROM (
        SELECT record_id, nullif(nullif(nullif(
            trim(COLUMNS(* EXCLUDE (record_id, file_id, received_at)), ' '), ''), 'NaN'), 'NaT')
        FROM order_uploads
    )
) t
"""


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the order table, upsert the valid uploaded orders, and return the result."""
    existing_orders, uploads = read_shop_tables(spark, data_dir, ORDERS, ORDER_UPLOADS)
    table = orders.order_table(spark, new_work_dir(spark, "order-table"))
    orders.store_orders(table, existing_orders)
    orders.merge_uploads(table, valid_records(parse_uploads(uploads)))
    return table.read().drop("source_received_at")


ORDERS_UPSERT_SQL = f"""
WITH winners AS (
    SELECT v.* EXCLUDE (record_id, error), record_id AS source_record_id
    FROM ({UPLOAD_ORDERS_VALIDATE_SQL}) v JOIN order_uploads USING (record_id)
    WHERE v.error IS NULL
    QUALIFY row_number()
        OVER (PARTITION BY v.order_id ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT DISTINCT * REPLACE (if(isnan(total_amount), NULL, total_amount) AS total_amount), NULL
FROM shop_orders ANTI JOIN winners USING (order_id)
"""
