"""Queries on accounts that share IP, shipping or return addresses."""

from pyspark.sql import DataFrame, SparkSession

from returnrisk.analytics import rings
from returnrisk.detectors.ensemble import score_customers
from returnrisk.features.customers import engineer_features
from returnrisk.plans.features import ENGINEER_FEATURES_SQL
from returnrisk.sources.datasets import read_shop, read_shop_tables
from returnrisk.sources.schemas import CUSTOMERS, ORDERS, RETURNS

# Distinct (customer_id, kind, address) rows, with normalized addresses.
_ADDRESS_USES_SQL = r"""
SELECT DISTINCT customer_id, kind,
       trim(regexp_replace(lower(written), '[ \t\r\n]+', ' ', 'g'), ' ') AS address
FROM (
    SELECT customer_id, 'ip' AS kind, ip_address AS written FROM shop_customers
    UNION ALL SELECT customer_id, 'ip', ip_address FROM shop_orders
    UNION ALL SELECT customer_id, 'shipping', shipping_address FROM shop_orders
) WHERE customer_id IS NOT NULL AND address <> ''
"""

# The self-join emits every account pair per address, so it only suits small test tables.
_ACCOUNT_LINKS_SQL = f"""
SELECT DISTINCT a.customer_id, b.customer_id AS other
FROM ({_ADDRESS_USES_SQL}) a JOIN ({_ADDRESS_USES_SQL}) b USING (kind, address)
WHERE a.customer_id <> b.customer_id
"""


def shared_ip_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses shared by multiple accounts, with return totals and fraudster counts."""
    shop = read_shop(spark, data_dir)
    features = engineer_features(shop.products, shop.orders, shop.returns)
    return rings.shared_ip_accounts(shop.customers, shop.orders, features)


SHARED_IP_ACCOUNTS_SQL = f"""
SELECT address AS ip_address, count(*) AS accounts, count(*) FILTER (is_fraudster) AS fraudsters,
       coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
       coalesce(sum(total_returns), 0)::BIGINT AS total_returns,
       coalesce(sum(total_refunded), 0) AS total_refunded
FROM ({_ADDRESS_USES_SQL})
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN ({ENGINEER_FEATURES_SQL}) USING (customer_id)
WHERE kind = 'ip' GROUP BY address HAVING count(*) > 1
"""


def shared_return_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share a return address, and flag those with orders shipped to it."""
    return rings.shared_return_addresses(
        *read_shop_tables(spark, data_dir, CUSTOMERS, ORDERS, RETURNS)
    )


SHARED_RETURN_ADDRESSES_SQL = rf"""
SELECT address AS return_address, customer_id, count(*) OVER same AS accounts,
       count(*) FILTER (is_fraudster) OVER same AS fraudsters, return_count, refunded,
       kind IS NOT NULL AS shipped_there
FROM (
    SELECT trim(regexp_replace(lower(return_address), '[ \t\r\n]+', ' ', 'g'), ' ') AS address,
           customer_id, count(*) AS return_count,
           coalesce(sum(refund_amount) FILTER (NOT isnan(refund_amount)), 0) AS refunded
    FROM (SELECT DISTINCT * FROM shop_returns)
    WHERE customer_id IS NOT NULL AND address <> '' GROUP BY 1, 2
)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN ({_ADDRESS_USES_SQL} AND kind = 'shipping') USING (customer_id, address)
WINDOW same AS (PARTITION BY address) QUALIFY accounts > 1
"""


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into rings, the connected components of the shared-address graph."""
    return rings.account_rings(*read_shop_tables(spark, data_dir, CUSTOMERS, ORDERS))


ACCOUNT_RINGS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({_ACCOUNT_LINKS_SQL}),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id
    FROM (SELECT customer_id FROM shop_customers UNION SELECT customer_id FROM shop_orders)
    WHERE customer_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
)
SELECT customer_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reached GROUP BY customer_id
"""


def ring_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate returns, refunds and flags per ring to detect abuse spread across accounts."""
    shop = read_shop(spark, data_dir)
    return rings.ring_risk_summary(shop.customers, shop.orders, score_customers(shop))


def fraudster_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance to the nearest confirmed fraudster in shared-address hops."""
    return rings.fraudster_link_distance(
        *read_shop_tables(spark, data_dir, CUSTOMERS, ORDERS)
    )


FRAUDSTER_LINK_DISTANCE_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({_ACCOUNT_LINKS_SQL}),
reached(customer_id, hops, nearest_fraudster_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM shop_customers WHERE is_fraudster
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_fraudster_id)
    FROM reached JOIN links USING (customer_id)
    WHERE other NOT IN (SELECT customer_id FROM recurring.reached) GROUP BY other
)
SELECT * FROM reached
"""
