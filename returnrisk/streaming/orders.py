"""Ingest orders exactly once and match returns to them with a stream-stream join."""

from functools import partial

from pyspark.sql import DataFrame

from returnrisk.features.facts import distinct_orders, nan_to_null
from returnrisk.functions.columns import named_columns
from returnrisk.functions.text import row_digest
from returnrisk.streaming.runtime import (
    StreamConfig,
    StreamJob,
    pre_aggregate,
    deduplicate_skewed,
)

NUM_SALT_BUCKETS = 1_024

_FINDING_SQL = """CASE
    WHEN sale IS NULL THEN 'no_order'
    WHEN customer_id != sale.customer_id THEN 'other_customer'
    WHEN refund_amount > sale.total_amount THEN 'overpaid'
    ELSE 'ok' END"""


def start_order_ingest(orders: DataFrame, destination: StreamConfig) -> StreamJob:
    """Append to the ``orders`` table, deduplicating by order ID however late a duplicate arrives."""
    query = destination.append(
        nan_to_null(orders).dropDuplicates(["order_id"]), "orders"
    )
    reader = orders.sparkSession.read.schema(orders.schema)
    return StreamJob([query], partial(reader.parquet, destination.path("orders")))


def _join_returns_to_orders(returns_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Join returns to orders on a salted key so that a hot order does not skew one partition.

    Returns are hashed into salt buckets, and each order is replicated only to the buckets that
    contain one of its returns.
    """
    salted_df = returns_df.selectExpr(
        "*", f"pmod(xxhash64(fingerprint), {NUM_SALT_BUCKETS}) AS lane"
    )
    replicated_orders_df = deduplicate_skewed(
        salted_df.select("order_id", "lane")
    ).join(orders_df, "order_id")
    return (
        pre_aggregate(salted_df, salted_df.columns)
        .join(replicated_orders_df, ["order_id", "lane"])
        .drop("lane")
    )


def start_order_return_match(
    orders: DataFrame, returns: DataFrame, destination: StreamConfig
) -> StreamJob:
    """Maintain the ``matches`` table: each distinct return with its order and a ``finding``.

    An unmatched return is emitted immediately as 'no_order' and buffered in the join state. When
    its order arrives, the joined row replaces it.
    """
    table = destination.table(orders.sparkSession, "matches", "fingerprint")
    returns_df = nan_to_null(
        returns.selectExpr(
            f"{row_digest(returns.columns)} AS fingerprint",
            "return_id",
            "order_id",
            "customer_id",
            "return_date",
            "refund_amount",
        )
    )
    orders_df = nan_to_null(
        distinct_orders(orders, "customer_id", "total_amount")
    ).selectExpr("order_id", "struct(customer_id, total_amount) AS sale")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = batch_df.groupBy(*returns_df.columns).agg(
            *named_columns(sale="max(sale)")
        )
        table.upsert(
            deduplicated_df.selectExpr(
                "* EXCEPT (customer_id, sale)",
                "sale.customer_id AS order_customer_id",
                "sale.total_amount",
                f"{_FINDING_SQL} AS finding",
            ),
            batch_id,
        )

    updates_df = returns_df.unionByName(
        _join_returns_to_orders(returns_df, orders_df), allowMissingColumns=True
    )
    query = destination.for_each_batch(updates_df, "matches", "append", upsert_batch)
    return StreamJob([query], lambda: table.read().drop("fingerprint"), [table])
