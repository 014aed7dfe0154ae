"""Per-customer history. Skewed keys, such as the guest account, are split across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.features.facts import distinct_orders, order_outcomes, nan_to_null
from returnrisk.functions.columns import named_columns
from returnrisk.functions.numeric import known, safe_divide
from returnrisk.functions.risk import risk_level
from returnrisk.operators.joins import lookup_join
from returnrisk.operators.running import with_running_totals


def _filter_by_customer(df: DataFrame, customer_id: str | None) -> DataFrame:
    """Filter to one customer, or to all non-null IDs if None. The predicate is pushed down."""
    customer_col = F.col("customer_id")
    return df.filter(
        customer_col.isNotNull() if customer_id is None else customer_col == customer_id
    )


def customer_orders(orders: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Return one customer's order rows. Defaults to the customer with the lowest ID."""
    if customer_id is None:
        customer_id = orders.agg(F.min("customer_id")).first()[0]
    return nan_to_null(_filter_by_customer(orders, customer_id))


def return_timeline(returns: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Rank each customer's returns chronologically as ``position``. Ties share a rank."""
    returns = _filter_by_customer(returns, customer_id)
    by_timestamp = returns.filter("return_date IS NOT NULL").groupBy(
        "customer_id", "return_date"
    )
    ranks = with_running_totals(
        by_timestamp.agg(*named_columns(n="count(*)")),
        ["customer_id"],
        ["return_date"],
        ["n"],
    )
    return lookup_join(returns, ranks, "customer_id", "return_date").selectExpr(
        "customer_id",
        "n_before + 1 AS position",
        "order_id",
        "return_date",
        f"{known('days_to_return')} AS days_to_return",
        "return_status",
        "return_reason",
        f"coalesce({known('refund_amount')}, 0D) AS refund_amount",
    )


def return_reason_counts(
    returns: DataFrame, customer_id: str | None = None
) -> DataFrame:
    """Count returns per customer and exact reason text, with each reason's share and rank."""
    counts = (
        _filter_by_customer(returns, customer_id)
        .filter("return_reason IS NOT NULL")
        .groupBy("customer_id", "return_reason")
        .agg(*named_columns(return_count="count(*)", reasons="1"))
    )
    order_by = [F.desc("return_count"), "return_reason"]
    ranked = with_running_totals(
        counts, ["customer_id"], order_by, ["return_count", "reasons"]
    )
    return ranked.selectExpr(
        "customer_id",
        "return_reason",
        "return_count",
        "return_count / return_count_total AS share",
        "reasons_before + 1 AS position",
    )


def trust_score_history(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute point-in-time trust per order: the share of prior orders not yet returned.

    Each order expands to up to three events on its customer's timeline: a snapshot of the running
    counts, the order placement and its first return. Snapshots sort first on timestamp ties, so
    they only include strictly earlier events. This avoids a self-join on orders.
    """
    dated_orders = distinct_orders(
        orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL"),
        "customer_id",
        "order_date",
    )
    first_returns = returns.groupBy("order_id").agg(
        *named_columns(returned_at="min(return_date)")
    )
    events_expr = """stack(3,
        order_date, 0, 0,
        order_date, 1, 0,
        if(returned_at IS NULL, NULL, greatest(order_date, returned_at)), 0, 1
    ) AS (time, placed, returned)"""
    events = (
        dated_orders.join(first_returns, "order_id", "left")
        .selectExpr("customer_id", "order_id", events_expr)
        .filter("time IS NOT NULL")
    )
    order_by = ["time", "placed", "returned", "order_id"]
    running_counts = with_running_totals(
        events, ["customer_id"], order_by, ["placed", "returned"]
    )
    return running_counts.filter("placed = 0 AND returned = 0").selectExpr(
        "order_id",
        "customer_id",
        "time AS order_date",
        "placed_before AS prior_orders",
        "returned_before AS prior_returned",
        f"1 - {safe_divide('returned_before', 'placed_before')} AS trust_score",
    )


def customer_trust_levels(
    scored: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute customer trust as the share of orders not returned, discounted by the fraud score.

    Trust levels use the same thresholds as risk levels, so a flagged customer never has high trust.
    """
    by_customer = order_outcomes(orders, returns).groupBy("customer_id")
    return_counts = by_customer.agg(
        *named_columns(returned_orders="count_if(came_back)")
    )
    return scored.join(return_counts, "customer_id").selectExpr(
        "customer_id",
        "total_orders",
        "returned_orders",
        "1 - returned_orders / total_orders AS history_trust",
        "fraud_score",
        "history_trust * (1 - fraud_score) AS adjusted_trust",
        f"{risk_level('round(adjusted_trust, 9)')} AS trust_level",
    )
