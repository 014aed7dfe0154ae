"""Batch computation of the customer feature table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.config import FeatureRules
from returnrisk.features import counters
from returnrisk.features.products import (
    build_catalogue,
    distinct_categories,
    product_profiles,
    product_return_stats,
)
from returnrisk.functions.columns import named_columns
from returnrisk.functions.dates import whole_days_between
from returnrisk.operators.joins import lookup_join
from returnrisk.session import run_concurrently
from returnrisk.sources.schemas import ORDERS, PRODUCTS, RETURNS, require_columns

# Orders with roughly HOT_ORDER_ROWS rows or more are pre-aggregated before the shuffle to limit
# skew. Only the most frequent keys are tracked, since no other key can hold a large share of the
# rows. Both settings affect performance only.
HOT_ORDER_ROWS = 1_000_000
MAX_HOT_ORDERS = 10_000


def engineer_features(
    products: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Compute all 15 features for every customer with an order. No feature is null.

    If ``returns`` has no status or reason column, the corresponding rate is 0. If it has no
    ``days_to_return`` column, the value is derived from the order date.
    """
    _require_inputs(products, orders, returns)
    profiles = product_profiles(products, orders, returns, rules)
    totals = _customer_totals(products, profiles, orders, returns, rules)
    return totals.select("customer_id", *named_columns(**counters.FEATURE_FORMULAS))


def customer_features(
    products: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Compute the 13 features that depend only on a customer's own orders and returns."""
    _require_inputs(products, orders, returns)
    totals = _customer_totals(
        products, build_catalogue(products, rules), orders, returns, rules
    )
    return totals.select("customer_id", *named_columns(**counters.BEHAVIOUR_FORMULAS))


def customer_product_exposure(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the two features based on the return rates and refunds of a customer's products."""
    orders_with_stats = lookup_join(
        orders.filter("customer_id IS NOT NULL").select("customer_id", "product_id"),
        product_return_stats(orders, returns),
        "product_id",
    )
    order_counters = counters.exposure_counters(orders_with_stats.columns)
    totals = orders_with_stats.groupBy("customer_id").agg(
        *counters.sum_counters(order_counters)
    )
    return totals.select("customer_id", *named_columns(**counters.EXPOSURE_FORMULAS))


def _require_inputs(products: DataFrame, orders: DataFrame, returns: DataFrame) -> None:
    for df, spec in ((products, PRODUCTS), (orders, ORDERS), (returns, RETURNS)):
        require_columns(df, spec.name, spec.required)


def _with_days_to_return(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive ``days_to_return`` from the order and return dates if the column is missing."""
    if not counters.needs_derived_days(returns.columns):
        return returns
    require_columns(orders, ORDERS.name, ["order_date"])
    order_dates = orders.groupBy("order_id").agg(
        *named_columns(_placed="min(order_date)")
    )
    days_expr = (
        f"double({whole_days_between('_placed', 'return_date')}) AS days_to_return"
    )
    return lookup_join(returns, order_dates, "order_id").selectExpr(
        "* EXCEPT (_placed)", days_expr
    )


def _collapse_hot_orders(orders: DataFrame) -> DataFrame:
    """Drop rows with a null customer and pre-aggregate the duplicates of hot order ids.

    ``copies`` is the number of input rows each output row represents: 1 unless the order is hot.
    """
    valid_orders = orders.filter("customer_id IS NOT NULL").select(*ORDERS.required)
    order_hash, min_count = F.xxhash64("order_id"), 50
    sampled = orders.select(order_hash.alias("hashed")).sample(
        min(1.0, min_count / HOT_ORDER_ROWS), 0
    )
    frequent_keys = (
        sampled.groupBy("hashed").count().filter(F.col("count") >= min_count)
    )
    hot_keys = [
        row.hashed
        for row in frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_ORDERS)
    ]
    unaggregated = valid_orders.selectExpr("*", "1L AS copies")
    if not hot_keys:
        return unaggregated
    aggregated = (
        valid_orders.filter(order_hash.isin(hot_keys))
        .groupBy(*valid_orders.columns)
        .agg(*named_columns(copies="count(*)"))
    )
    return unaggregated.filter(~order_hash.isin(hot_keys)).union(aggregated)


def _customer_totals(
    products: DataFrame,
    profiles: DataFrame,
    orders: DataFrame,
    returns: DataFrame,
    rules: FeatureRules,
) -> DataFrame:
    """Sum every counter per customer.

    Returns are aggregated per order before the join, so duplicate keys on both sides cannot cause
    a many-to-many fan-out. The window that flags duplicate order rows for the distinct order count
    reuses the join's shuffle. Partial aggregation limits skew from very large accounts in the
    shuffle by customer.
    """
    returns = _with_days_to_return(returns, orders)
    return_counters = counters.return_counters(returns.columns, rules)
    returns_per_order = returns.groupBy("order_id").agg(
        *counters.sum_counters(return_counters)
    )

    collapsed_orders, category_count_expr = run_concurrently(
        orders.sparkSession,
        [
            partial(_collapse_hot_orders, orders),
            partial(distinct_categories, products),
        ],
    )
    order_counters = {
        **counters.scaled(counters.PAIR_COUNTERS, "coalesce(return_rows, 1)"),
        **{name: name for name in return_counters},
        **counters.EXPENSIVE_COUNTERS,
        **counters.exposure_counters(profiles.columns),
    }
    is_duplicate = "customer_id <=> lag(customer_id) OVER (PARTITION BY order_id ORDER BY customer_id)"
    return (
        lookup_join(collapsed_orders, profiles, "product_id")
        .withColumn("is_repeat", F.expr(is_duplicate))
        .join(returns_per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            *counters.sum_counters(counters.scaled(order_counters, "copies")),
            *named_columns(
                orders="count(if(is_repeat, NULL, order_id))",
                categories=category_count_expr,
            ),
        )
    )
