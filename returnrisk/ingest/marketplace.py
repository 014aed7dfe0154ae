"""Convert a raw marketplace export into the four standard tables.

The marketplace has multi-line orders and no return records. Each order is represented by its first
line item, and a negative review or a cancellation is used as a proxy for a return.
"""

from pyspark.sql import DataFrame

from returnrisk.config import APPROVED
from returnrisk.features.facts import with_category
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.dates import add_days
from returnrisk.functions.numeric import known, stable_sum
from returnrisk.operators.joins import lookup_join
from returnrisk.sources.datasets import MarketplaceExport, Shop
from returnrisk.sources.schemas import MARKET_ORDERS

# Proxy return criteria, reason labels and the assumed delay from purchase to return.
MAX_NEGATIVE_REVIEW_SCORE = 2
CANCELED_STATUS = "canceled"
NEGATIVE_REVIEW = "Negative review"
ORDER_CANCELED = "Order canceled"
ASSUMED_RETURN_DAYS = 30


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Map customers to the standard schema. The export has no addresses or labels."""
    return customers.selectExpr(
        "customer_id",
        "customer_city AS location",
        "CAST(NULL AS timestamp_ntz) AS registration_date",
        "string(NULL) AS ip_address",
        "boolean(NULL) AS is_fraudster",
        "string(NULL) AS fraud_type",
    )


def standardize_products(products: DataFrame, items: DataFrame) -> DataFrame:
    """Map products to the standard schema, using the mean sale price as ``price``."""
    price = known("price")
    avg_prices = items.groupBy("product_id").agg(
        *named_columns(price=f"try_divide({stable_sum(price)}, count({price}))")
    )
    categories = products.selectExpr("product_id", "product_category_name AS category")
    return categories.join(avg_prices, "product_id", "left").selectExpr(
        "*", "double(NULL) AS base_return_rate"
    )


def first_item_per_order(items: DataFrame) -> DataFrame:
    """Return each order's lowest line number, first non-null product and first non-null price."""

    def first_non_null(value: str) -> str:
        return f"min_by({value}, if({value} IS NULL, NULL, order_item_id))"

    return items.groupBy("order_id").agg(
        *named_columns(
            order_item_id="min(order_item_id)",
            product_id=first_non_null("product_id"),
            price=first_non_null(known("price")),
        )
    )


def standardize_orders(orders: DataFrame, first_items: DataFrame) -> DataFrame:
    """Map orders to the standard single-product schema.

    The export has no quantities, so the line number is used as the quantity.
    """
    joined = orders.select(*MARKET_ORDERS.columns).join(first_items, "order_id", "left")
    return joined.selectExpr(
        "order_id",
        "customer_id",
        "product_id",
        "order_purchase_timestamp AS order_date",
        "order_delivered_customer_date AS delivery_date",
        "order_item_id AS quantity",
        "price AS unit_price",
        "price * order_item_id AS total_amount",
        "string(NULL) AS shipping_address",
        "string(NULL) AS ip_address",
    )


def return_candidates(
    orders: DataFrame, reviews: DataFrame, order_products: DataFrame | None = None
) -> DataFrame:
    """Return one row per order with a negative review or a cancellation; reviews take precedence.

    All inputs are unioned into one aggregation by order, which works in both batch and streaming
    and is independent of arrival order. ``order_products`` (order_id, product_id) adds each order's
    product.
    """
    order_events = orders.selectExpr(
        "order_id",
        "struct(customer_id, order_purchase_timestamp AS purchased_at) AS sale",
        f"order_status = {literal(CANCELED_STATUS)} AS canceled",
    )
    negative_reviews = reviews.filter(f"review_score <= {MAX_NEGATIVE_REVIEW_SCORE}")
    events = order_events.unionByName(
        negative_reviews.selectExpr("order_id", "true AS panned"),
        allowMissingColumns=True,
    )
    reason_expr = (
        f"CASE WHEN bool_or(panned) THEN {literal(NEGATIVE_REVIEW)}"
        f" WHEN bool_or(canceled) THEN {literal(ORDER_CANCELED)} END"
    )
    aggregates = {"return_reason": reason_expr}
    if order_products is not None:
        events = events.unionByName(order_products, allowMissingColumns=True)
        aggregates["product_id"] = "max(product_id)"
    return (
        events.groupBy("order_id")
        .agg(*named_columns(sale="max(sale)", **aggregates))
        .filter("sale IS NOT NULL AND return_reason IS NOT NULL")
        .select("order_id", "sale.*", *aggregates)
    )


def proxy_returns(candidates: DataFrame, first_items: DataFrame) -> DataFrame:
    """Convert ``return_candidates`` output to standard returns of each order's first product."""
    return standardize_returns(candidates.join(first_items, "order_id", "left"))


def standardize_returns(candidates: DataFrame) -> DataFrame:
    """Map candidates with a ``product_id`` column to the standard returns schema.

    Every return is approved, has a null refund and is dated a fixed delay after the purchase.
    """
    return candidates.selectExpr(
        "concat('RET_', order_id) AS return_id",
        "order_id",
        "customer_id",
        "product_id",
        f"{add_days('purchased_at', str(ASSUMED_RETURN_DAYS))} AS return_date",
        "return_reason",
        "1 AS quantity_returned",
        "double(NULL) AS refund_amount",
        f"{literal(APPROVED)} AS return_status",
        "boolean(NULL) AS is_fraud",
        f"if(purchased_at IS NULL, NULL, double({ASSUMED_RETURN_DAYS})) AS days_to_return",
        "string(NULL) AS return_shipping_address",
    )


def to_shop(export: MarketplaceExport) -> Shop:
    """Build all four standard tables as lazy DataFrames."""
    first_items = first_item_per_order(export.order_items)
    return Shop(
        standardize_customers(export.customers),
        standardize_products(export.products, export.order_items),
        standardize_orders(export.orders, first_items),
        proxy_returns(return_candidates(export.orders, export.reviews), first_items),
    )


def category_translation(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Look up each product's English category name, falling back to the original name."""
    return lookup_join(products, translations, "product_category_name").selectExpr(
        "product_id",
        "product_category_name AS category",
        "coalesce(product_category_name_english, product_category_name) AS category_english",
        "product_category_name_english IS NOT NULL AS translated",
    )


def category_return_rates(
    orders: DataFrame, candidates: DataFrame, translated_products: DataFrame
) -> DataFrame:
    """Count standardized orders, negative reviews and cancellations per English category."""
    outcomes = orders.join(
        candidates.select("order_id", "return_reason"), "order_id", "left"
    )
    english_categories = translated_products.selectExpr(
        "product_id", "category_english AS category"
    )
    return (
        with_category(outcomes, english_categories)
        .groupBy("category")
        .agg(
            *named_columns(
                order_count="count(*)",
                negative_reviews=f"count_if(return_reason = {literal(NEGATIVE_REVIEW)})",
                cancellations=f"count_if(return_reason = {literal(ORDER_CANCELED)})",
                return_rate="count(return_reason) / count(*)",
            )
        )
    )
