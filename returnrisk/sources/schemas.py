"""Schema definitions for all input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


class InputError(ValueError):
    """An input table is missing, lacks a column or contains a value that cannot be parsed."""


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> None:
    """Raise ``InputError`` with the table and column names if ``df`` lacks any of ``columns``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise InputError(
            f"Table '{table_name}' lacks required column(s): {', '.join(missing)}"
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's declared column types and required columns.

    ``extras`` are columns added by a converted marketplace export that no job reads. Each is cast
    to its declared type if all of its values parse, and otherwise passes through unchanged.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    extras: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "string",
        "registration_date": "timestamp_ntz",
        "location": "string",
        "ip_address": "string",
        "is_fraudster": "boolean",
        "fraud_type": "string",
    },
    required=("customer_id",),
)
PRODUCTS = TableSpec(
    "products",
    {
        "product_id": "string",
        "category": "string",
        "price": "double",
        "base_return_rate": "double",
    },
    required=("product_id", "category", "price"),
)
ORDERS = TableSpec(
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "order_date": "timestamp_ntz",
        "delivery_date": "timestamp_ntz",
        "quantity": "int",
        "total_amount": "double",
        "shipping_address": "string",
        "ip_address": "string",
    },
    required=("order_id", "customer_id", "product_id", "total_amount"),
    extras={"unit_price": "double"},
)
RETURNS = TableSpec(
    "returns",
    {
        "return_id": "string",
        "order_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "return_date": "timestamp_ntz",
        "return_reason": "string",
        "return_status": "string",
        "refund_amount": "double",
        "days_to_return": "double",
        "return_address": "string",
        "tracking_id": "string",
    },
    required=("return_id", "order_id", "product_id", "refund_amount"),
    extras={"quantity_returned": "int", "is_fraud": "boolean"},
)
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, RETURNS)

MARKET_CUSTOMERS = TableSpec(
    "customers",
    {"customer_id": "string", "customer_city": "string"},
    required=("customer_id", "customer_city"),
)
MARKET_PRODUCTS = TableSpec(
    "products",
    {"product_id": "string", "product_category_name": "string"},
    required=("product_id", "product_category_name"),
)
MARKET_ORDERS = TableSpec(
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
    },
    required=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ),
)
MARKET_ITEMS = TableSpec(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "price": "double",
    },
    required=("order_id", "order_item_id", "product_id", "price"),
)
MARKET_REVIEWS = TableSpec(
    "reviews",
    {"order_id": "string", "review_score": "int"},
    required=("order_id", "review_score"),
)
MARKET_TABLES = (
    MARKET_CUSTOMERS,
    MARKET_PRODUCTS,
    MARKET_ORDERS,
    MARKET_ITEMS,
    MARKET_REVIEWS,
)

CATEGORY_NAMES = TableSpec(
    "category_names",
    {"product_category_name": "string", "product_category_name_english": "string"},
    required=("product_category_name", "product_category_name_english"),
)
ORDER_UPLOADS = TableSpec(
    "order_uploads",
    {"record_id": "bigint", "file_id": "bigint", "received_at": "timestamp_ntz"}
    | dict.fromkeys(ORDERS.columns, "string"),
    required=("record_id", "received_at", *ORDERS.columns),
)
REASON_LEXICON = TableSpec(
    "reason_lexicon",
    {"term": "string", "kind": "string", "weight": "int"},
    required=("term", "kind", "weight"),
)
POLICY_RULES = TableSpec(
    "policy_rules",
    {"category": "string", "window_days": "int", "returnable": "boolean"},
    required=("category", "window_days", "returnable"),
)
