"""Generate a labelled synthetic shop dataset of any size. Values are derived by hashing row ids."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.dates import add_days
from returnrisk.functions.draws import DeterministicRandom
from returnrisk.labelled.planting import FRAUD_TYPES, inject_returns
from returnrisk.operators.joins import lookup_join
from returnrisk.sources.datasets import Shop
from returnrisk.sources.schemas import ORDERS, RETURNS

# Product catalogue: categories, high-return categories, base return rates and price range.
CATEGORIES = (
    "Electronics",
    "Fashion",
    "Home & Garden",
    "Sports",
    "Books",
    "Beauty",
    "Jewelry",
    "Automotive",
    "Toys",
    "Health",
)
RETURN_PRONE_CATEGORIES = ("Fashion", "Jewelry")
RETURN_PRONE_RATE = 0.15
DEFAULT_RETURN_RATE = 0.08
PRICE_RANGE = (10.0, 500.0)

# Id formats, and inclusive ranges in days or units.
CUSTOMER_ID_FORMAT = "CUST_%06d"
PRODUCT_ID_FORMAT = "PROD_%06d"
ORDER_ID_FORMAT = "ORD_%08d"
ACCOUNT_AGE_RANGE = (0, 730)
ORDER_AGE_RANGE = (0, 365)
DELIVERY_DAYS = (1, 6)
QUANTITY_RANGE = (1, 3)


@dataclass(frozen=True)
class SyntheticSpec:
    """Parameters of a synthetic dataset. The same spec always generates the same rows."""

    customers: int = 10_000
    orders: int = 10_000
    products: int = 500
    fraud_ratio: float = 0.1
    seed: int = 42
    as_of: date = date(2025, 1, 1)

    def __post_init__(self) -> None:
        if min(self.customers, self.products) < 1 or self.orders < 0:
            raise ValueError(
                "A shop needs a customer and a product, and no negative counts"
            )
        if not 0 <= self.fraud_ratio <= 1:
            raise ValueError("fraud_ratio must lie between 0 and 1")

    def days_ago(self, days: str) -> str:
        """Return a SQL expression for midnight ``days`` days before ``as_of``."""
        return add_days(f"TIMESTAMP_NTZ '{self.as_of}'", f"-{days}")


def _street_address(rng: DeterministicRandom, salt: str) -> str:
    parts = (
        rng.integer(f"{salt} {part}", 1, 500) for part in ("house", "street", "town")
    )
    return f"format_string('%d Street %d, Town %d', {', '.join(parts)})"


def synthetic_customers(spark: SparkSession, spec: SyntheticSpec) -> DataFrame:
    """Generate customers, about ``fraud_ratio`` of whom are fraudsters of a random type."""
    rng = DeterministicRandom(spec.seed, "id")
    octets = ", ".join(rng.integer(f"octet {i}", 0, 255) for i in range(3))
    is_fraudster = rng.chance("fraudster", literal(float(spec.fraud_ratio)))
    return spark.range(spec.customers).select(
        *named_columns(
            customer_id=f"format_string('{CUSTOMER_ID_FORMAT}', id)",
            registration_date=spec.days_ago(
                rng.integer("registration", *ACCOUNT_AGE_RANGE)
            ),
            location=f"concat('Town ', {rng.integer('home town', 1, 500)})",
            ip_address=f"format_string('10.%d.%d.%d', {octets})",
            is_fraudster=is_fraudster,
            fraud_type=f"if({is_fraudster}, {rng.choice('fraud type', FRAUD_TYPES)}, NULL)",
        )
    )


def synthetic_products(spark: SparkSession, spec: SyntheticSpec) -> DataFrame:
    """Generate products with uniformly distributed categories and prices."""
    rng = DeterministicRandom(spec.seed, "id")
    category = rng.choice("category", CATEGORIES)
    is_return_prone = f"array_contains({literal(RETURN_PRONE_CATEGORIES)}, {category})"
    return spark.range(spec.products).select(
        *named_columns(
            product_id=f"format_string('{PRODUCT_ID_FORMAT}', id)",
            category=category,
            price=rng.uniform("price", *PRICE_RANGE),
            base_return_rate=f"if({is_return_prone}, {literal(RETURN_PRONE_RATE)}, {literal(DEFAULT_RETURN_RATE)})",
        )
    )


def synthetic_orders(
    customers: DataFrame, products: DataFrame, spec: SyntheticSpec
) -> DataFrame:
    """Generate a year of orders, uniformly distributed over the customers and products."""
    rng = DeterministicRandom(spec.seed, "id")
    customer_index = rng.integer("buyer", 0, spec.customers - 1)
    product_index = rng.integer("article", 0, spec.products - 1)
    order_date = spec.days_ago(rng.integer("order date", *ORDER_AGE_RANGE))
    orders = customers.sparkSession.range(spec.orders).select(
        *named_columns(
            order_id=f"format_string('{ORDER_ID_FORMAT}', id)",
            customer_id=f"format_string('{CUSTOMER_ID_FORMAT}', {customer_index})",
            product_id=f"format_string('{PRODUCT_ID_FORMAT}', {product_index})",
            order_date=order_date,
            delivery_date=add_days(order_date, rng.integer("delivery", *DELIVERY_DAYS)),
            quantity=f"int({rng.integer('quantity', *QUANTITY_RANGE)})",
            shipping_address=_street_address(rng, "shipping"),
        )
    )
    with_ip = lookup_join(
        orders, customers.select("customer_id", "ip_address"), "customer_id"
    )
    with_price = lookup_join(
        with_ip, products.select("product_id", "price"), "product_id"
    )
    return with_price.selectExpr("*", "price * quantity AS total_amount").select(
        *ORDERS.columns
    )


def synthetic_shop(spark: SparkSession, spec: SyntheticSpec = SyntheticSpec()) -> Shop:
    """Build all four tables as lazy DataFrames, with returns generated by ``inject_returns``."""
    customers = synthetic_customers(spark, spec)
    products = synthetic_products(spark, spec)
    orders = synthetic_orders(customers, products, spec)
    address = _street_address(DeterministicRandom(spec.seed, "order_id"), "return")
    returns = inject_returns(customers, products, orders, spec.seed)
    returns = returns.select("*", *named_columns(return_address=address)).select(
        *RETURNS.columns
    )
    return Shop(customers, products, orders, returns)
