"""Inject synthetic returns with known fraud patterns for any orders table."""

from pyspark.sql import DataFrame

from returnrisk.config import APPROVED, REJECTED, DetectorSettings
from returnrisk.features.facts import distinct_orders
from returnrisk.features.labels import attach_labels
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.dates import add_days
from returnrisk.functions.draws import DeterministicRandom
from returnrisk.functions.numeric import known
from returnrisk.operators.joins import lookup_join
from returnrisk.sources.schemas import ORDERS, PRODUCTS, require_columns

FRAUD_TYPES = ("wardrobing", "empty_box", "excessive_returner", "fake_tracking")

# Fraud types with elevated return rates: (multiplier on the product's base rate, max probability).
FRAUD_RETURN_BOOSTS = {
    "wardrobing": (2.5, 0.6),
    "empty_box": (2.5, 0.6),
    "excessive_returner": (4.0, 0.8),
}

# All return reasons, followed by the fraud-only subset and the reasons for specific fraud types.
RETURN_REASONS = (
    "Defective item",
    "Wrong size",
    "Not as described",
    "Changed mind",
    "Damaged in shipping",
    "Wrong item sent",
    "Quality issues",
    "Empty box received",
    "Item used/worn",
    "Better price found",
)
FRAUD_ONLY_REASONS = ("Empty box received", "Item used/worn", "Defective item")
WARDROBING_REASONS = ("Wrong size", "Not as described", "Quality issues")
EMPTY_BOX_REASON = "Empty box received"
LEGITIMATE_REASONS = tuple(
    reason for reason in RETURN_REASONS if reason not in FRAUD_ONLY_REASONS
)

# Days from delivery to return, and parameters for rejections, refunds and tracking.
LEGITIMATE_MEAN_DAYS = 7
WARDROBING_DAYS = (25, 30)
OTHER_FRAUD_DAYS = (1, 14)
FRAUD_REJECTION_PROBABILITY = 0.3
REFUND_FRACTION_RANGE = (0.8, 1.0)
MISSING_TRACKING_PROBABILITY = 0.1


def _with_return_probability(
    customers: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    require_columns(products, PRODUCTS.name, ["base_return_rate"])
    base_rates = products.selectExpr(
        "product_id", f"{known('base_return_rate')} AS base"
    )
    boost_clauses = " ".join(
        f"WHEN is_fraudster AND fraud_type = {literal(fraud_type)}"
        f" THEN least({literal(max_probability)}, {literal(multiplier)} * base)"
        for fraud_type, (multiplier, max_probability) in FRAUD_RETURN_BOOSTS.items()
    )
    probability = f"CASE WHEN base IS NULL THEN NULL {boost_clauses} ELSE base END"
    orders_with_rates = lookup_join(
        attach_labels(orders, customers), base_rates, "product_id"
    )
    return orders_with_rates.select("*", *named_columns(return_probability=probability))


def return_propensity(
    customers: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each order's return probability, or null if its product has no base rate."""
    deduplicated = distinct_orders(orders, "customer_id", "product_id")
    return _with_return_probability(customers, products, deduplicated).select(
        *deduplicated.columns, "return_probability"
    )


def inject_returns(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    seed: int = DetectorSettings.seed,
) -> DataFrame:
    """Generate a returns table by sampling each delivered order with its ``return_propensity``."""
    rng = DeterministicRandom(seed, "order_id")
    is_legitimate = "NOT coalesce(is_fraudster, false)"
    behaviour_columns = named_columns(
        days=f"""CASE
            WHEN {is_legitimate} THEN {rng.exponential("days", LEGITIMATE_MEAN_DAYS)}
            WHEN fraud_type = 'wardrobing' THEN {rng.integer("days", *WARDROBING_DAYS)}
            ELSE {rng.integer("days", *OTHER_FRAUD_DAYS)} END""",
        reason=f"""CASE
            WHEN {is_legitimate} THEN {rng.choice("reason", LEGITIMATE_REASONS)}
            WHEN fraud_type = 'wardrobing' THEN {rng.choice("reason", WARDROBING_REASONS)}
            WHEN fraud_type = 'empty_box' THEN {literal(EMPTY_BOX_REASON)}
            ELSE {rng.choice("reason", RETURN_REASONS)} END""",
        rejected=f"is_fraudster AND {rng.chance('rejection', literal(FRAUD_REJECTION_PROBABILITY))}",
    )
    require_columns(orders, ORDERS.name, ["delivery_date"])
    delivered = orders.select(*ORDERS.required, "delivery_date").filter(
        "delivery_date IS NOT NULL"
    )
    # Duplicate orders get the same random values, so only the small sample needs deduplicating.
    returned = (
        _with_return_probability(customers, products, delivered)
        .filter(rng.chance("return", "return_probability"))
        .dropDuplicates(["order_id"])
    )
    refund = (
        f"{known('total_amount')} * {rng.uniform('refund', *REFUND_FRACTION_RANGE)}"
    )
    is_untracked = rng.chance("untracked", literal(MISSING_TRACKING_PROBABILITY))
    return returned.select("*", *behaviour_columns).selectExpr(
        "concat('RET_', order_id) AS return_id",
        "order_id",
        "customer_id",
        "product_id",
        f"{add_days('delivery_date', 'floor(days)')} AS return_date",
        "reason AS return_reason",
        f"if(rejected, {literal(REJECTED)}, {literal(APPROVED)}) AS return_status",
        f"if(rejected, 0D, {refund}) AS refund_amount",
        "days AS days_to_return",
        f"if({is_untracked}, NULL, {rng.token('tracking')}) AS tracking_id",
    )
