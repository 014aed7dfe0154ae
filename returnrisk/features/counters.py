"""The 15 features, defined as SQL formulas over additive counters.

Batch and streaming jobs sum the same counters and apply the same formulas, so their results are
bitwise identical.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column

from returnrisk.config import FeatureRules
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.numeric import from_limbs, known, to_limbs, safe_divide
from returnrisk.functions.risk import has_suspicious_reason, is_late, is_rejected

# A "pair" is one row of orders left-joined to returns. A "return" is a pair with a non-null return
# id. Spending is summed over pairs, and categories are counted whether or not they have any
# returns.
BEHAVIOUR_FORMULAS = {
    "total_orders": "orders",
    "total_returns": "coalesce(returns, 0)",
    "return_rate": safe_divide("returns", "orders"),
    "total_spent": f"coalesce({from_limbs('spent')}, 0D)",
    "total_refunded": f"coalesce({from_limbs('refunded')}, 0D)",
    "avg_order_value": safe_divide(from_limbs("spent"), "priced_pairs"),
    "avg_return_days": safe_divide(from_limbs("days"), "timed_returns"),
    "returns_within_7_days": "coalesce(quick_returns, 0)",
    "late_return_rate": safe_divide("late_returns", "returns"),
    "returned_categories": "coalesce(categories, 0)",
    "expensive_return_rate": safe_divide("expensive_returns", "returns"),
    "rejection_rate": safe_divide("rejections", "returns"),
    "suspicious_reason_rate": safe_divide("suspicious_reasons", "returns"),
}
EXPOSURE_FORMULAS = {
    "avg_product_return_rate": safe_divide(from_limbs("product_rate"), "rated_orders"),
    "avg_product_refund": safe_divide(from_limbs("product_refund"), "rated_orders"),
}
FEATURE_FORMULAS = BEHAVIOUR_FORMULAS | EXPOSURE_FORMULAS

BEHAVIOUR_FEATURES = tuple(BEHAVIOUR_FORMULAS)
FEATURES = tuple(FEATURE_FORMULAS)

# Per-pair counters, derived from the order amount.
PAIR_COUNTERS = {
    "priced_pairs": f"bigint({known('total_amount')} IS NOT NULL)",
    **to_limbs("spent", known("total_amount")),
}

# Per-order counters, derived from the order's aggregated return counters and its product.
EXPENSIVE_COUNTERS = {"expensive_returns": "if(is_expensive, returns, 0L)"}


def exposure_counters(columns: Collection[str]) -> dict[str, str]:
    """Return per-order counter expressions if ``columns`` includes product return statistics."""
    if "return_rate" not in columns:
        return {}
    return {
        "rated_orders": "bigint(product_id IS NOT NULL)",
        **to_limbs("product_rate", "return_rate"),
        **to_limbs("product_refund", "avg_refund"),
    }


def timing_counters(days_expr: str, rules: FeatureRules) -> dict[str, str]:
    """Return per-return counter expressions based on the days from order to return."""
    return {
        "timed_returns": f"bigint({days_expr} IS NOT NULL)",
        "quick_returns": f"bigint({days_expr} <= {literal(float(rules.quick_days))})",
        "late_returns": f"bigint({is_late(rules, days_expr)})",
        **to_limbs("days", days_expr),
    }


def return_counters(columns: Collection[str], rules: FeatureRules) -> dict[str, str]:
    """Return per-return counter expressions. Missing status, reason or days columns are null."""

    def column_or_null(column: str, data_type: str) -> str:
        return column if column in columns else f"{data_type}(NULL)"

    days_expr = known(column_or_null("days_to_return", "double"))
    reason_expr = column_or_null("return_reason", "string")
    has_return_id = "bigint(return_id IS NOT NULL)"
    return {
        "return_rows": "1L",
        "returns": has_return_id,
        "rejections": f"bigint({is_rejected(column_or_null('return_status', 'string'))})",
        "suspicious_reasons": f"bigint({has_suspicious_reason(rules, reason_expr)})",
        **to_limbs("refunded", known("refund_amount")),
        **scaled(timing_counters(days_expr, rules), has_return_id),
    }


def needs_derived_days(columns: Collection[str]) -> bool:
    """Return whether ``days_to_return`` is missing and must be derived from ``return_date``."""
    return "return_date" in columns and "days_to_return" not in columns


def scaled(counters: dict[str, str], factor: str) -> dict[str, str]:
    """Multiply each counter expression by ``factor``."""
    return {name: f"{expr} * {factor}" for name, expr in counters.items()}


def sum_counters(counters: dict[str, str] | Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each counter expression or column, aliased to the counter name."""
    exprs = (
        counters if isinstance(counters, dict) else {name: name for name in counters}
    )
    return named_columns(**{name: f"sum({expr})" for name, expr in exprs.items()})
