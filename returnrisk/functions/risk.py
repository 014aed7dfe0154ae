"""SQL expressions for return risk indicators, risk levels, label status and analyst filters."""

from returnrisk.config import REJECTED, FeatureRules, Filters
from returnrisk.functions.columns import literal
from returnrisk.functions.numeric import known

# Minimum score per level. Two of three detector votes score below 0.67, so HIGH needs all three.
MEDIUM_RISK_THRESHOLD = 0.33
HIGH_RISK_THRESHOLD = 0.67
LOW, MEDIUM, HIGH = RISK_LEVELS = ("LOW", "MEDIUM", "HIGH")


def is_late(rules: FeatureRules, days: str = "days_to_return") -> str:
    """Check whether a return was made near the end of the return window."""
    return f"({known(days)} >= {literal(float(rules.late_days))})"


def is_rejected(status: str = "return_status") -> str:
    """Check whether a return was rejected."""
    return f"({status} = {literal(REJECTED)})"


def has_suspicious_reason(rules: FeatureRules, reason: str = "return_reason") -> str:
    """Check whether a return's reason exactly matches one of the suspicious reasons."""
    return f"array_contains({literal(rules.suspicious_reasons)}, {reason})"


def risk_level(score: str = "fraud_score") -> str:
    """Bucket a score into LOW, MEDIUM or HIGH."""
    return (
        f"CASE WHEN {score} >= {literal(HIGH_RISK_THRESHOLD)} THEN '{HIGH}'"
        f" WHEN {score} >= {literal(MEDIUM_RISK_THRESHOLD)} THEN '{MEDIUM}' ELSE '{LOW}' END"
    )


def risk_rank(level: str) -> str:
    """Map a risk level to its ordinal, from 1 for LOW to 3 for HIGH."""
    return f"array_position({literal(RISK_LEVELS)}, {level})"


def label_status(label: str = "is_fraudster", fraud_type: str = "fraud_type") -> str:
    """Map a label to the fraud type (or 'Yes') if true, 'No' if false and 'Unknown' if null."""
    return (
        f"CASE WHEN {label} THEN coalesce({fraud_type}, 'Yes')"
        f" WHEN NOT {label} THEN 'No' ELSE 'Unknown' END"
    )


def is_flagged(filters: Filters) -> str:
    """Check whether the fraud score is at least ``filters.min_score``."""
    return f"(fraud_score >= {literal(float(filters.min_score))})"


def is_suspicious(filters: Filters) -> str:
    """Check whether a customer meets both the score and the return rate threshold."""
    return f"({is_flagged(filters)} AND return_rate >= {literal(float(filters.min_return_rate))})"
