"""Review prioritization and score distribution reports, built from the scored table."""

from pyspark.sql import DataFrame

from returnrisk.config import Filters
from returnrisk.detectors.ensemble import IS_FLAGGABLE, FLAGS, VOTES
from returnrisk.features.scaling import FeatureScaler
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.numeric import safe_divide, total
from returnrisk.functions.risk import is_suspicious, label_status, risk_level
from returnrisk.operators.grids import aggregate_over_grid
from returnrisk.operators.running import top_n_rows

CORRELATED_FEATURES = (
    "return_rate",
    "avg_return_days",
    "late_return_rate",
    "suspicious_reason_rate",
    "expensive_return_rate",
)


def _top_n_by_score(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by fraud score.

    With only four possible scores most rows tie, so ``customer_id`` is used as a
    deterministic tiebreaker.
    """
    return top_n_rows(scored, ["-fraud_score", "customer_id"], limit)


def top_suspicious(scored: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-scoring customers, without applying a minimum score."""
    return _top_n_by_score(scored, limit).select(
        "position",
        "customer_id",
        "fraud_score",
        "return_rate",
        "total_returns",
        "late_return_rate",
        "suspicious_reason_rate",
        "is_fraudster",
        "fraud_type",
    )


def suspicious_customers(scored: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Return all customers matching the filters."""
    return scored.filter(is_suspicious(filters)).selectExpr(
        "customer_id",
        "fraud_score",
        f"{risk_level()} AS risk_level",
        "return_rate",
        "total_returns",
        "total_refunded",
        "statistical_anomaly",
    )


def review_queue(
    scored: DataFrame, filters: Filters = Filters(), limit: int = 20
) -> DataFrame:
    """Return the top-scoring customers matching the filters, with risk level and label status."""
    return _top_n_by_score(scored.filter(is_suspicious(filters)), limit).selectExpr(
        "position",
        "customer_id",
        f"{risk_level()} AS risk_level",
        f"{label_status()} AS label_status",
        "fraud_score",
        "return_rate",
        "total_returns",
        "late_return_rate",
    )


def customer_profiles(scored: DataFrame) -> DataFrame:
    """Return each customer's score, risk level, label status and key metrics."""
    return scored.selectExpr(
        "customer_id",
        "fraud_score",
        f"{risk_level()} AS risk_level",
        f"{label_status()} AS label_status",
        "return_rate",
        "total_orders",
        "total_returns",
        "avg_return_days",
    )


def overview_kpis(scored: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Compute a single row of KPIs. The mean return rate covers suspicious customers only."""
    suspicious = is_suspicious(filters)
    return scored.agg(
        *named_columns(
            customers="count(*)",
            suspicious=f"count_if({suspicious})",
            suspicious_share=safe_divide(f"count_if({suspicious})", "count(*)"),
            fraudsters="count_if(is_fraudster)",
            fraudster_share=safe_divide("count_if(is_fraudster)", "count(*)"),
            suspicious_return_rate=f"avg(if({suspicious}, return_rate, NULL))",
        )
    )


def score_histogram(scored: DataFrame) -> DataFrame:
    """Count customers by number of votes and label, including empty bins."""
    counts = scored.groupBy(
        *named_columns(their_votes=VOTES, their_label=label_status(fraud_type="NULL"))
    ).agg(*named_columns(n="count(*)"))
    bins = aggregate_over_grid(
        counts,
        {"votes": range(len(FLAGS) + 1), "label": ("Yes", "No", "Unknown")},
        customers=total("n", "their_label = label AND their_votes = votes"),
        label_total=total("n", "their_label = label"),
    )
    score_expr = f"votes / {len(FLAGS)} AS fraud_score"
    return bins.selectExpr("votes", "label", score_expr, "customers", "label_total")


def feature_correlations(scored: DataFrame) -> DataFrame:
    """Compute Pearson correlations of the main features with each other and with the score.

    A correlation with a constant column is null; Spark's built-in ``corr`` would fail on it.
    """

    def pearson_expr(*pair: str) -> str:
        x, y = sorted(pair)
        r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        clamped = "1D" if x == y else f"least(1D, greatest(-1D, {r}))"
        return f"if(min({x}) < max({x}) AND min({y}) < max({y}), {clamped}, NULL)"

    columns = (*CORRELATED_FEATURES, "fraud_score")
    row_exprs = (
        f"struct({literal(feature)} AS feature, "
        + ", ".join(
            f"{pearson_expr(feature, column)} AS r_{column}" for column in columns
        )
        + ")"
        for feature in CORRELATED_FEATURES
    )
    return scored.agg(
        *named_columns(matrix=f"array({', '.join(row_exprs)})")
    ).selectExpr("inline(matrix)")


def risk_factor_breakdown(
    features: DataFrame, scaler: FeatureScaler, top_n: int = 3
) -> DataFrame:
    """Return the top features by absolute z-score per customer with returns, without a shuffle."""
    factor_structs = ", ".join(
        f"struct(-round(abs({z}), 6) AS rank, {literal(name)} AS feature,"
        f" double({name}) AS value, {z} AS z)"
        for name, z in scaler.standardized().items()
    )
    top_factors = f"slice(sort_array(array({factor_structs})), 1, {top_n})"
    return (
        features.filter(IS_FLAGGABLE)
        .selectExpr("customer_id", f"posexplode({top_factors}) AS (index, factor)")
        .selectExpr(
            "customer_id",
            "index + 1 AS position",
            "factor.feature",
            "factor.value",
            "factor.z",
        )
    )
