"""Evaluate and tune the detectors against labels. Unlabelled customers belong to neither class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from returnrisk.config import DetectorSettings, Filters
from returnrisk.detectors.density import density_radii, role_at_radius
from returnrisk.detectors.ensemble import IS_FLAGGABLE, FLAGS, VOTES
from returnrisk.detectors.zscore import max_z
from returnrisk.features.facts import distinct_orders, order_refunds
from returnrisk.features.scaling import FeatureScaler, unpivot_features
from returnrisk.functions.columns import literal, named_columns
from returnrisk.functions.numeric import known, safe_divide, total
from returnrisk.functions.risk import RISK_LEVELS, is_flagged, label_status, risk_level
from returnrisk.operators.grids import (
    aggregate_over_grid,
    append_null_row,
    with_overall_aggregates,
)
from returnrisk.operators.running import with_running_totals

DETECTOR_TITLES = {
    "isolation_anomaly": "Isolation Anomaly",
    "dbscan_anomaly": "Dbscan Anomaly",
    "statistical_anomaly": "Statistical Anomaly",
}
COMPOSITE_TITLE = "Composite Score"
UNSCORED_LEVEL = "NEW"

METRICS = {
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "fraudsters"),
    "f1": safe_divide("2 * tp", "tp + fp + fraudsters"),
}


def _count_by_label(scored: DataFrame, **group_exprs: str) -> DataFrame:
    """Count customers as ``n``, grouped by label and ``group_exprs``."""
    return scored.groupBy("is_fraudster", *named_columns(**group_exprs)).agg(
        *named_columns(n="count(*)")
    )


def _confusion_matrix_aggs(predicted: str) -> dict[str, str]:
    """Build confusion matrix aggregate expressions over rows weighted by the count ``n``."""
    return {
        "tp": total("n", f"({predicted}) AND is_fraudster"),
        "fp": total("n", f"({predicted}) AND NOT is_fraudster"),
        "tn": total("n", f"NOT ({predicted}) AND NOT is_fraudster"),
        "fn": total("n", f"NOT ({predicted}) AND is_fraudster"),
        "fraudsters": total("n", "is_fraudster"),
        "non_fraudsters": total("n", "NOT is_fraudster"),
    }


def evaluate_performance(scored: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Compute confusion matrix, precision, recall and F1 per detector and the composite score."""
    titles = DETECTOR_TITLES | {"composite": COMPOSITE_TITLE}
    counts = _count_by_label(
        scored, **{flag: flag for flag in FLAGS}, composite=is_flagged(filters)
    )
    when_clauses = " ".join(
        f"WHEN {literal(title)} THEN {flag}" for flag, title in titles.items()
    )
    matrices = aggregate_over_grid(
        counts,
        {"method": list(titles.values())},
        **_confusion_matrix_aggs(f"CASE method {when_clauses} END"),
    )
    rounded_metrics = {name: f"bround({metric}, 3)" for name, metric in METRICS.items()}
    return matrices.select("*", *named_columns(**rounded_metrics))


def metrics_long(performance: DataFrame) -> DataFrame:
    """Unpivot the output of ``evaluate_performance`` to (method, metric, score) for a bar chart."""
    return performance.unpivot("method", list(METRICS), "metric", "score")


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute one ROC point per vote threshold, with the AUC and a flag for the best F1."""
    counts = aggregate_over_grid(
        _count_by_label(scored, votes=VOTES),
        {"min_votes": range(len(FLAGS) + 2)},
        **_confusion_matrix_aggs("votes >= min_votes"),
        tp_gained=total("n", "votes = min_votes AND is_fraudster"),
        fp_gained=total("n", "votes = min_votes AND NOT is_fraudster"),
    )
    rates = {
        "tpr": METRICS["recall"],
        "fpr": safe_divide("fp", "non_fraudsters"),
        "f1": METRICS["f1"],
    }
    trapezoid = "try_divide(fp_gained, non_fraudsters) * try_divide(tp - tp_gained / 2, fraudsters)"
    points = with_overall_aggregates(
        counts.select("*", *named_columns(**rates)),
        auc=f"sum({trapezoid})",
        best="max(struct(f1, min_votes)).min_votes",
    )
    output_cols = (
        "min_votes",
        "fraudsters",
        "non_fraudsters",
        "tp",
        "fp",
        *rates,
        "auc",
    )
    return points.selectExpr(*output_cols, "min_votes = best AS is_best")


def threshold_grid(scored: DataFrame) -> DataFrame:
    """Compute alert volume, precision and recall per score and return rate threshold (step 0.1)."""
    tenths = range(11)

    def bucket_expr(column: str) -> str:
        return " + ".join(
            f"int({column} >= {literal(tenth / 10)})" for tenth in tenths[1:]
        )

    meets_thresholds = "score_reached >= score_tenths AND rate_reached >= rate_tenths"
    grid_counts = aggregate_over_grid(
        _count_by_label(
            scored,
            score_reached=bucket_expr("fraud_score"),
            rate_reached=bucket_expr("return_rate"),
        ),
        {"score_tenths": tenths, "rate_tenths": tenths},
        suspicious=total("n", meets_thresholds),
        **_confusion_matrix_aggs(meets_thresholds),
    )
    metric_cols = named_columns(
        precision=METRICS["precision"], recall=METRICS["recall"]
    )
    return grid_counts.select(
        "score_tenths",
        "rate_tenths",
        "suspicious",
        "tp",
        "fp",
        "fraudsters",
        *metric_cols,
    )


def detector_agreement(scored: DataFrame) -> DataFrame:
    """Count customers by label for each of the eight combinations of detector flags."""
    flags_match = " AND ".join(f"their_{flag} = {flag}" for flag in FLAGS)
    return aggregate_over_grid(
        _count_by_label(scored, **{f"their_{flag}": flag for flag in FLAGS}),
        dict.fromkeys(FLAGS, (False, True)),
        customers=total("n", flags_match),
        fraudsters=total("n", f"{flags_match} AND is_fraudster"),
        non_fraudsters=total("n", f"{flags_match} AND NOT is_fraudster"),
        unreviewed=total("n", f"{flags_match} AND is_fraudster IS NULL"),
        statistical_total=total("n", "their_statistical_anomaly = statistical_anomaly"),
    )


def feature_auc(labelled: DataFrame) -> DataFrame:
    """Compute per-feature AUC: the probability that a fraudster's value exceeds a non-fraudster's.

    Ties count as 0.5. Pairs are counted from ranks (Mann-Whitney U), which avoids a cross join.
    """
    values = unpivot_features(
        append_null_row(labelled.filter("is_fraudster IS NOT NULL")), "is_fraudster"
    )
    counts = values.groupBy("feature", *named_columns(value="round(value, 8)")).agg(
        *named_columns(
            guilty="count_if(is_fraudster)", cleared="count_if(NOT is_fraudster)"
        )
    )
    u_statistic = "sum(guilty * (cleared_before + cleared / 2))"
    return (
        with_running_totals(counts, ["feature"], ["value"], ["cleared"])
        .groupBy("feature")
        .agg(
            *named_columns(
                fraudsters="sum(guilty)",
                non_fraudsters="sum(cleared)",
                auc=f"try_divide({u_statistic}, double(sum(guilty)) * sum(cleared))",
            )
        )
    )


def zscore_cutoff_sweep(
    labelled: DataFrame,
    scaler: FeatureScaler,
    cutoffs: Sequence[float] = (1, 2, 3, 4, 5, 6),
) -> DataFrame:
    """Compute alert volume, confusion counts and F1 of the z-score detector at each cutoff."""
    when_clauses = " ".join(
        f"WHEN z > {c} THEN {literal(c)}" for c in sorted(cutoffs, reverse=True)
    )
    counts = _count_by_label(
        labelled.selectExpr("*", f"{max_z(scaler)} AS z"),
        highest_passed=f"if({IS_FLAGGABLE}, CASE {when_clauses} END, NULL)",
    )
    flagged = "coalesce(highest_passed >= cutoff, false)"
    grid_counts = aggregate_over_grid(
        counts,
        {"cutoff": cutoffs},
        flagged=total("n", flagged),
        **_confusion_matrix_aggs(flagged),
    )
    return grid_counts.select(
        "cutoff", "flagged", "tp", "fp", "fn", *named_columns(f1=METRICS["f1"])
    )


def dbscan_radius_sweep(
    labelled_vectors: DataFrame,
    radii_hundredths: Sequence[int] = (25, 50, 100, 200),
    min_neighbors: int = DetectorSettings.min_neighbors,
) -> DataFrame:
    """Evaluate exact DBSCAN at each radius, using a single neighbour search.

    Reports core, border and noise counts, alert volume, and true and false positives.
    """
    customers = density_radii(
        labelled_vectors, [h / 100 for h in radii_hundredths], min_neighbors
    )
    role = role_at_radius("radius_hundredths / 100")
    flagged = f"{role} = 'noise' AND {IS_FLAGGABLE}"
    role_aggs = {
        name: total("n", f"{role} = '{name}'") for name in ("core", "border", "noise")
    }
    grid_counts = aggregate_over_grid(
        customers.selectExpr("*", "1L AS n"),
        {"radius_hundredths": radii_hundredths},
        **role_aggs,
        flagged=total("n", flagged),
        **_confusion_matrix_aggs(flagged),
    )
    return grid_counts.select("radius_hundredths", *role_aggs, "flagged", "tp", "fp")


def flags_by_label(scored: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Count each detector's flags by label status: each fraud type, cleared and unlabelled."""
    flagged_count = f"count_if({is_flagged(filters)})"
    return scored.groupBy(*named_columns(label_status=label_status())).agg(
        *named_columns(
            customers="count(*)",
            with_returns=f"count_if({IS_FLAGGABLE})",
            isolation_flags="count_if(isolation_anomaly)",
            dbscan_flags="count_if(dbscan_anomaly)",
            statistical_flags="count_if(statistical_anomaly)",
            flagged=flagged_count,
            flagged_share=f"{flagged_count} / count(*)",
        )
    )


def forward_backtest(
    scored: DataFrame, later_orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Summarize the outcomes of orders placed after scoring, by risk level. Requires no labels.

    Unscored customers are assigned the level NEW. Every level gets a row, even if it is empty.
    """
    valid_orders = later_orders.filter("customer_id IS NOT NULL")
    outcomes = (
        distinct_orders(valid_orders, "customer_id", "total_amount")
        .join(order_refunds(returns), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                orders="count(*)",
                returned="count(refund)",
                paid=total(known("total_amount")),
                refund=total("refund"),
            )
        )
    )
    levels = scored.select("customer_id", *named_columns(level=risk_level()))
    is_level = f"coalesce(level, {literal(UNSCORED_LEVEL)}) = risk_level"
    return aggregate_over_grid(
        levels.join(outcomes, "customer_id", "full"),
        {"risk_level": (*RISK_LEVELS, UNSCORED_LEVEL)},
        customers=f"count_if({is_level} AND customer_id IS NOT NULL)",
        active_customers=f"count_if({is_level} AND orders > 0)",
        later_orders=total("orders", is_level),
        returned_orders=total("returned", is_level),
        return_rate=safe_divide(total("returned", is_level), total("orders", is_level)),
        overall_return_rate=safe_divide("sum(returned)", "sum(orders)"),
        mean_customer_rate=f"coalesce(avg(if({is_level}, returned / orders, NULL)), 0D)",
        revenue=total("paid", is_level),
        refunded=total("refund", is_level),
    )
