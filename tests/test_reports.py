"""Compare reports on the scored table with reference results computed in pandas."""

import itertools

import numpy as np
import pandas as pd
import pytest

from returnrisk.analytics import drift, evaluation, patterns, rings, triage
from returnrisk.config import Filters
from returnrisk.detectors.ensemble import FLAGS, score_customers
from returnrisk.features.counters import FEATURES
from returnrisk.session import materialize
from returnrisk.sources.datasets import read_shop
from tests.helpers import assert_rows_equal, get_data_dir, in_memory, pandas_to_tuples

STRICT_FILTERS = Filters(min_score=0.6, min_return_rate=0.5)


def safe_divide(numerator, denominator) -> float:
    return numerator / denominator if denominator else 0.0


def compute_confusion_counts(scores: pd.DataFrame, predicted: pd.Series) -> list[int]:
    """Return the true positive, false positive, true negative and false negative counts."""
    flagged = scores[predicted]
    unflagged = scores[~predicted]
    masks = (flagged.guilty, flagged.cleared, unflagged.cleared, unflagged.guilty)
    return [int(mask.sum()) for mask in masks]


@pytest.fixture(scope="module", params=["realistic", "odd"])
def shop(spark, odd_folder, request):
    return read_shop(
        spark, odd_folder if request.param == "odd" else get_data_dir("sf0.01")
    )


@pytest.fixture(scope="module")
def scored(shop):
    return materialize(score_customers(shop))


@pytest.fixture(scope="module")
def scores(scored) -> pd.DataFrame:
    return in_memory(scored)


@pytest.fixture(scope="module")
def ranked(scores) -> pd.DataFrame:
    votes = scores[list(FLAGS)].sum(axis=1)
    fraud_type = scores.fraud_type.fillna("Yes")
    return scores.assign(
        votes=votes,
        risk_level=np.array(["LOW", "MEDIUM", "MEDIUM", "HIGH"])[votes],
        label_status=np.select(
            [scores.guilty, scores.cleared], [fraud_type, "No"], "Unknown"
        ),
    ).sort_values(["fraud_score", "customer_id"], ascending=[False, True])


def apply_filters(ranked: pd.DataFrame, filters: Filters) -> pd.DataFrame:
    flagged = ranked[ranked.fraud_score >= filters.min_score]
    return flagged[flagged.return_rate >= filters.min_return_rate]


def assert_shared_columns_equal(actual, expected: pd.DataFrame) -> None:
    with_position = expected.assign(position=np.arange(len(expected)) + 1)
    assert_rows_equal(actual, pandas_to_tuples(with_position[actual.columns]))


def test_customer_profiles_and_top_suspicious(scored, ranked):
    assert_shared_columns_equal(triage.customer_profiles(scored), ranked)
    assert_shared_columns_equal(triage.top_suspicious(scored), ranked.head(20))


@pytest.mark.parametrize("filters", [Filters(), STRICT_FILTERS, Filters(min_score=2)])
def test_filtered_reports_and_overview_kpis(scored, ranked, filters):
    flagged = apply_filters(ranked, filters)
    total = len(ranked)
    num_fraud = int(ranked.guilty.sum())
    assert_shared_columns_equal(triage.suspicious_customers(scored, filters), flagged)
    assert_shared_columns_equal(triage.review_queue(scored, filters), flagged.head(20))
    avg_return_rate = flagged.return_rate.mean() if len(flagged) else None
    kpis = (
        total,
        len(flagged),
        len(flagged) / total,
        num_fraud,
        num_fraud / total,
        avg_return_rate,
    )
    assert_rows_equal(triage.overview_kpis(scored, filters), [kpis])


def test_score_histogram(scored, ranked):
    labels = np.select([ranked.guilty, ranked.cleared], ["Yes", "No"], "Unknown")
    expected = [
        (votes, label, votes / 3, int((group.votes == votes).sum()), len(group))
        for votes in range(4)
        for label, group in ranked.groupby(labels)
    ]
    assert_rows_equal(triage.score_histogram(scored), expected)


def test_feature_correlations(scored, scores):
    matrix = (
        scores[[*triage.CORRELATED_FEATURES, "fraud_score"]]
        .corr()
        .drop(index="fraud_score")
    )
    assert_rows_equal(
        triage.feature_correlations(scored), pandas_to_tuples(matrix.reset_index())
    )


def test_correlations_with_constant_column_are_null(scored):
    constant_df = scored.repartition(7).selectExpr(
        "* EXCEPT (return_rate)", "0.1D AS return_rate"
    )
    actual = triage.feature_correlations(constant_df).toPandas().set_index("feature")
    assert actual.loc["return_rate"].isna().all() and actual.r_return_rate.isna().all()
    assert actual.isna().sum(axis=1).tolist() == [6, 1, 1, 1, 1]


@pytest.mark.parametrize("filters", [Filters(), STRICT_FILTERS])
def test_performance_metrics(scored, scores, filters):
    predictions = {
        title: scores[flag] for flag, title in evaluation.DETECTOR_TITLES.items()
    }
    predictions["Composite Score"] = scores.fraud_score >= filters.min_score
    expected_wide, expected_long = [], []
    for method, predicted in predictions.items():
        tp, fp, tn, fn = compute_confusion_counts(scores, predicted)
        precision, recall = safe_divide(tp, tp + fp), safe_divide(tp, tp + fn)
        f1 = safe_divide(2 * precision * recall, precision + recall)
        metrics = [round(metric, 3) for metric in (precision, recall, f1)]
        expected_wide.append((method, tp, fp, tn, fn, tp + fn, fp + tn, *metrics))
        expected_long += [
            (method, *pair) for pair in zip(("precision", "recall", "f1"), metrics)
        ]
    actual = evaluation.evaluate_performance(scored, filters)
    assert_rows_equal(actual, expected_wide)
    assert_rows_equal(evaluation.metrics_long(actual), expected_long)


def test_metrics_are_zero_without_labels(scored):
    unlabelled_df = scored.selectExpr(
        "* EXCEPT (is_fraudster)", "boolean(NULL) AS is_fraudster"
    )
    actual = evaluation.evaluate_performance(unlabelled_df).drop("method").collect()
    assert actual == [(0,) * 9] * 4
    roc_df = evaluation.roc_curve(unlabelled_df).select("min_votes", "auc", "is_best")
    assert_rows_equal(roc_df, [(votes, None, votes == 4) for votes in range(5)])


def test_roc_curve(scored, ranked):
    fraud_votes = ranked.votes[ranked.guilty].values
    legit_votes = ranked.votes[ranked.cleared].values
    auc = (np.sign(np.subtract.outer(fraud_votes, legit_votes)).mean() + 1) / 2
    points = []
    for min_votes in range(5):
        tp, fp, tn, fn = compute_confusion_counts(ranked, ranked.votes >= min_votes)
        metrics = (tp / (tp + fn), fp / (fp + tn), 2 * tp / (2 * tp + fp + fn))
        points.append((min_votes, tp + fn, fp + tn, tp, fp, *metrics))
    best = max(points, key=lambda point: (point[-1], point[0]))
    assert_rows_equal(
        evaluation.roc_curve(scored), [(*point, auc, point is best) for point in points]
    )


def test_threshold_grid(scored, ranked):
    expected, num_fraud = [], int(ranked.guilty.sum())
    for score, rate in itertools.product(range(11), repeat=2):
        flagged = apply_filters(ranked, Filters(score / 10, rate / 10))
        tp = int(flagged.guilty.sum())
        fp = int(flagged.cleared.sum())
        expected.append(
            (
                score,
                rate,
                len(flagged),
                tp,
                fp,
                num_fraud,
                safe_divide(tp, tp + fp),
                tp / num_fraud,
            )
        )
    assert_rows_equal(evaluation.threshold_grid(scored), expected)


def test_detector_agreement(scored, scores):
    expected = []
    for flags in itertools.product((False, True), repeat=3):
        group = scores[(scores[list(FLAGS)] == flags).all(axis=1)]
        label_masks = (group.guilty, group.cleared, group.is_fraudster.isna())
        counts = [
            int(mask.sum())
            for mask in (*label_masks, scores.statistical_anomaly == flags[2])
        ]
        expected.append((*flags, len(group), *counts))
    assert_rows_equal(evaluation.detector_agreement(scored), expected)


@pytest.mark.usefixtures("spread_out")
def test_feature_drift(scored, scores):
    expected = []
    for feature in FEATURES:
        baseline, current = scores[feature][scores.guilty].round(8), scores[
            feature
        ].round(8)
        cdf_diffs = [
            abs((baseline <= value).mean() - (current <= value).mean())
            for value in set(current)
        ]
        expected.append((feature, baseline.mean(), current.mean(), max(cdf_diffs)))
    assert_rows_equal(
        drift.feature_drift(scored.where("is_fraudster"), scored), expected
    )


def test_flags_by_label(scored, ranked):
    expected = [
        (
            status,
            len(group),
            *(
                int((group[column] > 0).sum())
                for column in ("total_returns", *FLAGS, "votes")
            ),
            (group.votes > 0).mean(),
        )
        for status, group in ranked.groupby("label_status")
    ]
    assert_rows_equal(evaluation.flags_by_label(scored), expected)


@pytest.fixture(scope="module")
def tagged(scored, shop):
    return materialize(
        patterns.returns_with_scores(
            scored, shop.returns, shop.products, STRICT_FILTERS
        )
    )


@pytest.fixture(scope="module")
def requests(scores, shop) -> pd.DataFrame:
    returns_pdf = shop.returns.toPandas().merge(scores[["customer_id", "fraud_score"]])
    categories = shop.products.toPandas().set_index("product_id").category
    return returns_pdf.assign(
        category=returns_pdf.product_id.map(categories),
        is_flagged=returns_pdf.fraud_score >= STRICT_FILTERS.min_score,
    )


def test_returns_with_scores(tagged, requests):
    assert_rows_equal(tagged, pandas_to_tuples(requests[tagged.columns]))


def test_returns_with_scores_preserves_existing_category(scored, shop):
    returns_df = shop.returns.selectExpr("*", "'own' AS category")
    actual = patterns.returns_with_scores(scored, returns_df, shop.products)
    assert_rows_equal(actual.select("category").distinct(), [("own",)])


def test_monthly_trend_and_seasonality(tagged, requests):
    dated_returns = requests.dropna(subset="return_date")
    flags_by_month = dated_returns.groupby(
        dated_returns.return_date.dt.strftime("%Y-%m")
    ).is_flagged
    expected_trend = [
        (month, int(flags.sum()), int((~flags).sum()), len(flags))
        for month, flags in flags_by_month
    ]
    assert_rows_equal(patterns.monthly_return_trend(tagged), expected_trend)
    expected_seasonality = [
        (
            int(month),
            len(flags),
            int(flags.sum()),
            flags.mean(),
            flags.mean() / dated_returns.is_flagged.mean(),
        )
        for month, flags in dated_returns.groupby(
            dated_returns.return_date.dt.month
        ).is_flagged
    ]
    assert_rows_equal(patterns.seasonal_flagged_share(tagged), expected_seasonality)


def test_flagged_returns_by_category(tagged, requests):
    counts = requests.groupby("category").is_flagged.agg(
        flagged="sum", return_count="size"
    )
    expected = counts.query("flagged > 0").sort_values(
        "flagged", ascending=False, kind="stable"
    )
    assert_shared_columns_equal(
        patterns.flagged_returns_by_category(tagged), expected.reset_index()
    )


def test_return_timing_summary(tagged, requests):
    returns_with_timing = requests.dropna(subset="days_to_return")
    expected = [
        (
            flag,
            len(days),
            *np.round([days.mean(), days.std(), *days.quantile(np.arange(5) / 4)], 2),
        )
        for flag, days in returns_with_timing.groupby("is_flagged").days_to_return
    ]
    assert_rows_equal(patterns.return_timing_summary(tagged), expected)


def test_ring_risk_summary(shop, scored, scores):
    members = (
        rings.account_rings(shop.customers, shop.orders)
        .where("ring_size > 1")
        .toPandas()
    )
    metric_columns = ["total_orders", "total_returns", "total_refunded", "fraud_score"]
    members = members.join(
        scores.set_index("customer_id")[metric_columns], "customer_id"
    ).fillna(0)
    fraudster_ids = {
        row.customer_id for row in shop.customers.where("is_fraudster").collect()
    }
    expected = [
        (
            ring_id,
            len(ring),
            len(fraudster_ids & set(ring.customer_id)),
            int(ring.total_orders.sum()),
            int(ring.total_returns.sum()),
            ring.total_refunded.sum(),
            ring.total_returns.sum() / max(ring.total_orders.sum(), 1),
            int((ring.fraud_score >= 0.33).sum()),
            ring.fraud_score.max(),
        )
        for ring_id, ring in members.groupby("ring_id")
    ]
    assert_rows_equal(
        rings.ring_risk_summary(shop.customers, shop.orders, scored), expected
    )
