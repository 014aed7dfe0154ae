"""Tests for the z-score, isolation forest, autoencoder, classifier and ensemble detectors."""

import numpy as np
import pandas as pd
import pytest

from returnrisk.config import DetectorSettings
from returnrisk.detectors import autoencoder
from returnrisk.detectors.classifier import fraud_classifier
from returnrisk.detectors.density_sample import dbscan_sampled_outliers
from returnrisk.detectors.ensemble import (
    FLAGS,
    RiskModel,
    fit_and_score,
    score_customers,
)
from returnrisk.detectors.isolation import isolation_outliers
from returnrisk.detectors.zscore import zscore_outliers
from returnrisk.features.counters import FEATURES
from returnrisk.features.scaling import FeatureScaler, materialize_and_fit_scaler
from returnrisk.sources.datasets import Shop
from returnrisk.sources.schemas import InputError
from tests import brute_force


def to_pandas_by_customer(df) -> pd.DataFrame:
    return df.toPandas().set_index("customer_id").sort_index()


def create_single_feature_inputs(spark, values) -> tuple:
    rows = [(f"c{i:03d}", float(value), 4.2) for i, value in enumerate(values)]
    features_df = spark.createDataFrame(
        rows, "customer_id string, x double, constant double"
    )
    return features_df, FeatureScaler.fit(features_df, ["x", "constant"])


@pytest.fixture(scope="module")
def matrix(fitted) -> np.ndarray:
    features_df, scaler = fitted
    return np.stack(to_pandas_by_customer(scaler.vectors(features_df)).vector)


@pytest.mark.parametrize(("zeros", "flagged"), [(9, 0), (10, 1)])
def test_zscore_threshold_is_exclusive(spark, zeros, flagged):
    result_df = zscore_outliers(
        *create_single_feature_inputs(spark, [0] * zeros + [10])
    )
    assert result_df.where("statistical_anomaly").count() == flagged


def test_isolation_forest_matches_reference_implementation(fitted, matrix):
    result_pdf = to_pandas_by_customer(isolation_outliers(*fitted))
    reference_scores = brute_force.isolation_scores(matrix, np.random.default_rng(0))
    assert np.abs(result_pdf.isolation_score - reference_scores).mean() < 0.02
    threshold = np.quantile(result_pdf.isolation_score, 0.9)
    assert result_pdf.isolation_anomaly.equals(result_pdf.isolation_score > threshold)


def test_isolation_forest_ranks_outlier_first_and_scores_duplicates_equally(spark):
    result_pdf = to_pandas_by_customer(
        isolation_outliers(*create_single_feature_inputs(spark, [50] + [1, 2, 3] * 100))
    )
    assert result_pdf.isolation_score.idxmax() == "c000"
    assert result_pdf.isolation_score.nunique() == 4


@pytest.mark.parametrize(
    "values", [[7], [1, 2], [3] * 20], ids=["one", "two", "all_equal"]
)
def test_isolation_forest_flags_nothing_without_outliers(spark, values):
    result_pdf = to_pandas_by_customer(
        isolation_outliers(*create_single_feature_inputs(spark, values))
    )
    assert result_pdf.isolation_score.tolist() == pytest.approx([0.5] * len(values))
    assert not result_pdf.isolation_anomaly.any()


def test_fraud_score_is_mean_of_detector_flags(fitted, scores):
    scores = scores.set_index("customer_id").sort_index()
    for flag, detector in zip(
        FLAGS, (isolation_outliers, dbscan_sampled_outliers, zscore_outliers)
    ):
        standalone_flags = to_pandas_by_customer(detector(*fitted))[flag]
        assert scores[flag].any() and scores[flag].equals(
            standalone_flags & (scores.total_returns > 0)
        )
    assert scores.fraud_score.equals(scores[list(FLAGS)].sum(axis=1) / 3)
    assert (
        scores[scores.guilty].fraud_score.mean()
        > 2 * scores[scores.cleared].fraud_score.mean()
    )


def test_scores_are_identical_regardless_of_row_order_and_partitioning(shop, settings):
    detector_settings = DetectorSettings(sample_size=400)
    baseline_pdf = to_pandas_by_customer(score_customers(shop, detector_settings))
    settings(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        }
    )
    repartitioned_shop = Shop(*(df.repartition(7) for df in shop))
    assert to_pandas_by_customer(
        score_customers(repartitioned_shop, detector_settings)
    ).equals(baseline_pdf)


def test_model_save_load_round_trip_preserves_scores(spark, fitted, tmp_path):
    features_df, model_dir = fitted[0], str(tmp_path)
    model, expected_df = fit_and_score(
        features_df, DetectorSettings(seed=-7, sample_size=300, trees=20)
    )
    empty_model, _ = fit_and_score(features_df.limit(0))
    empty_model.save(spark, model_dir)
    model.save(spark, model_dir)

    loaded_model = RiskModel.load(spark, model_dir)
    assert (loaded_model.settings, loaded_model.scale) == (model.settings, model.scale)
    assert to_pandas_by_customer(loaded_model.score(features_df)).equals(
        to_pandas_by_customer(expected_df)
    )
    assert not to_pandas_by_customer(
        RiskModel.load(spark, model_dir, 0).score(features_df)
    ).fraud_score.any()


def test_load_from_empty_directory_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="no such saved model"):
        RiskModel.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    "wrong", [{"trees": 0}, {"contamination": 2}, {"sample_size": 10**7}]
)
def test_invalid_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        DetectorSettings(**wrong)


def test_autoencoder_has_lower_reconstruction_error_than_pca(fitted, matrix):
    duplicates_df = fitted[0].selectExpr(
        "concat('twin of ', customer_id) AS customer_id", *FEATURES
    )
    combined_df = fitted[0].unionByName(duplicates_df).repartition(5)
    result_pdf = to_pandas_by_customer(
        autoencoder.autoencoder_outliers(*materialize_and_fit_scaler(combined_df))
    )
    originals_pdf = result_pdf.iloc[: len(matrix)]
    duplicates_pdf = result_pdf.iloc[len(matrix) :]

    errors = np.square(np.stack(originals_pdf.reconstruction) - matrix).mean(axis=1)
    pca_error = np.linalg.eigvalsh(matrix.T @ matrix / len(matrix))[:-4].sum() / len(
        FEATURES
    )
    assert np.stack(result_pdf.code).shape[1] == 4
    assert np.allclose(originals_pdf.reconstruction_error, errors)
    assert errors.mean() < 0.9 * pca_error
    assert np.array_equal(
        np.stack(originals_pdf.reconstruction), np.stack(duplicates_pdf.reconstruction)
    )
    threshold = np.quantile(result_pdf.reconstruction_error, 0.9)
    assert result_pdf.autoencoder_anomaly.equals(
        result_pdf.reconstruction_error > threshold
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_folds(scored):
    result_pdf = to_pandas_by_customer(fraud_classifier(scored))
    labelled_pdf = result_pdf.dropna(subset="is_fraudster")
    y_prob = labelled_pdf.fraud_probability.to_numpy()
    y_true = labelled_pdf.is_fraudster.to_numpy(bool)
    assert np.greater.outer(y_prob[y_true], y_prob[~y_true]).mean() > 0.8
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.01)
    assert result_pdf.fraud_probability.between(0, 1).all()
    assert result_pdf.fold.value_counts(normalize=True).tolist() == pytest.approx(
        [0.2] * 5, abs=0.04
    )


def test_classifier_does_not_leak_labels_from_held_out_fold(scored):
    first_id = scored.agg({"customer_id": "min"}).first()[0]
    label_expr = f"if(customer_id = '{first_id}', true, NULL) AS is_fraudster"
    result_pdf = to_pandas_by_customer(
        fraud_classifier(scored.selectExpr("customer_id", *FEATURES, label_expr))
    )
    assert result_pdf.fraud_probability.equals(
        (result_pdf.fold != result_pdf.fold[first_id]).astype(float)
    )
