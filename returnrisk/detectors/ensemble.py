"""Voting ensemble: the fraud score is the fraction of three detectors that flag a customer."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.config import DetectorSettings, FeatureRules
from returnrisk.detectors.density import dbscan_outliers
from returnrisk.detectors.density_sample import SAMPLE_SCHEMA, DensitySample
from returnrisk.detectors.isolation import TREE_SCHEMA, IsolationForest, score_cutoff
from returnrisk.detectors.zscore import is_zscore_outlier
from returnrisk.features.counters import FEATURES
from returnrisk.features.customers import engineer_features
from returnrisk.features.labels import attach_labels
from returnrisk.features.scaling import FeatureScaler, materialize_and_fit_scaler
from returnrisk.functions.columns import literal, named_columns
from returnrisk.session import run_concurrently, materialize
from returnrisk.sources.datasets import Shop
from returnrisk.sources.keyed_table import VersionLog
from returnrisk.sources.schemas import InputError

FLAGS = ("isolation_anomaly", "dbscan_anomaly", "statistical_anomaly")
VOTES = f"({' + '.join(f'int({flag})' for flag in FLAGS)})"
SCORED_COLUMNS = (
    "customer_id",
    *FEATURES,
    *FLAGS,
    "fraud_score",
    "is_fraudster",
    "fraud_type",
)

# Customers with no returns cannot commit return fraud. They are included in fitting as a baseline
# for normal behaviour, but are never flagged.
IS_FLAGGABLE = "total_returns > 0"


@dataclass(frozen=True)
class RiskModel:
    """The fitted state needed for scoring. Its size depends on ``settings``, not on data volume."""

    settings: DetectorSettings
    scale: FeatureScaler
    forest: IsolationForest
    isolation_cutoff: float
    sample: DensitySample

    def score(self, features: DataFrame) -> DataFrame:
        """Append the three flags and ``fraud_score`` in a single pass, without refitting."""
        detections_df = _apply_detectors(features, self.scale, self.forest, self.sample)
        return _combine_votes(
            detections_df, self.scale, self.isolation_cutoff, self.settings
        )

    def save(
        self, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> None:
        """Save the model to ``model_dir`` as the given version, or the next one by default.

        The metadata is written last, so an interrupted save leaves the previous model active.
        """
        metadata_log, trees_log, sample_log = _model_logs(spark, model_dir)
        if version is None:
            version = max(metadata_log.versions(), default=-1) + 1
        artifacts = (
            (trees_log, spark.createDataFrame(self.forest.to_table(), TREE_SCHEMA)),
            (sample_log, spark.createDataFrame(self.sample.points, SAMPLE_SCHEMA)),
        )
        run_concurrently(
            spark, (partial(log.write, df, version) for log, df in artifacts)
        )
        metadata = {
            "settings": asdict(self.settings),
            "scale": asdict(self.scale),
            "grown_on": self.forest.grown_on,
            "isolation_cutoff": self.isolation_cutoff,
        }
        metadata_df = spark.range(0, 1, 1, 1).select(
            F.lit(json.dumps(metadata)).alias("json")
        )
        metadata_log.write(metadata_df, version)

    @staticmethod
    def saved_versions(spark: SparkSession, model_dir: str) -> list[int]:
        """Return the fully written versions in ``model_dir``, in ascending order."""
        return _model_logs(spark, model_dir)[0].versions()

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, version: int | None = None
    ) -> Self:
        """Load the given model version from ``model_dir``, or the latest one by default."""
        selected_versions = [
            v for v in cls.saved_versions(spark, model_dir) if version in (None, v)
        ][-1:]
        if not selected_versions:
            raise InputError(f"There is no such saved model in {model_dir}")

        def read_artifact(log: VersionLog):
            return log.read(selected_versions).drop("version").toArrow()

        metadata_table, trees, sample = run_concurrently(
            spark,
            (partial(read_artifact, log) for log in _model_logs(spark, model_dir)),
        )
        metadata = json.loads(metadata_table["json"][0].as_py())
        return cls(
            DetectorSettings(**metadata["settings"]),
            FeatureScaler(**metadata["scale"]),
            IsolationForest.from_table(trees, metadata["grown_on"]),
            metadata["isolation_cutoff"],
            DensitySample(sample.sort_by("customer_id")),
        )


def _model_logs(spark: SparkSession, model_dir: str) -> list[VersionLog]:
    return [
        VersionLog(spark, f"{model_dir}/{artifact}")
        for artifact in ("description", "trees", "sample")
    ]


def _apply_detectors(
    features: DataFrame,
    scale: FeatureScaler,
    forest: IsolationForest,
    sample: DensitySample,
) -> DataFrame:
    """Add the isolation score and DBSCAN noise flag; features leave the JVM only as a vector."""
    detector_cols = {
        "isolation_score": forest.score("_vector"),
        "near_noise": sample.is_noise("_vector", F.expr(IS_FLAGGABLE)),
    }
    vectorized_df = features.selectExpr("*", f"{scale.vector()} AS _vector")
    return vectorized_df.withColumns(detector_cols).drop("_vector")


def _combine_votes(
    detections_df: DataFrame,
    scale: FeatureScaler,
    cutoff: float,
    settings: DetectorSettings,
) -> DataFrame:
    vote_exprs = (
        f"isolation_score > {literal(cutoff)}",
        "near_noise",
        is_zscore_outlier(scale, settings),
    )
    is_eligible = IS_FLAGGABLE if scale.customers else "false"
    flag_exprs = {
        flag: f"{is_eligible} AND {vote_expr}"
        for flag, vote_expr in zip(FLAGS, vote_exprs)
    }
    return detections_df.select("*", *named_columns(**flag_exprs)).selectExpr(
        "* EXCEPT (isolation_score, near_noise)",
        f"{VOTES} / {len(FLAGS)} AS fraud_score",
    )


def fit_and_score(
    features: DataFrame,
    settings: DetectorSettings = DetectorSettings(),
    feature_names: Sequence[str] = FEATURES,
) -> tuple[RiskModel, DataFrame]:
    """Fit the detectors on the ``feature_names`` columns and score the same customers."""
    spark = features.sparkSession
    features, scale = materialize_and_fit_scaler(features, feature_names)
    sampled_rows = scale.draw(features, settings.fitting_rows, settings.seed)
    forest, sample = run_concurrently(
        spark,
        [
            partial(
                IsolationForest.fit, spark, sampled_rows, scale.customers, settings
            ),
            partial(DensitySample.fit, spark, sampled_rows, settings),
        ],
    )
    detections_df = materialize(_apply_detectors(features, scale, forest, sample))
    cutoff = score_cutoff(detections_df, scale.customers, settings)
    model = RiskModel(settings, scale, forest, cutoff, sample)
    return model, _combine_votes(detections_df, scale, cutoff, settings)


def _labelled_features(shop: Shop, rules: FeatureRules) -> DataFrame:
    """Build features with pass-through labels, so that reusing the scores repeats no join."""
    features = engineer_features(shop.products, shop.orders, shop.returns, rules)
    return attach_labels(features, shop.customers)


def score_customers(
    shop: Shop,
    settings: DetectorSettings = DetectorSettings(),
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Return the scored table: 15 features, three flags, ``fraud_score`` and the known labels."""
    _, scored_df = fit_and_score(_labelled_features(shop, rules), settings)
    return scored_df.select(*SCORED_COLUMNS)


def score_with_exact_density(
    shop: Shop,
    settings: DetectorSettings = DetectorSettings(),
    rules: FeatureRules = FeatureRules(),
) -> DataFrame:
    """Score like ``score_customers``, but use exact DBSCAN over all customers for the density vote.

    Ignores ``sample_size``, requires a distance join, and produces no model for scoring new data.
    """
    features, scale = materialize_and_fit_scaler(_labelled_features(shop, rules))
    sampled_rows = scale.draw(features, settings.fitting_rows, settings.seed)
    forest = IsolationForest.fit(
        features.sparkSession, sampled_rows, scale.customers, settings
    )
    dbscan_df = dbscan_outliers(scale.vectors(features), settings)
    detections_df = materialize(
        features.withColumn(
            "isolation_score", forest.score(F.expr(scale.vector()))
        ).join(
            dbscan_df.selectExpr("customer_id", "dbscan_anomaly AS near_noise"),
            "customer_id",
        )
    )
    cutoff = score_cutoff(detections_df, scale.customers, settings)
    return _combine_votes(detections_df, scale, cutoff, settings).select(
        *SCORED_COLUMNS
    )
