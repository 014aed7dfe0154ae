"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Trees are built in parallel tasks on small subsamples, so the model size is independent of the
number of customers. Scoring is a single pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.config import DetectorSettings
from returnrisk.features.scaling import FeatureScaler
from returnrisk.functions.columns import literal
from returnrisk.functions.vectors import to_matrix, to_vectors
from returnrisk.operators.quantiles import exact_quantile
from returnrisk.session import materialize

TREE_SCHEMA = "tree int, axes array<int>, cuts array<double>, paths array<double>"
TREES_PER_TASK = 25


def expected_path_length(num_points: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1.0, 0.0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


def _build_tree(points: np.ndarray, seed: list[int]) -> dict[str, np.ndarray]:
    """Build a complete binary tree stored in arrays, where node i has children 2i + 1 and 2i + 2.

    When a branch ends before the maximum depth, its remaining split thresholds are infinite, which
    routes all points to the leftmost leaf of that subtree.
    """
    rng = np.random.default_rng(seed)
    max_depth = max(1, math.ceil(math.log2(len(points))))
    num_leaves = 2**max_depth
    split_features = np.zeros(num_leaves - 1, np.int32)
    thresholds = np.full(num_leaves - 1, np.inf)
    path_lengths = np.zeros(num_leaves)
    stack = [(0, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        mins = node_points.min(axis=0)
        maxs = node_points.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            path_lengths[((node + 1) << (max_depth - depth)) - num_leaves] = (
                depth + expected_path_length(len(node_points))
            )
            continue
        feature = split_features[node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        max_threshold = np.nextafter(maxs[feature], -np.inf)
        thresholds[node] = min(rng.uniform(mins[feature], maxs[feature]), max_threshold)
        right_mask = node_points[:, feature] > thresholds[node]
        stack.append((2 * node + 1, depth + 1, node_points[~right_mask]))
        stack.append((2 * node + 2, depth + 1, node_points[right_mask]))
    return {"axes": split_features, "cuts": thresholds, "paths": path_lengths}


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest. Each array has one row per tree; ``grown_on`` is the subsample size."""

    axes: np.ndarray
    cuts: np.ndarray
    paths: np.ndarray
    grown_on: int

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        sampled_rows: pa.Table,
        num_customers: int,
        settings: DetectorSettings,
    ) -> Self:
        """Fit the trees on ``sampled_rows``, a uniform sample of all customers in random order.

        Each tree samples indices from the full population of ``num_customers``. Any set of distinct
        indices is statistically equivalent to the first rows of ``sampled_rows``, so the trees get
        independent subsamples without another scan.
        """
        subsample_size = min(settings.tree_sample, num_customers)
        seed = settings.seed % 2**64
        rng = np.random.default_rng(seed)
        population_indices = [
            rng.choice(num_customers, subsample_size, replace=False)
            for _ in range(settings.trees)
        ]
        sample_indices = np.unique(population_indices, return_inverse=True)[1].reshape(
            settings.trees, subsample_size
        )
        vectors = to_matrix(sampled_rows["vector"])

        def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree_id in batch["id"].to_pylist():
                    tree_arrays = _build_tree(
                        vectors[sample_indices[tree_id]], [seed, tree_id + 1]
                    )
                    list_columns = {
                        name: to_vectors(values[None])
                        for name, values in tree_arrays.items()
                    }
                    yield pa.record_batch(
                        {"tree": pa.array([tree_id], pa.int32()), **list_columns}
                    )

        num_partitions = math.ceil(settings.trees / TREES_PER_TASK)
        tree_ids_df = spark.range(
            0, settings.trees if num_customers else 0, 1, num_partitions
        )
        return cls.from_table(
            tree_ids_df.mapInArrow(build_trees, TREE_SCHEMA).toArrow(), subsample_size
        )

    @classmethod
    def from_table(cls, trees: pa.Table, subsample_size: int) -> Self:
        """Create a forest from an Arrow table with one row per tree."""
        trees = trees.sort_by("tree")
        return cls(
            *(to_matrix(trees[name]) for name in ("axes", "cuts", "paths")),
            subsample_size,
        )

    def to_table(self) -> pa.Table:
        """Convert the forest to an Arrow table with one row per tree."""
        list_columns = {
            name: to_vectors(getattr(self, name)) for name in ("axes", "cuts", "paths")
        }
        return pa.table(
            {"tree": np.arange(len(self.axes), dtype=np.int32), **list_columns}
        )

    def score(self, vector: Column | str) -> Column:
        """Return the anomaly score, from near 0 for normal customers to near 1 for outliers."""
        if self.grown_on < 2:
            return F.lit(0.5)
        trees = list(zip(self.axes.astype(np.intp), self.cuts, self.paths))
        num_leaves = self.paths.shape[1]

        @F.arrow_udf("double")
        def mean_path_length(vectors: pa.Array) -> pa.Array:
            points = to_matrix(vectors)
            flat_values = points.ravel()
            row_offsets = np.arange(len(points)) * points.shape[1]
            total_path_length = np.zeros(len(points))
            for split_features, thresholds, path_lengths in trees:
                node = np.zeros(len(points), np.intp)
                for _ in range(num_leaves.bit_length() - 1):
                    node = (
                        2 * node
                        + 1
                        + (
                            flat_values[row_offsets + split_features[node]]
                            > thresholds[node]
                        )
                    )
                total_path_length += path_lengths[node - (num_leaves - 1)]
            return pa.array(total_path_length / len(trees))

        return F.pow(
            2.0, mean_path_length(vector) / -expected_path_length(self.grown_on)
        )


def score_cutoff(
    scores_df: DataFrame, num_customers: int, settings: DetectorSettings
) -> float:
    """Return the ``isolation_score`` cutoff for the top ``contamination`` fraction of customers."""
    cutoff = exact_quantile(
        scores_df, "isolation_score", 1.0 - settings.contamination, num_customers
    )
    return math.inf if cutoff is None else cutoff


def isolation_outliers(
    features: DataFrame,
    scale: FeatureScaler,
    settings: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Fit a forest, score every customer and flag those strictly above the cutoff."""
    sampled_rows = scale.draw(
        features, settings.trees * settings.tree_sample, settings.seed
    )
    forest = IsolationForest.fit(
        features.sparkSession, sampled_rows, scale.customers, settings
    )
    score_col = forest.score("vector").alias("isolation_score")
    scores_df = materialize(scale.vectors(features).select("customer_id", score_col))
    cutoff = score_cutoff(scores_df, scale.customers, settings)
    return scores_df.selectExpr(
        "*", f"isolation_score > {literal(cutoff)} AS isolation_anomaly"
    )
