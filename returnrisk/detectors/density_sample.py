"""Sample-based DBSCAN whose cost is linear in the number of customers.

Noise points are identified in a fixed-size sample, and every customer inherits the noise flag of
its nearest sampled neighbour. If the sample contains all customers, this is exact DBSCAN.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.config import DetectorSettings
from returnrisk.features.scaling import FeatureScaler
from returnrisk.functions.vectors import to_matrix
from returnrisk.operators.cells import PointSet, within_radius

SAMPLE_SCHEMA = "customer_id string, vector array<double>, is_noise boolean"
POINTS_PER_TASK = 2_500


def _near_core_mask(
    sample: PointSet, candidates: np.ndarray, radius: float, min_neighbors: int
) -> np.ndarray:
    """Return the indices of sample points within ``radius`` of a core point in ``candidates``."""
    neighbor_counts = np.zeros(len(candidates), dtype=np.int64)
    for query_indices, sample_indices in sample.tiles(candidates, radius):
        neighbor_counts[query_indices] += within_radius(
            candidates[query_indices], sample.points[sample_indices], radius
        ).sum(axis=1)
    core_points = candidates[neighbor_counts >= min_neighbors]
    is_near_core = np.zeros(len(sample.points), dtype=bool)
    for query_indices, sample_indices in sample.tiles(core_points, radius):
        if not is_near_core[sample_indices].all():
            is_near_core[sample_indices] |= within_radius(
                core_points[query_indices], sample.points[sample_indices], radius
            ).any(axis=0)
    return np.flatnonzero(is_near_core)


@dataclass(frozen=True)
class DensitySample:
    """The sampled customers with their vectors and noise flags, sorted by id."""

    points: pa.Table

    @classmethod
    def fit(
        cls, spark: SparkSession, sampled_rows: pa.Table, settings: DetectorSettings
    ) -> Self:
        """Identify the noise points among the first ``sample_size`` rows of ``sampled_rows``.

        Each task finds the core points in its partition of the sample and emits every point within
        their radius. Points that no task emits are noise.
        """
        sample = sampled_rows.slice(0, settings.sample_size).sort_by("customer_id")
        is_noise = np.ones(len(sample), dtype=bool)
        if len(sample):
            point_set = PointSet(to_matrix(sample["vector"]))
            radius = settings.radius
            min_neighbors = settings.min_neighbors

            def find_non_noise(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    candidates = point_set.points[batch["id"].to_numpy()]
                    yield pa.record_batch(
                        {
                            "id": _near_core_mask(
                                point_set, candidates, radius, min_neighbors
                            )
                        }
                    )

            indices_df = spark.range(
                0, len(sample), 1, math.ceil(len(sample) / POINTS_PER_TASK)
            )
            is_noise[
                indices_df.mapInArrow(find_non_noise, "id bigint")
                .toArrow()["id"]
                .to_numpy()
            ] = False
        return cls(sample.append_column("is_noise", pa.array(is_noise)))

    def _search(self) -> tuple[PointSet, np.ndarray]:
        """Return the distinct vectors ordered by lowest id, and those ids' sample row indices."""
        vectors = to_matrix(self.points["vector"])
        distinct_indices = np.sort(np.unique(vectors, axis=0, return_index=True)[1])
        return PointSet(vectors[distinct_indices]), distinct_indices

    def is_noise(self, vector: Column | str, condition: Column) -> Column:
        """Return the nearest sampled customer's noise flag, or false if ``condition`` is false."""
        if not len(self.points):
            return F.lit(False)
        point_set, distinct_indices = self._search()
        noise_flags = self.points["is_noise"].to_numpy()[distinct_indices]

        @F.arrow_udf("boolean")
        def nearest_is_noise(vectors: pa.Array, mask: pa.Array) -> pa.Array:
            flags = mask.to_numpy(zero_copy_only=False)
            flags[flags] = noise_flags[
                point_set.nearest(to_matrix(vectors)[flags], 1)[1]
            ]
            return pa.array(flags)

        return nearest_is_noise(vector, condition)

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return each customer's nearest sampled neighbour (lowest id on ties) and noise flag."""
        schema = (
            "customer_id string, in_sample boolean, nearest_id string, distance double,"
            " dbscan_anomaly boolean"
        )
        if not len(self.points):
            return vectors.sparkSession.createDataFrame([], schema)
        point_set, distinct_indices = self._search()
        sample = (
            self.points.select(["customer_id", "is_noise"])
            .combine_chunks()
            .to_batches()[0]
        )

        def assign_nearest(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, nearest_indices, distances = point_set.nearest(
                    to_matrix(batch["vector"]), 1
                )
                nearest = sample.take(distinct_indices[nearest_indices])
                yield pa.record_batch(
                    {
                        "customer_id": batch["customer_id"],
                        "in_sample": pc.is_in(
                            batch["customer_id"], sample["customer_id"]
                        ),
                        "nearest_id": nearest["customer_id"],
                        "distance": distances,
                        "dbscan_anomaly": nearest["is_noise"],
                    }
                )

        return vectors.mapInArrow(assign_nearest, schema)


def dbscan_sampled_outliers(
    features: DataFrame,
    scale: FeatureScaler,
    settings: DetectorSettings = DetectorSettings(),
) -> DataFrame:
    """Fit DBSCAN on a sample and give each customer its nearest sampled neighbour's noise flag."""
    sampled_rows = scale.draw(features, settings.sample_size, settings.seed)
    return DensitySample.fit(features.sparkSession, sampled_rows, settings).assign(
        scale.vectors(features)
    )
