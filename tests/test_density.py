"""Check neighbour counts, DBSCAN and k-NN search against brute force, using many small blocks."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame

from returnrisk.analytics.evaluation import dbscan_radius_sweep
from returnrisk.config import DetectorSettings
from returnrisk.detectors import density
from returnrisk.detectors.density_sample import dbscan_sampled_outliers
from returnrisk.detectors.ensemble import score_with_exact_density
from returnrisk.operators import neighbors
from returnrisk.operators.sampling import fixed_size_sample
from returnrisk.session import materialize
from tests import brute_force
from tests.helpers import assert_rows_equal


def name(index: int) -> str:
    return f"c{index:05d}"


def create_vector_df(spark, points: np.ndarray) -> DataFrame:
    rows = [
        (name(i), point) for i, point in enumerate(np.asarray(points, float).tolist())
    ]
    return spark.createDataFrame(rows, "customer_id string, vector array<double>")


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch, spread_out):
    """Force small blocks. The undersized layout sample also makes cells split into multiple blocks."""
    monkeypatch.setattr(neighbors, "SMALLEST_BLOCK", 16)
    monkeypatch.setattr(neighbors, "LARGEST_BLOCK", 48)
    monkeypatch.setattr(neighbors, "LAYOUT_SAMPLE", 70)
    monkeypatch.setattr(neighbors, "SCOUTS", 2)


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return Gaussian blobs, uniform noise, a long chain, a lattice with ties and an outlier.

    About a third of the points are duplicates.
    """
    rng = np.random.default_rng(8)
    chain = np.zeros((150, 4)) + [0, 9, 0, 0]
    chain[:, 0] = np.arange(150) * 0.25
    point_groups = [
        rng.normal(0, 0.45, (300, 4)),
        rng.normal(2, 0.3, (150, 4)),
        rng.uniform(-4, 4, (100, 4)),
        rng.normal(-2, 0.03, (120, 4)),
        chain,
        rng.integers(0, 4, (200, 4)) * 0.5 - 8,
        np.full((1, 4), 5_000.0),
        np.full((500, 4), 0.75),
        np.full((4, 4), 30.0),
    ]
    return rng.permutation(np.concatenate(point_groups))


def test_neighbor_counts_match_brute_force(spark, points):
    counts = (
        (brute_force.pairwise_distances(points, points) <= 0.5).sum(axis=1).tolist()
    )
    result_df = density.radius_neighbor_counts(create_vector_df(spark, points))
    assert_rows_equal(result_df, [(name(i), count) for i, count in enumerate(counts)])


def test_dbscan_roles_match_brute_force(spark, points):
    roles = brute_force.dbscan_roles(points, 0.5).tolist()
    assert set(roles) == {"core", "border", "noise"}
    result_df = density.dbscan_outliers(create_vector_df(spark, points))
    assert_rows_equal(
        result_df, [(name(i), role, role == "noise") for i, role in enumerate(roles)]
    )


def test_radius_is_inclusive(spark):
    points_1d = [[x] for x in (0, 0.125, 0.25, 0.375, 0.5, 1, 1.5, 5)]
    rows = (
        density.dbscan_outliers(create_vector_df(spark, points_1d))
        .orderBy("customer_id")
        .collect()
    )
    assert [row.role for row in rows] == ["core"] * 5 + ["border", "noise", "noise"]


def test_dbscan_clusters_match_brute_force(spark, points):
    clusters = brute_force.dbscan_labels(points, 0.5)
    roles = brute_force.dbscan_roles(points, 0.5).tolist()
    sizes = Counter(clusters)
    expected = [
        (
            name(i),
            role,
            *((None, None) if cluster is None else (name(cluster), sizes[cluster])),
        )
        for i, (role, cluster) in enumerate(zip(roles, clusters))
    ]
    assert len(sizes) > 4
    assert_rows_equal(
        density.dbscan_clusters(create_vector_df(spark, points)), expected
    )


def test_border_point_does_not_merge_clusters(spark):
    points_1d = [
        [x] for x in (0.5, 0.8, 0.8, 0.8, 0.8, 0, -0.5, -0.8, -0.8, -0.8, -0.8)
    ]
    rows = (
        density.dbscan_clusters(create_vector_df(spark, points_1d))
        .orderBy("customer_id")
        .collect()
    )
    assert rows[5].role == "border"
    assert [row[2:] for row in rows] == [(name(0), 6)] * 6 + [(name(6), 5)] * 5


def test_all_points_are_noise_below_min_samples(spark):
    result_df = density.dbscan_clusters(create_vector_df(spark, np.zeros((4, 2))))
    assert_rows_equal(result_df, [(name(i), "noise", None, None) for i in range(4)])


def test_radius_sweep_matches_brute_force(spark, points):
    labelled_df = create_vector_df(spark, points).selectExpr(
        "*",
        "int(right(customer_id, 5)) % 4 AS total_returns",
        "array(true, false, NULL)[int(right(customer_id, 5)) % 3] AS is_fraudster",
    )
    indices, expected = np.arange(len(points)), []
    for radius_hundredths in (25, 50, 100, 200):
        roles = brute_force.dbscan_roles(points, radius_hundredths / 100)
        flagged = (roles == "noise") & (indices % 4 > 0)
        masks = [roles == role for role in ("core", "border", "noise")]
        masks += [flagged, flagged & (indices % 3 == 0), flagged & (indices % 3 == 1)]
        expected.append((radius_hundredths, *(int(mask.sum()) for mask in masks)))
    assert_rows_equal(dbscan_radius_sweep(labelled_df), expected)


def compute_knn_precision(
    neighbors_df: DataFrame, ids: list[str], points: np.ndarray
) -> float:
    """Validate the k-NN result and return the fraction of rows among the true five nearest neighbours."""
    distances = brute_force.pairwise_distances(points, points)
    index_by_id = {c: i for i, c in enumerate(ids)}
    pdf = neighbors_df.toPandas().sort_values(["customer_id", "position"])
    query_idx = pdf.customer_id.map(index_by_id)
    neighbor_idx = pdf.neighbor_id.map(index_by_id)
    assert pdf.position.tolist() == [1, 2, 3, 4, 5] * len(ids)
    assert (query_idx != neighbor_idx).all() and not pdf.duplicated(
        ["customer_id", "neighbor_id"]
    ).any()
    assert np.allclose(pdf.distance, distances[query_idx, neighbor_idx], rtol=1e-12)
    assert (np.diff(pdf.distance.to_numpy().reshape(-1, 5)) >= 0).all()
    return (pdf.distance <= np.sort(distances, axis=1)[query_idx, 5] + 1e-9).mean()


def test_knn_is_exact_and_independent_of_block_size(spark, points, monkeypatch):
    neighbors_df = materialize(
        density.nearest_customers(create_vector_df(spark, points))
    )
    assert (
        compute_knn_precision(
            neighbors_df, [name(i) for i in range(len(points))], points
        )
        == 1
    )
    monkeypatch.setattr(neighbors, "LARGEST_BLOCK", 400)
    assert_rows_equal(
        density.nearest_customers(create_vector_df(spark, points)), neighbors_df
    )


@pytest.fixture(scope="module")
def customers(fitted) -> tuple[list[str], np.ndarray]:
    features_df, scaler = fitted
    rows = scaler.vectors(features_df).orderBy("customer_id").collect()
    return [row.customer_id for row in rows], np.array([row.vector for row in rows])


def test_knn_is_exact_on_customer_features(fitted, customers):
    features_df, scaler = fitted
    assert (
        compute_knn_precision(
            density.nearest_customers(scaler.vectors(features_df)), *customers
        )
        == 1
    )


def test_exact_density_scoring_uses_all_customers(shop, customers, scored):
    (ids, points), settings = customers, DetectorSettings(sample_size=50)
    result_df = score_with_exact_density(shop, settings)
    is_noise = dict(zip(ids, brute_force.dbscan_roles(points, 0.5) == "noise"))
    for row in result_df.collect():
        assert row.dbscan_anomaly == (
            is_noise[row.customer_id] and row.total_returns > 0
        )
    assert_rows_equal(result_df, scored)


def test_knn_with_fewer_than_k_neighbors(spark):
    neighbors_df = density.nearest_customers(create_vector_df(spark, [[0], [3]]))
    assert_rows_equal(
        neighbors_df, [(name(0), 1, name(1), 3.0), (name(1), 1, name(0), 3.0)]
    )


@pytest.mark.parametrize("sample_size", [500, 10_000], ids=["sampled", "everyone"])
def test_sampled_dbscan_uses_label_of_nearest_sampled_customer(
    fitted, customers, sample_size
):
    (ids, points), settings = customers, DetectorSettings(sample_size=sample_size)
    sample_df = fixed_size_sample(fitted[0], "customer_id", sample_size, settings.seed)
    sampled_ids = {row.customer_id for row in sample_df.collect()}
    sample_indices = [
        i for i, customer_id in enumerate(ids) if customer_id in sampled_ids
    ]
    is_noise = (
        brute_force.dbscan_roles(points[sample_indices], 0.5) == "noise"
    ).tolist()
    expected = [
        (
            customer_id,
            customer_id in sampled_ids,
            ids[sample_indices[distances.argmin()]],
            distances.min(),
            is_noise[distances.argmin()],
        )
        for customer_id, distances in zip(
            ids, brute_force.pairwise_distances(points, points[sample_indices])
        )
    ]
    assert len(sampled_ids) == min(sample_size, len(ids)) and len(set(is_noise)) == 2
    assert_rows_equal(dbscan_sampled_outliers(*fitted, settings), expected)
