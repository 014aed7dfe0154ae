"""Check that the task-local neighbour search exactly matches a brute-force pairwise search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from returnrisk.operators.cells import PointSet, within_radius
from tests.brute_force import pairwise_distances


@st.composite
def clouds(draw) -> np.ndarray:
    """Generate points with ties, duplicates, constant dimensions, and optionally a dense cluster or outlier."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    num_points = draw(st.sampled_from([1, 2, 6, 300, 900]))
    num_dims = draw(st.sampled_from([1, 3, 15]))
    points = rng.normal(size=(num_points, num_dims)) * rng.choice([0, 0.1, 1], num_dims)
    points[: draw(st.sampled_from([0, num_points * 2 // 3]))] *= 0.01
    grid_step = draw(st.sampled_from([1e-12, 0.1, 0.25]))
    points = np.rint(points / grid_step) * grid_step
    points[0] *= draw(st.sampled_from([1, 1e6]))
    return points


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(clouds(), st.sampled_from([0.0, 0.25, 0.5, 2.0, np.inf]), st.booleans())
def test_tiles_cover_each_pair_within_radius_exactly_once(
    points, radius, use_fast_path
):
    pair_counts = np.zeros((len(points), len(points)), dtype=int)

    def count_all_pairs(query_indices: np.ndarray, point_indices: np.ndarray) -> None:
        pair_counts[np.ix_(query_indices, point_indices)] += 1

    for query_indices, point_indices in PointSet(points).tiles(
        points, radius, count_all_pairs if use_fast_path else None
    ):
        pair_counts[np.ix_(query_indices, point_indices)] += within_radius(
            points[query_indices], points[point_indices], radius
        )
    assert np.array_equal(pair_counts, pairwise_distances(points, points) <= radius)


@pytest.mark.parametrize("center", [0, 0.3, 1.5])
def test_dense_cluster_skips_most_pairwise_comparisons(center):
    rng = np.random.default_rng(0)
    cluster = rng.normal(center, 0.01, (10_000, 15))
    background = rng.normal(0, 1, (20_000, 15))
    tiles = PointSet(np.vstack([cluster, background])).tiles(
        cluster, 0.5, lambda query_indices, point_indices: None
    )
    num_comparisons = sum(
        len(query_indices) * (point_indices < len(cluster)).sum()
        for query_indices, point_indices in tiles
    )
    assert num_comparisons < 0.05 * len(cluster) ** 2


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(clouds(), st.sampled_from([1, 5]), st.sampled_from([0.5, np.inf]))
def test_nearest_breaks_ties_by_lowest_index(points, k, max_distance):
    queries = points[::3] + 0.125
    expected = [
        (query_idx, point_idx, distances[point_idx])
        for query_idx, distances in enumerate(pairwise_distances(queries, points))
        for point_idx in np.argsort(distances, kind="stable")[:k]
        if distances[point_idx] <= max_distance
    ]
    assert list(zip(*PointSet(points).nearest(queries, k, max_distance))) == expected
