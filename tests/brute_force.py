"""Brute-force reference implementations of the distance and graph algorithms."""

import numpy as np


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(np.square(point - right).sum(axis=1)) for point in left])


def dbscan_roles(
    points: np.ndarray, radius: float, min_neighbors: int = 5
) -> np.ndarray:
    is_neighbor = pairwise_distances(points, points) <= radius
    is_core = is_neighbor.sum(axis=1) >= min_neighbors
    return np.where(
        is_core,
        "core",
        np.where(is_neighbor[:, is_core].any(axis=1), "border", "noise"),
    )


def min_connected_nodes(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbors = {node: set() for node in nodes}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids = {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return component_ids


def dbscan_labels(
    points: np.ndarray, radius: float, min_neighbors: int = 5
) -> list[int | None]:
    """Label each point with the smallest core point index in its cluster, or None for noise."""
    is_neighbor = pairwise_distances(points, points) <= radius
    is_core = is_neighbor.sum(axis=1) >= min_neighbors
    labels = min_connected_nodes(
        np.flatnonzero(is_core), np.argwhere(is_neighbor & is_core & is_core[:, None])
    )
    return [
        min((labels[i] for i in np.flatnonzero(row & is_core)), default=None)
        for row in is_neighbor
    ]


def isolation_scores(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Score points with a standard isolation forest: 100 recursive trees of up to 256 samples."""

    def average_path_length(n: int) -> float:
        if n <= 2:
            return max(n - 1, 0)
        return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_features = (
            np.flatnonzero(np.ptp(sample, axis=0)) if len(sample) else []
        )
        if depth == np.ceil(np.log2(sample_size)) or not len(splittable_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        split_node(
            sample[sample[:, feature] < threshold],
            indices[points[indices, feature] < threshold],
            depth + 1,
        )
        split_node(
            sample[sample[:, feature] >= threshold],
            indices[points[indices, feature] >= threshold],
            depth + 1,
        )

    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))
    for _ in range(100):
        split_node(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / 100 / average_path_length(sample_size))
