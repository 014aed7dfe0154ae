"""Spatial partitioning that prunes distant point pairs from neighbor searches."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np

# Sized so that one tile of pairwise comparisons fits in the CPU cache.
TILE_POINTS = 256
TILE_QUERIES = 1024

# The sentinel axis for splits on distance from a center, and the radius of a dense cluster as a
# multiple of the 25th percentile of that distance.
RADIAL_AXIS = -1
DENSE_CLUSTER_RADIUS_FACTOR = 5


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise Euclidean distances. This is the reference formula for all comparisons."""
    return np.sqrt(np.square(left - right).sum(axis=-1))


def _compute_radius_margins(
    queries: np.ndarray, points: np.ndarray, radius
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared radius minus squared distance for a tile in float32, and its error bound."""
    center = points.mean(axis=0)
    queries = queries - center
    points = points - center
    query_norms = np.square(queries).sum(axis=1)
    point_norms = np.square(points).sum(axis=1)
    scale = query_norms + point_norms.max()
    radius_sq = np.minimum(np.square(radius), 4 * scale + 1)
    left = np.column_stack([queries, radius_sq - query_norms, np.ones(len(queries))])
    right = np.column_stack([2 * points, np.ones(len(points)), -point_norms])
    error_bound = (1e-5 * (scale + radius_sq) + 1e-30).astype(np.float32)
    return left.astype(np.float32) @ right.astype(np.float32).T, error_bound[:, None]


def within_radius(queries: np.ndarray, points: np.ndarray, radius) -> np.ndarray:
    """Return a mask of the points at most ``radius`` from each query.

    Pairs within the float32 error bound are rechecked at full precision.
    """
    margins, error_bound = _compute_radius_margins(queries, points, radius)
    is_within = margins > error_bound
    query_idx, point_idx = np.divmod(
        np.flatnonzero((margins >= -error_bound) ^ is_within), len(points)
    )
    radii = np.broadcast_to(radius, len(queries))[query_idx]
    is_within[query_idx, point_idx] = (
        euclidean_distances(queries[query_idx], points[point_idx]) <= radii
    )
    return is_within


def _find_gap_split(points: np.ndarray) -> tuple[int, float] | None:
    """Find the (axis, threshold) that best separates the means, with at least 20% on each side.

    Counts and ratios of counts cluster at a few values. Splitting between two clusters leaves a
    gap between the bounding boxes, whereas splitting through a cluster would make them touch.
    """
    num_points = len(points)
    sorted_coords = np.sort(points, axis=0)
    winsorized = sorted_coords.clip(
        sorted_coords[num_points // 20], sorted_coords[-1 - num_points // 20]
    )
    left_sizes = np.arange(1, num_points)[:, None]
    is_valid = (sorted_coords[1:] > sorted_coords[:-1]) & (
        np.minimum(left_sizes, num_points - left_sizes) >= num_points // 5
    )
    centered_cumsum = (winsorized - winsorized.mean(axis=0)).cumsum(axis=0)[:-1]
    gain = (
        is_valid * np.square(centered_cumsum) / (left_sizes * (num_points - left_sizes))
    )
    row, axis = np.unravel_index(gain.argmax(), gain.shape)
    low, high = sorted_coords[row : row + 2, axis]
    return (
        (int(axis), min((low + high) / 2, np.nextafter(high, low)))
        if gain[row, axis]
        else None
    )


def _find_best_split(points: np.ndarray) -> tuple[int, float, np.ndarray] | None:
    """Return (axis, threshold, center) for the best gap, or else the most dispersed axis's median.

    A dense cluster is isolated first with a radial split. Axis-aligned splits through it would
    leave outliers in all of its cells and inflate every bounding box.
    """
    center = np.median(points, axis=0)
    distances = euclidean_distances(points, center)
    radius = DENSE_CLUSTER_RADIUS_FACTOR * np.quantile(distances, 0.25)
    outlier_fraction = (distances > radius).mean()
    border_fraction = ((distances > radius / 2) & (distances <= radius)).mean()
    if outlier_fraction > max(0.02, 2 * border_fraction):
        return RADIAL_AXIS, radius, center
    if gap_split := _find_gap_split(points):
        return *gap_split, center
    spread = np.abs(points - center).mean(axis=0)
    axis = int(spread.argmax())
    if not spread[axis] > 0:
        return None
    values, threshold = points[:, axis], center[axis]
    if (values > threshold).sum() < (values < threshold).sum():
        threshold = np.nextafter(threshold, -np.inf)
    return axis, threshold, center


def _group_rows_by_cell(cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(order, starts[1:])))


class CellTree:
    """A k-d tree whose leaves (cells) hold up to ``cell_size`` of the points it was built from."""

    def __init__(self, points: np.ndarray, cell_size: int):
        nodes, queue = [], deque([points])
        while queue:
            node_points = queue.popleft()
            split = (
                _find_best_split(node_points) if len(node_points) > cell_size else None
            )
            if split is None:
                nodes.append((0, 0.0, node_points[0], -1))
                continue
            axis, threshold, center = split
            nodes.append((*split, len(nodes) + len(queue) + 1))
            is_above = (
                euclidean_distances(node_points, center)
                if axis == RADIAL_AXIS
                else node_points[:, axis]
            ) > threshold
            queue += [node_points[~is_above], node_points[is_above]]
        self._axis, self._cut, self._center, self._child = map(np.array, zip(*nodes))
        self.width = points.shape[1]
        self._low = np.full((len(nodes), self.width), np.inf)
        self._high = -self._low

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        node_ids = np.zeros(len(points), dtype=np.int32)
        while len(rows := np.flatnonzero(self._child[node_ids] >= 0)):
            current_nodes = node_ids[rows]
            values = points[rows, self._axis[current_nodes]]
            is_radial = self._axis[current_nodes] == RADIAL_AXIS
            values[is_radial] = euclidean_distances(
                points[rows[is_radial]], self._center[current_nodes[is_radial]]
            )
            node_ids[rows] = self._child[current_nodes] + (
                values > self._cut[current_nodes]
            )
        return node_ids

    def enclose(self, cells: Sequence[int], low: np.ndarray, high: np.ndarray) -> None:
        """Set the bounding box of each cell's points and propagate the boxes up the tree."""
        self._low[cells], self._high[cells] = low, high
        for node in np.flatnonzero(self._child >= 0)[::-1]:
            children = slice(self._child[node], self._child[node] + 2)
            self._low[node] = self._low[children].min(axis=0)
            self._high[node] = self._high[children].max(axis=0)

    def cells_below(self, node: int) -> list[int]:
        """Return the leaf cells in the subtree rooted at ``node``."""
        child = int(self._child[node])
        return (
            [node]
            if child < 0
            else self.cells_below(child) + self.cells_below(child + 1)
        )

    def near(
        self,
        points: np.ndarray,
        radius,
        on_whole: Callable[[int, np.ndarray], None] | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the rows of ``points`` at most ``radius`` from its bounding box.

        If ``on_whole`` is given, rows whose radius covers a small node's entire bounding box are
        passed to it instead.
        """
        radius_sq = np.broadcast_to(np.square(radius), len(points))
        stack = [(0, np.arange(len(points)))] if len(points) else []
        while stack:
            node, rows = stack.pop()
            low = self._low[node]
            high = self._high[node]
            min_delta = points[rows]
            min_delta -= np.minimum(np.maximum(min_delta, low), high)
            rows = rows[
                np.einsum("ij,ij->i", min_delta, min_delta)
                <= radius_sq[rows] * (1 + 1e-9)
            ]
            if on_whole and np.square(high - low).sum() <= 2 * radius_sq[rows].max(
                initial=-1
            ):
                max_delta = np.maximum(points[rows] - low, high - points[rows])
                covers_box = np.einsum("ij,ij->i", max_delta, max_delta) <= radius_sq[
                    rows
                ] * (1 - 1e-9)
                if covers_box.any():
                    on_whole(node, rows[covers_box])
                rows = rows[~covers_box]
            child = int(self._child[node])
            if len(rows) and child < 0:
                yield node, rows
            elif len(rows):
                stack += [(child + 1, rows), (child, rows)]


class PointSet:
    """An in-memory spatial index over the bounded set of points that one task searches."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self._tree = CellTree(points, TILE_POINTS)
        self._members = _group_rows_by_cell(self._tree.locate(points))
        cells = [points[rows] for rows in self._members.values()]
        self._tree.enclose(
            list(self._members),
            [c.min(axis=0) for c in cells],
            [c.max(axis=0) for c in cells],
        )

    def tiles(
        self,
        queries: np.ndarray,
        radius,
        on_whole: Callable[[np.ndarray, np.ndarray], None] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query rows, point rows) tiles covering each pair within ``radius`` exactly once.

        If ``on_whole`` is given, tiles of any size whose pairs are all within the radius are passed
        to it instead. A dense cluster can then be processed in bulk rather than pair by pair.
        """

        def handle_covered_node(node: int, rows: np.ndarray) -> None:
            on_whole(
                rows,
                np.concatenate(
                    [self._members[c] for c in self._tree.cells_below(node)]
                ),
            )

        for cell, rows in self._tree.near(
            queries, radius, handle_covered_node if on_whole else None
        ):
            for start in range(0, len(rows), TILE_QUERIES):
                yield rows[start : start + TILE_QUERIES], self._members[cell]

    def sure_reach(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each query's k-th neighbor distance, based on its own cell."""
        radius = np.full(len(queries), np.inf)
        for cell, rows in _group_rows_by_cell(self._tree.locate(queries)).items():
            points = self.points[self._members[cell]]
            if len(points) < k:
                points = self.points[: max(TILE_POINTS, k)]
            if len(points) >= k:
                margins, _ = _compute_radius_margins(queries[rows], points, 0.0)
                nearest_idx = np.argpartition(margins, -k, axis=1)[:, -k:]
                radius[rows] = euclidean_distances(
                    queries[rows, None], points[nearest_idx]
                ).max(axis=1)
        return radius

    def nearest(
        self, queries: np.ndarray, k: int, radius=np.inf
    ) -> tuple[np.ndarray, ...]:
        """Return (query row, point row, distance) for the ``k`` nearest points within ``radius``.

        The result is sorted by query, then distance; ties go to the lower point row.
        """
        radius = np.minimum(radius, self.sure_reach(queries, k))
        candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for query_rows, point_rows in self.tiles(queries, radius):
            matches = np.flatnonzero(
                within_radius(
                    queries[query_rows], self.points[point_rows], radius[query_rows]
                )
            )
            query_idx = query_rows[matches // len(point_rows)]
            point_idx = point_rows[matches % len(point_rows)]
            distances = euclidean_distances(queries[query_idx], self.points[point_idx])
            candidates.append(_select_k_nearest(query_idx, point_idx, distances, k))
        return _select_k_nearest(*map(np.concatenate, zip(*candidates)), k)


def _select_k_nearest(
    query_idx: np.ndarray, point_idx: np.ndarray, distances: np.ndarray, k: int
):
    order = np.lexsort((point_idx, distances, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    top_k = order[rank < k]
    return query_idx[top_k], point_idx[top_k], distances[top_k]
