"""Distance self-joins that avoid materializing all pairs.

Points are partitioned into spatial blocks of bounded size that adapt to the data's density. Each
point is then replicated only to the other blocks whose bounding box is within its search radius.
Each task holds one block in memory, streams the incoming remote points against it and returns
counts, nearest neighbors or edges.

Every function takes a table with a unique string ``id`` and an ``array<double>`` ``vector``.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.functions.columns import named_columns
from returnrisk.functions.vectors import to_matrix
from returnrisk.operators.cells import CellTree, PointSet, within_radius
from returnrisk.operators.graph import connected_components, union_edges
from returnrisk.operators.joins import lookup_join
from returnrisk.operators.sampling import fixed_size_sample
from returnrisk.session import materialize

SMALLEST_BLOCK = 1_024
LARGEST_BLOCK = 65_536

# The layout is built from a bounded sample, which is sufficient for a few billion points.
# Oversized cells are hash-partitioned across several blocks.
LAYOUT_SAMPLE = 524_288
MOST_SAMPLED_PER_CELL = 64
FEWEST_SAMPLED_PER_CELL = 8

# Maximum number of probe points per block used in the first pass to find connected blocks.
SCOUTS = 256

_POINT = "id string, vector array<double>"
# Maps a block's points and ID to (target block ID, rows). Rows routed to the source block become
# its local points.
QueryRouter = Callable[[pa.Table, int], Iterator[tuple[int, pa.Table]]]
BlockProcessor = Callable[
    [pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def _build_cell_tree(points: DataFrame, point_count: int, cell_count: int) -> CellTree:
    """Build a tree of about ``cell_count`` balanced cells from a sample of the points."""
    sample_size = min(MOST_SAMPLED_PER_CELL * cell_count, LAYOUT_SAMPLE)
    sample = fixed_size_sample(points, "id", sample_size, seed=0, row_count=point_count)
    vectors = to_matrix(sample.select("vector").toArrow()["vector"])
    return CellTree(vectors, max(sample_size // cell_count, FEWEST_SAMPLED_PER_CELL))


def _compute_cell_stats(points: DataFrame, tree: CellTree) -> pa.Table:
    """Return each ``cell`` with its exact ``size`` and bounding box (``low``, ``high``)."""

    @F.arrow_udf("int")
    def locate_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.locate(to_matrix(vectors)))

    def build_bound_expr(agg_func: str) -> str:
        return f"array({', '.join(f'{agg_func}(vector[{axis}])' for axis in range(tree.width))})"

    aggregations = named_columns(
        size="count(*)", low=build_bound_expr("min"), high=build_bound_expr("max")
    )
    return (
        points.groupBy(locate_cell("vector").alias("cell")).agg(*aggregations).toArrow()
    )


class BlockLayout:
    """Spatial partitioning of a materialized table of points into blocks, one per task."""

    def __init__(self, points: DataFrame, point_count: int):
        parallelism = points.sparkSession.sparkContext.defaultParallelism
        block_size = min(max(point_count // parallelism, SMALLEST_BLOCK), LARGEST_BLOCK)
        tree = _build_cell_tree(
            points, point_count, math.ceil(point_count / block_size)
        )
        cell_stats = _compute_cell_stats(points, tree)
        cells = cell_stats["cell"].to_numpy()
        tree.enclose(cells, to_matrix(cell_stats["low"]), to_matrix(cell_stats["high"]))
        shards = np.zeros(cells.max() + 1, dtype=np.int64)
        shards[cells] = np.ceil(cell_stats["size"].to_numpy() / (2 * block_size))
        self._tree = tree
        self._first = np.cumsum(shards) - shards
        self._shards = shards

    def place(self, points: DataFrame) -> DataFrame:
        """Add a ``block`` column with each point's block ID."""

        @F.arrow_udf("int")
        def assign_block(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
            cell = self._tree.locate(to_matrix(vectors))
            return pa.array(
                self._first[cell] + hashes.to_numpy() % self._shards[cell], pa.int32()
            )

        return points.withColumn("block", assign_block("vector", F.xxhash64("id")))

    def around(
        self, points: pa.Table, source_block: int, radius
    ) -> Iterator[tuple[int, np.ndarray, bool]]:
        """Yield (block ID, row indices, fully covered) for other blocks within ``radius``.

        The flag is true when the entire block lies within ``radius`` of each of those rows.
        """
        full_matches = []
        partial_matches = self._tree.near(
            to_matrix(points["vector"]),
            radius,
            lambda *match: full_matches.append(match),
        )
        for fully_covered, matches in ((False, partial_matches), (True, full_matches)):
            for node, rows in matches:
                for cell in self._tree.cells_below(node):
                    blocks = range(
                        self._first[cell], self._first[cell] + self._shards[cell]
                    )
                    yield from (
                        (block, rows, fully_covered)
                        for block in blocks
                        if block != source_block
                    )

    def exchange(
        self,
        assigned_df: DataFrame,
        router: QueryRouter,
        routed_schema: str,
        processor: BlockProcessor,
        schema: str,
    ) -> DataFrame:
        """Shuffle rows between blocks with ``router``, then run ``processor`` on each block.

        ``router`` emits rows in ``routed_schema``. ``processor`` receives the block's local rows
        and a stream of remote batches, and emits rows in ``schema``.
        """

        def route_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                source_block = batches[0]["block"][0].as_py()
                for block, rows in router(
                    _sort_by_id(batches).drop_columns("block"), source_block
                ):
                    yield from _add_routing_columns(
                        rows, block, visitor=block != source_block
                    )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_batches, remote_batches = [], []
            for batch in batches:
                local_count = batch["visitor"].false_count
                local_batches.append(batch.slice(0, local_count))
                if local_count < len(batch):
                    remote_batches = itertools.chain(
                        [batch.slice(local_count)], batches
                    )
                    break
            if sum(map(len, local_batches)):
                yield from processor(_sort_by_id(local_batches), remote_batches)

        num_blocks = int(self._shards.sum())
        return (
            assigned_df.repartitionById(num_blocks, "block")
            .mapInArrow(route_partition, f"{routed_schema}, block int, visitor boolean")
            .repartitionById(num_blocks, "block")
            .sortWithinPartitions("visitor")
            .mapInArrow(process_partition, schema)
        )


def _sort_by_id(batches: list[pa.RecordBatch]) -> pa.Table:
    """Combine batches into a table sorted by id, so that a retried task emits identical output."""
    return pa.Table.from_batches(batches).sort_by("id").combine_chunks()


def _should_send_to(source_block: int, target_block: int) -> bool:
    """Pick exactly one direction per block pair, so each block sends to about half the others."""
    return (source_block < target_block) == ((source_block + target_block) % 2 == 0)


def _add_routing_columns(
    points: pa.Table, block: int, visitor: bool
) -> list[pa.RecordBatch]:
    routing_columns = {
        "block": np.full(len(points), block, np.int32),
        "visitor": np.full(len(points), visitor),
    }
    return pa.table(
        dict(zip(points.column_names, points.columns)) | routing_columns
    ).to_batches()


def _build_block_layout(points: DataFrame) -> BlockLayout | None:
    point_count = points.count()
    return BlockLayout(points, point_count) if point_count else None


def _sum_neighbor_weights(
    point_set: PointSet,
    weight: np.ndarray,
    queries: pa.Table | pa.RecordBatch,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the point weights within ``radius`` of each query, and the query weights per point."""
    vectors = to_matrix(queries["vector"])
    query_weight = queries["weight"].to_numpy()
    query_totals = np.zeros(len(vectors))
    point_totals = np.zeros(len(weight))

    def add_full_tile(query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        query_totals[query_idx] += weight[point_idx].sum()
        point_totals[point_idx] += query_weight[query_idx].sum()

    for query_idx, point_idx in point_set.tiles(
        vectors, radius, on_whole=add_full_tile
    ):
        adjacency = within_radius(
            vectors[query_idx], point_set.points[point_idx], radius
        ).astype(float)
        query_totals[query_idx] += adjacency @ weight[point_idx]
        point_totals[point_idx] += query_weight[query_idx] @ adjacency
    return query_totals.astype(np.int64), point_totals.astype(np.int64)


def sum_weights_within_radius(points: DataFrame, radius: float) -> DataFrame:
    """Return each ``id`` with the total ``weight`` within ``radius``, including its own.

    ``points`` must be materialized. Each pair of blocks is compared once. Points whose radius
    covers another block entirely add that block's precomputed weight locally, and are sent to it
    as a single aggregate row with a null id and their combined weight.
    """
    if not (layout := _build_block_layout(points)):
        return points.select("id", "weight")
    assigned_df = layout.place(points.select("id", "vector", "weight"))
    block_weights = dict(assigned_df.groupBy("block").sum("weight").collect())

    def route_queries(
        local_rows: pa.Table, source_block: int
    ) -> Iterator[tuple[int, pa.Table]]:
        weight = local_rows["weight"].to_numpy()
        covered_weight = np.zeros(len(local_rows), np.int64)
        queries = local_rows.append_column("gained", pa.repeat(0, len(local_rows)))
        for block, rows, fully_covered in layout.around(
            local_rows, source_block, radius
        ):
            if fully_covered and _should_send_to(source_block, block):
                covered_weight[rows] += block_weights[block]
                aggregate_row = queries.take(rows[:1]).set_column(
                    0, "id", pa.nulls(1, local_rows["id"].type)
                )
                yield block, aggregate_row.set_column(
                    2, "weight", [[weight[rows].sum()]]
                )
            elif _should_send_to(source_block, block):
                yield block, queries.take(rows)
        yield source_block, local_rows.append_column("gained", pa.array(covered_weight))

    def sum_block_weights(
        local_rows: pa.Table, remote_batches: Iterable[pa.RecordBatch]
    ):
        point_set = PointSet(to_matrix(local_rows["vector"]))
        weight = local_rows["weight"].to_numpy()
        local_totals = (
            local_rows["gained"].to_numpy()
            + _sum_neighbor_weights(point_set, weight, local_rows, radius)[0]
        )
        for batch in remote_batches:
            remote_totals, increments = _sum_neighbor_weights(
                point_set, weight, batch, radius
            )
            local_totals += increments
            yield pa.record_batch({"id": batch["id"], "weight": remote_totals}).filter(
                remote_totals > 0
            )
        yield from pa.table(
            {"id": local_rows["id"], "weight": local_totals}
        ).to_batches()

    routed_schema = f"{_POINT}, weight bigint, gained bigint"
    partial_sums = layout.exchange(
        assigned_df,
        route_queries,
        routed_schema,
        sum_block_weights,
        "id string, weight bigint",
    )
    return (
        partial_sums.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*named_columns(weight="sum(weight)"))
    )


def find_nearest_neighbors(
    points: DataFrame, k: int, limit: float = math.inf, skip_within: float = -1.0
) -> DataFrame:
    """Return (id, neighbor_id, distance) for each point's ``k`` nearest, including itself.

    Args:
        points: A materialized table in which no vector occurs more than a few times.
        limit: Maximum distance to a neighbor.
        skip_within: Omit a point if a cheap upper bound shows that it has ``k`` neighbors within
            this distance. In dense regions this skips the search for nearly every point.
    """
    schema = "id string, neighbor_id string, distance double"
    if not (layout := _build_block_layout(points)):
        return points.sparkSession.createDataFrame([], schema)

    def route_queries(
        block: pa.Table, source_block: int
    ) -> Iterator[tuple[int, pa.Table]]:
        point_set = PointSet(to_matrix(block["vector"]))
        kth_distance_bound = point_set.sure_reach(point_set.points, k)
        bound = np.where(kth_distance_bound <= skip_within, -1.0, limit)
        active_idx = np.flatnonzero(bound >= 0)
        query_idx, _, distance = point_set.nearest(
            point_set.points[active_idx], k, limit
        )
        kth_idx = (
            np.flatnonzero(
                query_idx[k - 1 :] == query_idx[: max(len(query_idx) - k + 1, 0)]
            )
            + k
            - 1
        )
        bound[active_idx[query_idx[kth_idx]]] = distance[kth_idx]
        yield source_block, (block := block.append_column("bound", pa.array(bound)))
        for target_block, rows, _ in layout.around(
            block.take(active_idx), source_block, bound[active_idx]
        ):
            yield target_block, block.take(active_idx[rows])

    def search_block(local_rows: pa.Table, remote_batches: Iterable[pa.RecordBatch]):
        point_set = PointSet(to_matrix(local_rows["vector"]))
        ids = local_rows["id"].chunk(0)
        local_queries = local_rows.filter(
            local_rows["bound"].to_numpy() >= 0
        ).to_batches()
        for batch in itertools.chain(local_queries, remote_batches):
            vectors = to_matrix(batch["vector"])
            bound = batch["bound"].to_numpy()
            query_idx, point_idx, distance = point_set.nearest(vectors, k, bound)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(query_idx),
                    "neighbor_id": ids.take(point_idx),
                    "distance": distance,
                }
            )

    assigned_df = layout.place(points.select("id", "vector"))
    candidates = layout.exchange(
        assigned_df, route_queries, f"{_POINT}, bound double", search_block, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbor_id")
    )
    return candidates.withColumn("rank", rank).filter(f"rank <= {k}").drop("rank")


def _union_within_radius(
    point_set: PointSet,
    point_nodes: np.ndarray,
    queries: np.ndarray,
    query_nodes: np.ndarray,
    radius: float,
) -> np.ndarray:
    """Union each query with the points within ``radius`` and return the root of every node."""
    roots = np.arange(max(point_nodes.max(), query_nodes.max()) + 1)

    def union_full_tile(query_idx: np.ndarray, point_idx: np.ndarray) -> None:
        nodes = np.concatenate([query_nodes[query_idx], point_nodes[point_idx]])
        union_edges(roots, nodes, np.full_like(nodes, nodes[0]))

    for query_idx, point_idx in point_set.tiles(
        queries, radius, on_whole=union_full_tile
    ):
        point_roots = roots[point_nodes[point_idx]]
        if (point_roots == point_roots[0]).all():
            query_idx = query_idx[roots[query_nodes[query_idx]] != point_roots[0]]
        if len(query_idx):
            query_matches, point_matches = np.nonzero(
                within_radius(queries[query_idx], point_set.points[point_idx], radius)
            )
            union_edges(
                roots, query_nodes[query_idx[query_matches]], point_roots[point_matches]
            )
    return roots


def find_radius_components(points: DataFrame, radius: float) -> DataFrame:
    """Return each ``id`` with its connected ``component``, linking points within ``radius``.

    Each block first computes its local components (the ``piece`` column), and a few probe points
    link them across blocks. In dense regions this finds nearly all connections. A second pass finds
    the rest. It skips points whose component is the largest in both blocks, so for any two points
    in different components, one is still sent to the other's block. ``points`` must be
    materialized.
    """
    if not (layout := _build_block_layout(points)):
        return points.selectExpr("id", "id AS component")
    assigned_df = layout.place(points.select("id", "vector"))

    def link_components(local_rows: pa.Table, remote_batches: Iterable[pa.RecordBatch]):
        point_set = PointSet(to_matrix(local_rows["vector"]))
        local_pieces = local_rows["piece"].chunk(0)
        for batch in remote_batches:
            pieces = pa.concat_arrays(
                [local_pieces, batch["piece"]]
            ).dictionary_encode()
            local_nodes, remote_nodes = np.split(
                pieces.indices.to_numpy(), [len(local_pieces)]
            )
            roots = _union_within_radius(
                point_set, local_nodes, to_matrix(batch["vector"]), remote_nodes, radius
            )
            merged_nodes = np.flatnonzero(roots != np.arange(len(roots)))
            piece_ids = pieces.dictionary
            yield _edges(
                piece_ids.take(merged_nodes),
                piece_ids.take(roots[merged_nodes]),
                between_pieces=True,
            )

    def route_probes(
        local_rows: pa.Table, source_block: int
    ) -> Iterator[tuple[int, pa.Table]]:
        point_set = PointSet(to_matrix(local_rows["vector"]))
        nodes = np.arange(len(local_rows))
        roots = _union_within_radius(point_set, nodes, point_set.points, nodes, radius)
        yield source_block, (
            local_rows := local_rows.append_column(
                "piece", local_rows["id"].take(roots)
            )
        )
        probes = local_rows.take(nodes[:: math.ceil(len(local_rows) / SCOUTS)])
        yield from (
            (block, probes.take(rows))
            for block, rows, _ in layout.around(probes, source_block, radius)
        )

    def emit_memberships_and_links(
        local_rows: pa.Table, remote_batches: Iterable[pa.RecordBatch]
    ):
        yield _edges(
            local_rows["id"].chunk(0),
            local_rows["piece"].chunk(0),
            between_pieces=False,
        )
        yield from link_components(local_rows, remote_batches)

    routed_schema = f"{_POINT}, piece string"
    schema = "a string, b string, between_pieces boolean"
    edges = materialize(
        layout.exchange(
            assigned_df, route_probes, routed_schema, emit_memberships_and_links, schema
        )
    )
    pieces = edges.filter("NOT between_pieces").selectExpr("a AS id", "b AS piece")
    assigned_df = materialize(
        assigned_df.join(
            _merge_components(pieces, edges.filter("between_pieces")), "id"
        )
    )
    piece_sizes = assigned_df.groupBy("block", "piece").count()
    largest_piece = dict(
        piece_sizes.groupBy("block").agg(F.max_by("piece", "count")).collect()
    )

    def route_remaining(
        local_rows: pa.Table, source_block: int
    ) -> Iterator[tuple[int, pa.Table]]:
        yield source_block, local_rows
        outside_largest = np.asarray(
            pc.not_equal(local_rows["piece"], largest_piece[source_block])
        )
        for block, rows, _ in layout.around(local_rows, source_block, radius):
            if largest_piece[block] == largest_piece[source_block]:
                yield block, local_rows.take(rows[outside_largest[rows]])
            elif _should_send_to(source_block, block):
                yield block, local_rows.take(rows)

    edges = layout.exchange(
        assigned_df, route_remaining, routed_schema, link_components, schema
    )
    return _merge_components(assigned_df, edges).withColumnRenamed("piece", "component")


def _merge_components(pieces: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (id, piece) after merging the partial components connected by ``edges``."""
    memberships = lookup_join(
        pieces.selectExpr("id", "piece AS node"), connected_components(edges), "node"
    )
    return memberships.selectExpr("id", "coalesce(component, node) AS piece")


def _edges(a: pa.Array, b: pa.Array, between_pieces: bool) -> pa.RecordBatch:
    return pa.record_batch(
        {"a": a, "b": b, "between_pieces": pa.repeat(between_pieces, len(a))}
    )
