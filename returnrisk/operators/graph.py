"""Connected components and shortest hop counts over edge tables."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.columns import named_columns
from returnrisk.functions.numeric import total
from returnrisk.operators.joins import lookup_join
from returnrisk.session import materialize

# Per-task memory limits: edges per local merge, and links per component in a local search.
EDGES_PER_MERGE = 250_000
LINKS_PER_TASK = 250_000


def union_edges(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each edge's endpoints in place. ``root`` maps each node to its set's smallest node."""
    while len(unmerged := np.flatnonzero(root[left] != root[right])):
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparents := root[root]):
            root[:] = grandparents


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into chunks, yielding each as soon as it reaches ``rows`` rows."""
    chunk, row_count = [], 0
    for batch in batches:
        chunk.append(batch)
        if (row_count := row_count + len(batch)) >= rows:
            yield chunk
            chunk, row_count = [], 0
    if row_count:
        yield chunk


def _merge_within_partition(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node connected to it within the same chunk of edges."""
    for chunk in _chunk_batches(batches, limit):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        rank = np.empty(len(endpoints.dictionary), dtype=np.int64)
        rank[codes] = np.concatenate(
            [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
        )
        rank_order = np.argsort(rank)
        root = np.arange(len(rank))
        union_edges(root, *np.split(np.argsort(rank_order)[codes], 2))
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(root),
                "rank": rank[rank_order][root],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every endpoint of the edges (a, b).

    Each component is identified by one of its nodes. Every pass contracts each node into its
    lowest-ranked neighbor, or into an even lower-ranked node reachable within its task, and
    continues on the contracted graph. Ranks are rehashed on each pass, so a constant fraction of
    the nodes is eliminated and chains of any length take O(log n) passes (Bögeholz, Brand and
    Todor, 2020). Iteration stops once the remaining edges fit in a single local merge.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings = []
    merge_partition = partial(_merge_within_partition, EDGES_PER_MERGE)
    edges = materialize(edges.select("a", "b").distinct())
    while (edge_count := edges.count()) or not mappings:
        rank_exprs = [
            f"xxhash64({len(mappings)}, {endpoint}) AS {endpoint}_rank"
            for endpoint in "ab"
        ]
        local_components = (
            edges.coalesce(max(1, math.ceil(edge_count / EDGES_PER_MERGE)))
            .selectExpr("a", "b", *rank_exprs)
            .mapInArrow(
                merge_partition, f"node {node_type}, component {node_type}, rank bigint"
            )
        )
        if edge_count <= EDGES_PER_MERGE:
            mappings.append(materialize(local_components.drop("rank")))
            break
        mapping = materialize(
            local_components.groupBy("node").agg(
                *named_columns(component="min_by(component, rank)")
            )
        )
        mappings.append(mapping)
        for endpoint, other_endpoint in ("ab", "ba"):
            relabeled = lookup_join(
                edges.withColumnRenamed(endpoint, "node"), mapping, "node", how="inner"
            )
            edges = relabeled.selectExpr(other_endpoint, f"component AS {endpoint}")
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(edges.distinct())

    components = mappings.pop()
    for earlier_mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = lookup_join(earlier_mapping, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _run_local_bfs(links: pa.Table) -> pa.Table:
    """Run a level-synchronous breadth-first search over the bipartite graph of nodes and hubs."""
    nodes, hubs = (
        links[name].combine_chunks().dictionary_encode() for name in ("node", "hub")
    )
    sources = links["source"].drop_null().unique().sort()
    node_count = len(nodes.dictionary)
    endpoints = nodes.indices.to_numpy(), hubs.indices.to_numpy() + node_count
    degrees = np.bincount(np.concatenate(endpoints))
    neighbors = pa.LargeListArray.from_arrays(
        np.append(0, degrees.cumsum()),
        np.concatenate(endpoints[::-1])[np.argsort(np.concatenate(endpoints))],
    )
    level = np.full(len(degrees), -1, np.int32)
    source_idx = np.full(len(degrees), len(sources))
    source_idx[endpoints[0]] = pc.index_in(links["source"], sources).fill_null(
        len(sources)
    )
    level[frontier := np.flatnonzero(source_idx < len(sources))] = 0
    while len(frontier):
        adjacent = neighbors.take(frontier).flatten().to_numpy()
        is_unvisited = level[adjacent] < 0
        np.minimum.at(
            source_idx,
            adjacent[is_unvisited],
            np.repeat(source_idx[frontier], degrees[frontier])[is_unvisited],
        )
        level[adjacent[is_unvisited]] = level[frontier[0]] + 1
        frontier = np.unique(adjacent[is_unvisited])
    visited = np.flatnonzero(level[:node_count] >= 0)
    node_ids = nodes.dictionary.take(visited)
    source_ids = sources.take(source_idx[visited])
    return pa.table(
        {"node": node_ids, "hops": level[visited] // 2, "source": source_ids}
    )


def hops_from_sources(links: DataFrame) -> DataFrame:
    """Return (node, hops, source) for each node's nearest source; ties go to the lowest source.

    ``links`` has columns (component, node, hub, source). Nodes that share a hub are one hop apart.
    ``source`` is the node's own id for source nodes and null otherwise. Unreachable nodes are
    omitted.

    Components that fit in a task are searched locally, many per task. Larger ones use a
    distributed BFS that moves only the frontier and leaves the links in their partitions. The
    links of visited nodes are pruned at doubling intervals (2, 4, 8, ... hops) until the
    remainder also fits in a task.
    """
    parallelism, results, depth = (
        links.sparkSession.sparkContext.defaultParallelism,
        [],
        0,
    )
    while True:
        links = materialize(links)
        components = materialize(
            links.groupBy("component")
            .agg(*named_columns(size="count(*)", sources="count(source)"))
            .filter("sources > 0")
            .selectExpr("component", "size", f"size <= {LINKS_PER_TASK} AS fits")
        )
        local_link_count, has_oversized = components.selectExpr(
            total("size", "fits"), "any(NOT fits)"
        ).first()
        num_groups = max(parallelism, math.ceil(local_link_count / LINKS_PER_TASK))
        results.append(
            lookup_join(links, components.filter("fits"), "component", how="semi")
            .withColumn("group", F.expr(f"pmod(xxhash64(component), {num_groups})"))
            .groupBy("group")
            .applyInArrow(_run_local_bfs, "node string, hops int, source string")
            .selectExpr("node", f"hops + {depth} AS hops", "source")
        )
        if not has_oversized:
            return reduce(DataFrame.unionByName, results)

        links = materialize(
            lookup_join(links, components.filter("NOT fits"), "component", how="semi")
        )
        frontiers = [materialize(links.select("node", "source").dropna().distinct())]
        while len(frontiers) <= depth + 2 and (frontier_size := frontiers[-1].count()):
            frontiers.append(
                _expand_frontier(links.select("node", "hub"), frontiers, frontier_size)
            )
        visited_levels = [
            frontier.selectExpr("node", f"{hops} AS hops", "source")
            for hops, frontier in enumerate(frontiers[:-1], start=depth)
        ]
        results, depth = results + visited_levels, depth + len(visited_levels)
        remaining_links = lookup_join(
            links.drop("source"),
            reduce(DataFrame.union, visited_levels),
            "node",
            how="anti",
        )
        links = lookup_join(remaining_links, frontiers[-1], "node")


def _expand_frontier(
    links: DataFrame, frontiers: list[DataFrame], size: int
) -> DataFrame:
    """Return the next BFS frontier, given that the current one has ``size`` nodes.

    Expansion can only revisit nodes from the last two frontiers, so only those are anti-joined.
    """

    def propagate_sources(
        frontier: DataFrame, rows: int, from_column: str, to_column: str
    ) -> DataFrame:
        frontier = F.broadcast(frontier) if rows <= LINKS_PER_TASK else frontier
        return (
            links.join(frontier, from_column)
            .groupBy(to_column)
            .agg(*named_columns(source="min(source)"))
        )

    hubs = materialize(propagate_sources(frontiers[-1], size, "node", "hub"))
    nodes = propagate_sources(hubs, hubs.count(), "hub", "node")
    return materialize(
        nodes.join(reduce(DataFrame.union, frontiers[-2:]), "node", "anti")
    )
