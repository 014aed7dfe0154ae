"""Connect similar members within groups of any size, without materializing all pairs.

Only connectivity is needed, so members that are already connected are never compared, and a task
emits at most one edge per member. A small group is resolved in a single task. A large group is
first probed in partitions that share a few pivots, which finds its largest component (the core) in
linear time. Only members outside the core are then compared with all others, in tiles of bounded
size. The resulting connectivity is the same as for an all-pairs comparison.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.columns import named_columns
from returnrisk.llm.frames import broadcast_if_small, rebatch_by_key
from returnrisk.operators.graph import union_edges
from returnrisk.session import materialize

# Takes a batch of members and returns a vectorized predicate for which pairs of its rows match.
PairPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_NUM_PIVOTS = 12
_BATCH_ROWS = 4096


def _assign_cell_roots(
    test: PairPredicateFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Set each row's ``root`` to that of the first row it is connected to within its cell."""
    for batch in rebatch_by_key(batches, "cell", _BATCH_ROWS):
        cell_ids = batch["cell"].to_numpy()
        labels = batch["root"].to_numpy()
        left = np.arange(len(batch))
        cell_ends = np.searchsorted(cell_ids, cell_ids, side="right")
        is_run_start = np.append(
            True, (cell_ids[1:] != cell_ids[:-1]) | (labels[1:] != labels[:-1])
        )
        root_indices = np.maximum.accumulate(left * is_run_start)
        is_match = test(batch)
        for offset in itertools.count(1):
            if not len(left := left[left + offset < cell_ends[left]]):
                break
            unconnected = left[root_indices[left] != root_indices[left + offset]]
            matched = unconnected[is_match(unconnected, unconnected + offset)]
            union_edges(root_indices, matched, matched + offset)
        yield batch.set_column(
            batch.schema.get_field_index("root"), "root", pa.array(labels[root_indices])
        )


def _connect_within_cells(cells: DataFrame, test: PairPredicateFactory) -> DataFrame:
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", F.desc("pivot"), "root"
    )
    return sorted_cells.mapInArrow(
        partial(_assign_cell_roots, test), cells.schema.toNullable()
    )


def _tile_large_groups(
    large_groups: DataFrame, cores: DataFrame, tile_weight: int
) -> DataFrame:
    """Replicate members into cells so that each non-core block is paired with every other block."""
    blocks = large_groups.join(cores, "group").selectExpr(
        "*",
        f"ceil((load - core_weight) / {tile_weight}) AS n_loose",
        f"ceil(core_weight / {tile_weight}) AS n_core",
        "if(root = core, n_loose + pmod(xxhash64(node), n_core), pmod(xxhash64(node), n_loose))"
        " AS block",
    )
    partner_expr = "explode(sequence(0, if(root = core, n_loose, n_loose + n_core) - 1)) AS partner"
    return (
        blocks.selectExpr("*", partner_expr)
        .filter("partner != block")
        .withColumn(
            "cell",
            F.expr("xxhash64(group, least(block, partner), greatest(block, partner))"),
        )
        .select(*large_groups.columns)
    )


def spanning_edges(
    members: DataFrame, test: PairPredicateFactory, probe_weight: int, tile_weight: int
) -> DataFrame:
    """Return edges (a, b) with the same connectivity as all matching pairs within the groups.

    ``members`` has the numeric columns (group, node, weight, load), where ``load`` is the group's
    total weight, plus the columns that ``test`` reads. The total weight of a probe partition is
    about ``probe_weight``, and that of a tile about twice ``tile_weight``.
    """
    payload_columns = [
        name
        for name in members.columns
        if name not in ("group", "node", "weight", "load")
    ]
    partitioned = members.selectExpr(
        "*",
        "node AS root",
        f"ceil(load / {probe_weight}) AS parts",
        "pmod(xxhash64(node), parts) AS home",
        f"pmod(xxhash64(group, node), load) < {_NUM_PIVOTS} * weight AS pivot",
    ).selectExpr("*", "explode(if(pivot, sequence(0, parts - 1), array(home))) AS part")
    cells = partitioned.selectExpr(
        "*", "xxhash64(group, part) AS cell", "parts > 1 AND part = home AS open"
    )
    probed = materialize(
        _connect_within_cells(cells.drop("parts", "home", "part"), test)
        .filter("open OR node != root")
        .withColumns(
            {name: F.when(F.col("open"), F.col(name)) for name in payload_columns}
        )
    )

    large_groups = probed.filter("open")
    cores = materialize(
        large_groups.groupBy("group", "root")
        .agg(*named_columns(weight="sum(weight)"))
        .groupBy("group")
        .agg(
            *named_columns(
                core="max_by(root, weight)",
                core_weight="max(weight)",
                pieces="count(*)",
            )
        )
        .filter("pieces > 1")
    )
    if num_unresolved := cores.count():
        tiles = _tile_large_groups(
            large_groups, broadcast_if_small(cores, num_unresolved), tile_weight
        )
        probed = probed.unionByName(_connect_within_cells(tiles, test))
    return probed.filter("node != root").selectExpr("node AS a", "root AS b")
