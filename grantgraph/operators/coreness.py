"""Exact k-core decomposition by block-wise peeling (after Montresor et al. 2013).

A node's degree is the initial upper bound on its core number. Nodes are partitioned into blocks of bounded
size. Each block is peeled in one task, with external neighbours removed at their current bounds, which yields
tighter bounds. At convergence, the bounds equal the core numbers.

A chain within one block is peeled in a single pass rather than one pass per edge, so blocks follow connected
components. If bounds keep decreasing in a component that spans blocks, the nodes are repartitioned by
connected regions of equal bounds, since decreases propagate through those regions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.components import connected_components
from grantgraph.operators.lineage import store_with_count, store_with_metrics
from grantgraph.operators.ranking import with_preceding_total
from grantgraph.operators.skew import TASK_ROWS, skew_join
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

_PASSES_PER_LAYOUT = 4


def compute_core_numbers(edges: DataFrame, block_arcs: int = TASK_ROWS) -> DataFrame:
    """Return each ``node``, its ``degree`` and ``core`` number for distinct undirected integer edges ``a, b``."""
    edges, n_edges = store_with_count(edges)
    arcs = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    degrees = arcs.groupBy("node").agg(F.expr("count(*) AS degree"))
    n_blocks = max(
        edges.sparkSession.sparkContext.defaultParallelism, 2 * n_edges // block_arcs
    )

    affinity_edges = edges
    bounds = degrees.selectExpr("node", "int(degree) AS core")
    previous_total = None
    while True:
        assigned_arcs = _assign_blocks(
            arcs, degrees, affinity_edges, block_arcs, n_blocks
        )
        assigned_arcs, layout_metrics = store_with_metrics(
            assigned_arcs, is_cut="any(block != other)"
        )
        for _ in range(_PASSES_PER_LAYOUT):
            bounds, metrics = store_with_metrics(
                _tightened(assigned_arcs, bounds), total="sum(core)"
            )
            if not layout_metrics["is_cut"] or metrics["total"] == previous_total:
                return degrees.join(bounds, "node")
            previous_total = metrics["total"]
        edges_with_bounds = skew_join(
            skew_join(edges, bounds.toDF("a", "of_a"), "a"),
            bounds.toDF("b", "of_b"),
            "b",
        )
        affinity_edges = edges_with_bounds.filter("of_a = of_b")


def _assign_blocks(
    arcs: DataFrame,
    degrees: DataFrame,
    affinity_edges: DataFrame,
    block_arcs: int,
    n_blocks: int,
) -> DataFrame:
    """Add each arc's source ``block`` and target block (``other``), co-locating nodes linked by ``affinity_edges``."""
    labelled_nodes = degrees.join(connected_components(affinity_edges), "node", "left")
    nodes = labelled_nodes.withColumn("component", F.coalesce("component", "node"))
    # Cap a hub's weight at one full block, since at most that many of its arcs can end inside its own block.
    node_offsets = with_preceding_total(
        nodes, "before", F.least("degree", F.lit(block_arcs)), ["node"], ["component"]
    )
    blocks = node_offsets.selectExpr(
        "node",
        f"pmod(xxhash64(component, before DIV {block_arcs}), {n_blocks}) AS block",
    )
    return skew_join(
        skew_join(arcs, blocks, "node"), blocks.toDF("neighbour", "other"), "neighbour"
    )


def _tightened(arcs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Tighten the bounds by peeling every block.

    External neighbours are pre-aggregated to a count per bound, which keeps the input small even for a hub.
    """
    cross_block_arcs = skew_join(
        arcs.filter("block != other"), bounds.toDF("neighbour", "bound"), "neighbour"
    )
    external_counts = cross_block_arcs.groupBy("block", "node", "bound").count()
    rows = (
        arcs.filter("block = other")
        .drop("other")
        .unionByName(external_counts, allowMissingColumns=True)
    )
    return rows.groupBy("block").applyInArrow(_peel, "node BIGINT, core INT")


def _peel(block: pa.Table) -> pa.Table:
    """Peel the block's nodes in rounds, lowest remaining degree first. A node's new bound is its removal level."""
    nodes = np.unique(block["node"].to_numpy())
    internal = block.filter(pc.is_valid(block["neighbour"])).sort_by("node")
    external = block.filter(pc.is_valid(block["bound"])).sort_by("bound")
    src, dst, boundary_nodes = (
        np.searchsorted(nodes, ids)
        for ids in (internal["node"], internal["neighbour"], external["node"])
    )
    neighbours = pa.LargeListArray.from_arrays(
        np.searchsorted(src, np.arange(len(nodes) + 1)), dst
    )
    external_bounds = external["bound"].to_numpy()
    external_counts = external["count"].to_numpy()

    degrees = np.bincount(src, minlength=len(nodes))
    np.add.at(degrees, boundary_nodes, external_counts)
    core = np.full(len(nodes), -1, np.int32)
    n_expired = 0
    while (is_active := core < 0).any():
        level = min(
            degrees[is_active].min(),
            *external_bounds[n_expired : n_expired + 1],
            np.iinfo(np.int32).max,
        )
        expiring = slice(n_expired, np.searchsorted(external_bounds, level, "right"))
        np.subtract.at(degrees, boundary_nodes[expiring], external_counts[expiring])
        n_expired = expiring.stop
        frontier = np.flatnonzero(is_active & (degrees <= level))
        while len(frontier):
            core[frontier] = level
            affected = neighbours.take(frontier).flatten().to_numpy()
            np.subtract.at(degrees, affected, 1)
            frontier = np.unique(
                affected[(core[affected] < 0) & (degrees[affected] <= level)]
            )
    return pa.table({"node": nodes, "core": core})
