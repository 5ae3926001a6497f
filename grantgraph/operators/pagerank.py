"""PageRank on an undirected bipartite graph.

The two sides alternately update their scores from each other. The eigenvalues of an update are bounded in magnitude by
the damping factor. That bound determines over-relaxation factors that gain a digit of accuracy every four steps, versus
fourteen for power iteration (cyclic Chebyshev iteration; Golub and Varga 1961). Iteration continues until the residual
at every node is within the tolerance.

Edges are partitioned into ``Blocks``, so a step shuffles only score arrays. Each part of a hub holds a partial score.
"""

from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.blocks import LOCALITY_AGGREGATES, Blocks, AdjacencyLists
from grantgraph.operators.lineage import store
from grantgraph.operators.skew import TASK_ROWS
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

_MAX_REFINEMENTS = 20
# Maximum number of steps between convergence checks.
_MAX_STEPS = 50


def pagerank(
    edges: DataFrame,
    source: str | None = None,
    damping: float = 0.85,
    tolerance: float = 2e-7,
    hub_degree: int = 250_000,
    block_edges: int = 4 * TASK_ROWS,
) -> DataFrame:
    """For distinct stored edges ``left, right, copies``: each ``node``, whether it ``is_left``, and its ``score``.

    A right node stands for ``copies`` nodes with its neighbours, and its score is that of one of them. The
    walk restarts anywhere, or only at the left node ``source``. The ``tolerance`` is relative to a node's
    score, or to the mean score if that is larger.
    """
    blocks = Blocks.of(edges, _compute_node_shares(edges), hub_degree, block_edges)
    if not blocks.n_blocks:
        return blocks.parts.selectExpr("node", "is_left", "0D AS score")
    mean = 1 / blocks.parts.filter("number = first").select(F.sum("copies")).first()[0]
    restart_prob = (
        F.lit(mean)
        if source is None
        else (F.col("is_left") & (F.col("node") == source)).cast("double")
    )
    parts = blocks.parts.withColumns(
        {
            "block": F.expr(f"number DIV {blocks.width}"),
            "share": damping * F.col("share"),
            "restart": (1 - damping) * restart_prob / F.col("degree"),
        }
    )
    sides = {
        is_left: _build_side_blocks(blocks, parts, is_left).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        for is_left in (True, False)
    }

    def extract_scores(is_left: bool, messages: RDD) -> RDD:
        joined = sides[is_left].join(
            messages.filter(lambda pair: "scores" in pair[1]), blocks.n_blocks
        )
        return joined.mapValues(
            lambda pair: (
                AdjacencyLists(*pair[0][0]).nodes,
                pair[1]["scores"][is_left][:, None],
            )
        )

    try:
        # Tighten the tolerance: the error is roughly the sum of residuals along the walk, and the minimum score is the restart term.
        messages = _iterate_until_converged(
            sides, blocks.n_blocks, damping, tolerance * (1 - damping) ** 2, mean
        )
        part_scores = blocks.named(
            extract_scores(True, messages), extract_scores(False, messages), "double"
        )
        return store(
            part_scores.groupBy("node", "is_left").agg(
                F.expr("greatest(sum(vector[0]), 0D) AS score")
            )
        )
    finally:
        for side in sides.values():
            side.unpersist()


def _iterate_until_converged(
    sides: dict[bool, RDD], n_blocks: int, damping: float, tolerance: float, mean: float
) -> RDD:
    """Iterate until the relative residuals of both sides are within ``tolerance``, and return the final messages."""
    # The factor by which each step reduces the residual.
    convergence_rate = (1 + sqrt(1 - damping**2)) / damping
    schedule = zip(cycle(sides), _relaxation_factors(damping))
    max_residual = convergence_rate**2
    initial_states = (
        sides[True]
        .context.range(n_blocks, numSlices=1)
        .map(lambda block_id: (block_id, {"scores": {}, "residuals": {}}))
    )
    messages = initial_states.partitionBy(n_blocks)
    for _ in range(_MAX_REFINEMENTS):
        for is_left, overshoot in islice(
            schedule,
            min(ceil(log(max_residual / tolerance, convergence_rate)) + 2, _MAX_STEPS),
        ):
            step = partial(_step, is_left=is_left, overshoot=overshoot, mean=mean)
            messages = (
                sides[is_left]
                .cogroup(messages, n_blocks)
                .flatMap(step)
                .partitionBy(n_blocks)
            )
        max_residual = messages.flatMap(
            lambda pair: pair[1].get("residuals", {}).values()
        ).max()
        if max_residual <= tolerance:
            return messages
    raise ArithmeticError("The tolerance is finer than floating point can reach")


def _relaxation_factors(damping: float) -> Iterator[float]:
    """Yield the relaxation factor applied to each step's residual. The first two steps only initialize the sides."""
    yield from (1.0, 1.0)
    factor = 2.0
    while True:
        yield (factor := 1 / (1 - damping**2 * factor / 4))


def _step(
    inbox: tuple[int, tuple], is_left: bool, overshoot: float, mean: float
) -> Iterator[tuple]:
    """Update one side of a block. Emit its score contributions to every block, and its state under its own key."""
    block_id, (block_records, messages) = inbox
    state = next(msg for msg in messages if "scores" in msg)
    incoming = sorted(
        (msg for msg in messages if "sender" in msg), key=lambda msg: msg["sender"]
    )
    for fields, (shares, restarts, hub_ids) in block_records:
        adjacency = AdjacencyLists(*fields)
        prev_scores = state["scores"].get(is_left, 0)
        target_scores = (
            restarts + _aggregate_messages(adjacency, incoming)
            if incoming
            else restarts
        )
        scores = state["scores"][is_left] = prev_scores + overshoot * (
            target_scores - prev_scores
        )
        state["residuals"][is_left] = float(
            (abs(target_scores - prev_scores) / np.maximum(target_scores, mean)).max()
        )
        contributions = shares * scores
        is_hub = hub_ids >= 0
        hub_contributions = (
            adjacency.nodes[is_hub],
            hub_ids[is_hub],
            contributions[is_hub],
        )
        for target_block, values in adjacency.routed(contributions):
            yield target_block, {
                "sender": block_id,
                "values": values,
                "of_hubs": hub_contributions,
            }
    yield block_id, state


def _aggregate_messages(adjacency: AdjacencyLists, messages: list[dict]) -> np.ndarray:
    """Sum the incoming contributions of each node. Each part of a hub contributes the total over all its parts."""
    values = np.concatenate([msg["values"] for msg in messages])
    part_ids, hub_ids, contributions = map(
        np.concatenate, zip(*(msg["of_hubs"] for msg in messages), strict=True)
    )
    hub_ids = np.unique(hub_ids, return_inverse=True)[1]
    indices = np.searchsorted(adjacency.neighbours, part_ids).clip(max=len(values) - 1)
    is_neighbour = adjacency.neighbours[indices] == part_ids
    values[indices[is_neighbour]] = np.bincount(hub_ids, contributions)[
        hub_ids[is_neighbour]
    ]
    return np.add.reduceat(
        values[adjacency.places], np.cumsum(adjacency.degrees) - adjacency.degrees
    )


def _build_side_blocks(blocks: Blocks, parts: DataFrame, is_left: bool) -> RDD:
    """Pair each block's adjacency lists with per-node share, restart term and hub ID (its first part's ID, or -1)."""

    def to_sorted_arrays(table: pa.Table) -> list[np.ndarray]:
        return [
            column.to_numpy()
            for column in table.drop_columns("block").sort_by("number").columns
        ]

    def align_attributes(joined: tuple[list, list]) -> tuple[list, tuple]:
        fields, (part_ids, shares, restarts, hub_ids) = joined
        adjacency = AdjacencyLists(*fields)
        indices = np.searchsorted(part_ids, adjacency.nodes)
        return fields, (
            shares[indices],
            restarts[indices] * adjacency.degrees,
            hub_ids[indices],
        )

    side_parts = parts.filter(F.col("is_left") == is_left)
    attributes = side_parts.selectExpr(
        "block", "number", "share", "restart", "if(n_parts > 1, first, -1) AS hub"
    )
    return (
        blocks.side(is_left)
        .join(blocks.gathered(attributes, to_sorted_arrays), blocks.n_blocks)
        .mapValues(align_attributes)
    )


def _compute_node_shares(edges: DataFrame) -> DataFrame:
    """Return one row per node and side, with the ``share`` of its score that each neighbour receives."""
    endpoints = edges.selectExpr(
        "stack(2, true, `left`, 1L, copies, xxhash64(`right`), false, `right`, copies, 1L, xxhash64(`left`))"
    )
    grouped = endpoints.toDF(
        "is_left", "node", "copies", "n_neighbours", "other"
    ).groupBy("is_left", "node", "copies")
    return grouped.agg(
        *map(
            F.expr,
            (
                "count(*) AS degree",
                "copies / sum(n_neighbours) AS share",
                *LOCALITY_AGGREGATES,
            ),
        )
    )
