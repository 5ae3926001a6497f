"""Node embeddings from factorizing the adjacency matrix with alternating least squares (Hu et al. 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.blocks import LOCALITY_AGGREGATES, Blocks
from grantgraph.operators.least_squares import (
    Solver,
    broadcast_factors,
    exchanged_factors,
)
from grantgraph.operators.skew import TASK_ROWS

DIMENSIONS = 32
PASSES = 4
# Upper bound on edges per block times dimensions. This limits the vector data held by a single task.
_BLOCK_VALUES = 100 * TASK_ROWS
# Thresholds for broadcasting the right side: its maximum total vector values, and the minimum left-to-right node ratio.
_BROADCAST_VALUES, _LOPSIDED = 16 * TASK_ROWS, 4


def node_vectors(
    edges: DataFrame,
    dimensions: int = DIMENSIONS,
    passes: int = PASSES,
    hub_degree: int = TASK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return an L2-normalized ``embedding`` for each ``node`` of the materialized ``left, right`` edges.

    The dot product is high for nodes that are adjacent or share neighbours.
    """
    solver = Solver(dimensions, passes, alpha=10, penalty=0.05, seed=seed)
    norm_sql = "greatest(sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)), 1e-300)"
    normalized_sql = f"zip_with(vector, array_repeat({norm_sql}, {dimensions}), (x, length) -> float(x / length))"
    return factorize(edges, solver, hub_degree).selectExpr(
        "node", f"{normalized_sql} AS embedding"
    )


def factorize(
    edges: DataFrame, solver: Solver, hub_degree: int = TASK_ROWS
) -> DataFrame:
    """Fit the solver on all edges and return the factor ``vector`` of each ``node``.

    The solver holds all edges of a node in one task, so a hub is split into parts, each with a subset of its edges,
    and their vectors are summed. Every action on the result recomputes the last step, so materialize it before reuse.
    """
    blocks = Blocks.of(
        edges,
        _compute_node_degrees(edges),
        hub_degree,
        _BLOCK_VALUES // solver.dimensions,
    )
    if not blocks.n_blocks:
        return blocks.parts.selectExpr("node", "array(0F) AS vector")

    n_left, n_right = blocks.parts.selectExpr(
        "count_if(is_left)", "count_if(NOT is_left)"
    ).first()
    should_broadcast = n_right <= min(
        _BROADCAST_VALUES / solver.dimensions, n_left / _LOPSIDED
    )
    factors = (broadcast_factors if should_broadcast else exchanged_factors)(
        blocks, solver
    )
    part_vectors = factors.selectExpr(
        "node", "degree = n_ends AND n_parts = 1 AS is_whole", "vector"
    )
    add_sql = "(total, part) -> zip_with(total, part, (x, y) -> x + y)"
    sum_sql = f"aggregate(sort_array(collect_list(vector)), array_repeat(0F, {solver.dimensions}), {add_sql}) AS vector"
    merged_vectors = (
        part_vectors.filter("NOT is_whole").groupBy("node").agg(F.expr(sum_sql))
    )
    return part_vectors.filter("is_whole").drop("is_whole").union(merged_vectors)


def _compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Return one row per node and side, with its ``degree`` on that side and ``n_ends``, its total over both sides."""
    endpoints = edges.selectExpr(
        "stack(2, true, `left`, xxhash64(`right`), false, `right`, xxhash64(`left`))"
    )
    aggregates = map(
        F.expr,
        ("count_if(is_left) AS n_left", "count(*) AS n_ends", *LOCALITY_AGGREGATES),
    )
    node_stats = (
        endpoints.toDF("is_left", "node", "other").groupBy("node").agg(*aggregates)
    )
    unpivot_sql = "stack(2, true, n_left, false, n_ends - n_left) AS (is_left, degree)"
    return node_stats.selectExpr("* EXCEPT (n_left)", unpivot_sql).filter("degree > 0")
