"""Tests for the shuffle volume and correctness of data exchanged between solver blocks."""

import pickle
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD

from grantgraph.operators import blocks as block_lists
from grantgraph.operators import embeddings
from grantgraph.operators.blocks import Blocks
from grantgraph.operators.least_squares import Solver, exchanged_factors
from grantgraph.operators.lineage import store
from tests.compare import explain_plan, collect_sorted_rows, table
from tests.test_least_squares import SOLVER, solve_with_numpy


@pytest.fixture(scope="module")
def popular(spark) -> Blocks:
    """Build blocks for 20,000 left nodes, each linked to about a fifth of the 40 right nodes."""
    pairs_df = spark.range(20_000 * 40).filter("pmod(hash(id), 5) = 0")
    edges_df = store(
        pairs_df.selectExpr(
            "concat('l', id DIV 40) AS `left`", "concat('r', id % 40) AS `right`"
        )
    )
    return Blocks.of(
        edges_df,
        embeddings._compute_node_degrees(edges_df),
        hub_degree=10_000,
        block_edges=45_000,
    )


def test_high_degree_nodes_do_not_replicate_all_vectors_to_every_block(popular):
    def measure_shuffle_bytes(passes: int) -> int:
        with patch.object(
            RDD, "partitionBy", autospec=True, side_effect=RDD.partitionBy
        ) as partition_by_spy:
            exchanged_factors(
                popular, Solver(dimensions=16, passes=passes, alpha=10, penalty=0.05)
            )
        shuffled_rdds = [
            call.args[0]
            for call in partition_by_spy.call_args_list
            if call.args[0].partitioner is None
        ]
        return sum(rdd.map(pickle.dumps).map(len).sum() for rdd in shuffled_rdds)

    left_factor_bytes = 20_000 * 16 * 2
    assert (
        popular.n_blocks == 4
        and 0
        < measure_shuffle_bytes(1) - measure_shuffle_bytes(0)
        < left_factor_bytes / 2
    )


def test_maps_vectors_to_node_ids_without_shuffle(popular):
    factors_df = exchanged_factors(popular, SOLVER)
    assert "Exchange" not in explain_plan(factors_df)
    assert collect_sorted_rows(factors_df, "node", "number") == collect_sorted_rows(
        popular.parts, "node", "number"
    )


def test_exchanging_partial_sums_and_vectors_matches_numpy_solution(spark):
    # Both sides have nodes with high, medium and low degree within a block.
    edge_probabilities = np.outer(
        np.r_[[30] * 3, np.linspace(2, 0.5, 297)],
        np.r_[np.geomspace(0.9, 0.03, 12), [0.003] * 188],
    )
    edge_probabilities[:3] = 0.9
    adjacency = (
        np.random.default_rng(1).random(edge_probabilities.shape) < edge_probabilities
    )
    adjacency[np.arange(300), np.arange(300) % 3] = adjacency[0] = True
    edges_df = table(spark, "left, right", np.argwhere(adjacency).tolist())
    blocks = Blocks.of(
        edges_df,
        embeddings._compute_node_degrees(edges_df),
        hub_degree=1000,
        block_edges=500,
    )
    actual = collect_sorted_rows(
        exchanged_factors(blocks, SOLVER), "is_left", "node", "number", "vector"
    )

    node_indices = np.array([node_index for _, _, node_index, _ in actual[:200]])
    initial_factors = [
        SOLVER.start(n, block)
        for block, n in enumerate(np.bincount(node_indices // blocks.width))
    ]
    right_factors = np.concatenate(initial_factors)[node_indices.argsort().argsort()]
    for _ in range(SOLVER.passes):
        right_factors = solve_with_numpy(
            adjacency.T, solve_with_numpy(adjacency, right_factors)
        )
    expected = np.concatenate(
        [right_factors, solve_with_numpy(adjacency, right_factors)]
    )
    assert blocks.n_blocks > 2 and np.array(
        [row[3] for row in actual]
    ) == pytest.approx(expected, abs=5e-3)


@pytest.mark.parametrize("kind", ["?", "f2", "f4", "i8"])
@pytest.mark.parametrize("shape", [(0,), (0, 4), (1,), (50, 3)])
def test_array_serialization_round_trips(kind, shape):
    array = (np.random.default_rng(2).standard_normal(shape) * 100).astype(kind).T
    restored = block_lists.unpacked(block_lists.packed(array))
    assert restored.dtype == array.dtype and np.array_equal(restored, array)
