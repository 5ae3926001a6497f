"""Tests for the block ALS solver against a direct solution of the normal equations."""

import numpy as np
import pytest

from grantgraph.learning import suggestions
from grantgraph.operators import embeddings
from grantgraph.operators.blocks import Blocks
from grantgraph.operators.least_squares import (
    Solver,
    broadcast_factors,
    exchanged_factors,
)
from tests.compare import collect_sorted_rows, table

SOLVER = Solver(dimensions=4, passes=2, alpha=10, penalty=0.05)


def solve_with_numpy(interactions: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
    def solve_row(row: np.ndarray) -> np.ndarray:
        weighted = fixed_factors.T * (1.0 + SOLVER.alpha * row)
        return np.linalg.solve(
            weighted @ fixed_factors
            + SOLVER.penalty * row.sum() * np.eye(len(weighted)),
            weighted @ row,
        )

    return np.array([solve_row(row) for row in interactions])


@pytest.mark.parametrize("learn", [exchanged_factors, broadcast_factors])
def test_block_factors_match_dense_solution(spark, learn):
    interactions = np.random.default_rng(1).random((60, 15)) < 0.2
    interactions[np.arange(60), np.arange(60) % 15] = True
    edges_df = table(spark, "left, right", np.argwhere(interactions).tolist())
    blocks = Blocks.of(
        edges_df,
        embeddings._compute_node_degrees(edges_df),
        hub_degree=1000,
        block_edges=70,
    )
    actual = collect_sorted_rows(
        learn(blocks, SOLVER), "is_left", "node", "number", "vector"
    )

    right_indices = np.array([index for _, _, index, _ in actual[:15]])
    block_sizes = (
        np.bincount(right_indices // blocks.width)
        if learn is exchanged_factors
        else [15]
    )
    right_factors = np.concatenate(
        [SOLVER.start(n, block) for block, n in enumerate(block_sizes)]
    )[right_indices.argsort().argsort()]
    for _ in range(SOLVER.passes):
        right_factors = solve_with_numpy(
            interactions.T, solve_with_numpy(interactions, right_factors)
        )
    expected = np.concatenate(
        [right_factors, solve_with_numpy(interactions, right_factors)]
    )
    assert blocks.n_blocks > 2 and np.array(
        [row[3] for row in actual]
    ) == pytest.approx(expected, abs=5e-3)


@pytest.mark.parametrize("n_columns", [10, 351, 352, 12_345])
def test_grouped_top_n_matches_full_sort(n_columns):
    scores = np.random.default_rng(2).random((50, n_columns)).round(4)
    scores[0], scores[1, -1] = -np.inf, 2
    top_indices = suggestions._top_n_indices(scores, 10)
    assert all(len(set(row)) == 10 for row in top_indices)
    assert np.array_equal(
        np.sort(np.take_along_axis(scores, top_indices, 1)), np.sort(scores)[:, -10:]
    )
