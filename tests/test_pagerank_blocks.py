"""Test that PageRank scores are independent of how edges are partitioned into blocks."""

import random

import pytest

from grantgraph.operators.pagerank import pagerank
from tests import brute_force
from tests.compare import collect_sorted_rows, table


def test_pagerank_with_left_and_right_hubs_split_across_blocks(spark):
    rng = random.Random(1)
    edges = {
        (f"left {rng.randrange(30)}", f"right {rng.randrange(50)}") for _ in range(70)
    }
    edges |= {("left hub", f"right {n}") for n in range(60)} | {
        (f"left {n}", "right hub") for n in range(55)
    }
    edges_df = table(spark, "left, right, copies", [(*edge, 1) for edge in edges])
    scores = collect_sorted_rows(
        pagerank(edges_df, hub_degree=2, block_edges=50), "node", "score"
    )
    assert dict(scores) == pytest.approx(brute_force.pagerank(edges), rel=2e-7) and len(
        scores
    ) == len(dict(scores))
