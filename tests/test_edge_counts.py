"""Tests that each node's incident edges are counted per endpoint column."""

from grantgraph.graph.model import Graph
from tests.compare import assert_rows, explain_plan, table


def test_counts_self_loops_once_without_per_edge_arrays(spark):
    edges_df = table(
        spark,
        "src, dst, type",
        [("a", "b", "t"), ("a", "b", "t"), ("a", "a", "t"), ("b", "c", "t")],
    )
    counts_df = Graph(table(spark, "id", zip("abcd")), edges_df).edge_counts()
    assert "array_distinct" not in explain_plan(counts_df)
    assert_rows(counts_df, [("a", 3), ("b", 3), ("c", 1), ("d", 0)])
