"""Tests that twin nodes (nodes with identical neighbors) share an embedding, copied only after the final shuffle."""

from grantgraph.graph.algorithms import compute_node_embeddings
from grantgraph.graph.model import Graph
from tests.compare import explain_plan, collect_sorted_rows, table


def test_embeddings_are_computed_once_then_copied_to_twin_nodes(spark):
    edges = [(f"p{n % 3}", f"paper{n}", "has") for n in range(12)]
    nodes_df = table(
        spark,
        "id, label",
        {(node, "Node") for edge in edges for node in (*edge[:2], "alone")},
    )
    embeddings_df = compute_node_embeddings(
        Graph(nodes_df, table(spark, "src, dst, type", edges)), dimensions=3, passes=2
    )
    assert explain_plan(embeddings_df).count("partial_collect_list(vector") == 1
    vectors = dict(collect_sorted_rows(embeddings_df, "id", "embedding"))
    assert (
        len(vectors) == 16
        and vectors["alone"] == [0, 0, 0]
        and vectors["paper0"] != vectors["paper1"]
    )
    assert all(vectors[f"paper{n}"] == vectors[f"paper{n % 3}"] for n in range(12))
