"""Tests that distinct rows in graph files are counted without shuffling their string columns."""

import re

from grantgraph.graph.build import describe_graph
from tests.compare import assert_rows, explain_plan, table


def test_distinct_count_respects_nulls_and_column_boundaries_without_shuffling_strings(
    spark,
):
    edges = [
        ("a", "x", None),
        (None, "x", "a"),
        ("", "x", "a"),
        ("ab", "x", "c"),
        ("a", "x", "bc"),
        ("a", None, "t"),
    ]
    nodes_df = table(spark, "id", [("x",), ("x",), (None,)])
    graph = {
        "project_entity_edges": table(spark, "src, dst, type", edges * 2),
        "patent_nodes": nodes_df,
    }
    summary_df = describe_graph(graph | {"publication_nodes": nodes_df.limit(0)})
    assert not re.search(
        r"(hashpartitioning|keys=)[^\n]*src#", explain_plan(summary_df)
    )
    expected = [
        ("project_entity_edges", 12, 2, 5),
        ("patent_nodes", 3, 1, 1),
        ("publication_nodes", 0, 0, 0),
    ]
    assert_rows(summary_df, expected)
