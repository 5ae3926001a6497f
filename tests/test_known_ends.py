"""Tests that edges are computed only once during loading when their candidate endpoints are known."""

from grantgraph.graph import build, load
from grantgraph.plans.warehouse import Warehouse
from tests.compare import assert_rows, collect_sorted_rows, table


def test_known_endpoints_avoid_extra_edge_scan(spark):
    nodes_df = table(spark, "id", [("a",), ("b",)])
    endpoints_df = table(spark, "id", [("a",), ("b",), ("c",), ("d",), (None,)])
    edges_df = table(spark, "src, dst", [("a", "b"), ("a", "c"), ("c", None)])
    load.flag_dangling_edges(
        edges_df.filter("raise_error('read') IS NULL"), nodes_df, ends=endpoints_df
    )
    assert_rows(
        load.flag_dangling_edges(edges_df, nodes_df, ends=endpoints_df),
        [("a", "b", None), ("a", "c", "dst"), ("c", None, "both")],
    )


def test_candidate_endpoints_include_all_edge_endpoints(spark, odd_dir):
    sources = Warehouse(spark, odd_dir).graph_sources()
    endpoints = {
        node
        for edge in collect_sorted_rows(
            load.union_edges(build.build_graph(sources)), "src", "dst"
        )
        for node in edge
    }
    assert endpoints <= {node for (node,) in collect_sorted_rows(sources.possible_ends)}
