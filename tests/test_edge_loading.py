"""Tests that edges are loaded and counted without buffering a task's entire input in memory."""

import re

from grantgraph.graph.model import Graph
from grantgraph.operators.skew import TASK_ROWS
from grantgraph.sources.tables import write_split_tables
from tests.compare import explain_plan, collect_sorted_rows


def test_aggregates_parallel_edges_only_in_bounded_partitions(spark):
    edges_df = spark.range(300 * TASK_ROWS).selectExpr(
        "string(id) src", "string(id % 7) dst", "string(id % 2) type"
    )
    plan = explain_plan(Graph(spark.range(0), edges_df).edges)
    assert re.search(
        r"Exchange hashpartitioning\(src#\w+, dst#\w+, type#\w+, 300\)", plan
    )
    assert "Aggregate" not in plan[plan.index("Exchange") :]


def test_write_split_tables_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    df = spark.range(0, 6, 1, 1).selectExpr(
        "id", "if(id % 2 = 0, 'even', 'odd') AS table_name"
    )
    write_split_tables(df, str(tmp_path), ["even", "odd"])
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/odd")) == [(1,), (3,), (5,)]
        and spark.conf.getAll == original_conf
    )
