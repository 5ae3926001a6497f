"""Test that distinct item counting keeps task size bounded as fan-out grows."""

import re

from grantgraph.operators.reach import count_reachable_items
from tests.compare import assert_rows, explain_plan


def test_shuffle_is_sized_by_fan_out_and_skips_partial_aggregation(spark):
    owners = spark.range(100).selectExpr("id DIV 2 AS owner", "id % 2 AS via")
    links = spark.range(4000).selectExpr("id % 2 AS via", "id DIV 4 AS item")
    counts = count_reachable_items(owners, links, "via", "item", task_rows=500)
    assert re.search(
        r"Exchange hashpartitioning\(owner#\w+, shared_item#\w+, 200\).*\n.*Project",
        explain_plan(counts),
    )
    assert_rows(counts, [(owner, 1000) for owner in range(50)])
