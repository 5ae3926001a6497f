"""Tests that job results are unchanged when simulated executor loss drops shuffle output and cached blocks."""

import pytest

from grantgraph.cli import JOBS
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["rank_by_relevance", "cofunded_project_pairs", "stream_publication_graph"]
)
def test_results_match_sql_after_executor_loss(spark, small_dir, losses, name):
    assert_matches_sql(JOBS[name](spark, small_dir), small_dir, name)
