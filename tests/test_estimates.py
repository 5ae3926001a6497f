"""Tests that approximate aggregates stay within their documented error bounds."""

from grantgraph.analytics.funding import QUANTILES
from grantgraph.plans import entities, portfolio
from grantgraph.plans.sql import build_sql
from tests.compare import connect_duckdb, sort_rows, collect_sorted_rows


def assert_close_counts(approx_df, data_dir: str, query: str) -> None:
    """Assert that the last column is within tolerance of the query result and all others match exactly."""
    actual = collect_sorted_rows(approx_df)
    expected = sort_rows(connect_duckdb(data_dir).sql(query).fetchall())
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    errors = [
        (abs(row[-1] - expected_row[-1]), expected_row[-1])
        for row, expected_row in zip(actual, expected, strict=True)
    ]
    assert all(
        error <= max(0.15 * exact_count, 3 if exact_count else 0)
        for error, exact_count in errors
    )
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def test_publications_per_institute(spark, data_dir):
    query = f"""SELECT 2 - grouping(administering_ic) - grouping(fy), administering_ic, fy,
                       count(DISTINCT application_id), count(DISTINCT pmid)
                FROM ({build_sql("current_projects")}) JOIN publinks ON project_number = core_project_num
                WHERE project_title IS NOT NULL AND pmid IS NOT NULL
                GROUP BY ROLLUP (administering_ic, fy)"""
    assert_close_counts(
        portfolio.approx_institute_publications(spark, data_dir), data_dir, query
    )


def test_publications_per_entity(spark, data_dir):
    query = f"""SELECT entity_id, count(DISTINCT core_project_num), count(DISTINCT pmid)
                FROM ({build_sql("application_entities")}) JOIN ({build_sql("current_projects")}) USING (application_id)
                LEFT JOIN publinks ON project_number = core_project_num
                GROUP BY entity_id"""
    assert_close_counts(
        entities.approx_entity_publication_reach(spark, data_dir), data_dir, query
    )


def test_cost_quantiles(spark, data_dir):
    query = f"SELECT (activity, fy), list(total_cost) FROM ({build_sql('current_projects')}) WHERE total_cost IS NOT NULL"
    costs_by_group = dict(
        connect_duckdb(data_dir).sql(f"{query} GROUP BY ALL").fetchall()
    )
    for activity, fy, n, *estimates in collect_sorted_rows(
        portfolio.approx_cost_quantiles(spark, data_dir)
    ):
        costs = costs_by_group.pop((activity, fy))
        assert (
            n == len(costs)
            and estimates == sorted(estimates)
            and set(estimates) <= set(costs)
        )
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            assert sum(cost < estimate for cost in costs) <= (quantile + 0.01) * n
            assert sum(cost <= estimate for cost in costs) >= (quantile - 0.01) * n
    assert not costs_by_group
