"""Tests that cursor and deep-offset pagination return the correct slices of the sorted results."""

from functools import partial

import pytest

from grantgraph.plans.warehouse import Warehouse
from grantgraph.search.cursors import START_CURSOR, Cursor, SortKey
from grantgraph.search.paging import get_page, iter_pages
from grantgraph.search.projects import search_projects
from grantgraph.sources.tables import write_table
from tests.compare import assert_rows, explain_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("sort_field", "sort_order"),
    [("project_title", "desc"), ("budget_start", "asc"), ("organization", "asc")],
)
def test_cursor_pagination_returns_each_match_once_with_ties_and_nulls(
    spark, odd_dir, sort_field, sort_order
):
    records_df = Warehouse(spark, odd_dir)["project_records"]
    search = partial(
        search_projects,
        records_df,
        ["appl_id"],
        sort_field=sort_field,
        sort_order=sort_order,
    )
    all_rows = collect_sorted_rows(search(limit=500))
    pages = [
        collect_sorted_rows(page_df)
        for page_df in iter_pages(
            partial(search, limit=len(all_rows) // 2 - 2), offset=1
        )
    ]
    assert len(pages) == 4 and sum(pages, []) == all_rows[1:]


def test_deep_pagination_uses_filtered_scan_and_matches_sorted_slice(
    spark, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    amounts_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id", "nullif(id * 7919 % 1000, 0) AS amount"
    )
    df = write_table(amounts_df, str(tmp_path / "rows"))
    sort_keys = [SortKey("amount", descending=True), SortKey("id")]
    expected = sorted((-(n * 7919 % 1000), n) for n in range(60_000))

    page_df = get_page(df, sort_keys, offset=45_000, limit=50)
    plan = explain_plan(page_df)
    assert (
        "TakeOrderedAndProject" in plan
        and "LessThan(amount" in plan
        and "rangepartitioning" not in plan
    )
    assert sorted(page_df.inputFiles()) == sorted(df.inputFiles())
    assert_rows(
        page_df,
        [
            (index, expected[index][1], -expected[index][0])
            for index in range(45_000, 45_050)
        ],
    )

    assert_rows(
        get_page(df, sort_keys, offset=59_999, near_rows=2000),
        [(59_999, expected[-1][1], None)],
    )
    assert get_page(df, sort_keys, offset=60_000).isEmpty()


def test_cursor_requires_matching_sort_order():
    cursor_json = '{"order": ["id asc"], "n_passed": 7, "keys": {"id": 9}}'
    assert (
        Cursor.parse(cursor_json, [SortKey("id")]).n_passed,
        Cursor.parse(START_CURSOR, []).n_passed,
    ) == (7, 0)
    with pytest.raises(ValueError, match="order"):
        Cursor.parse(cursor_json, [SortKey("id", descending=True)])
