"""Tests for the search entry points. Saved searches cover the remaining criteria and are compared with SQL."""

import csv
from datetime import date

import pytest

from grantgraph.plans.warehouse import Warehouse
from grantgraph.search import extracts, requests
from grantgraph.search.criteria import PROJECT_FILTERS, PROJECT_OPTIONS
from grantgraph.search.projects import search_by_entity, search_projects
from grantgraph.search.publications import search_publications
from grantgraph.sources.folders import VersionedOutput
from grantgraph.sources.tables import read_published
from tests.compare import (
    connect_duckdb,
    explain_plan,
    collect_sorted_rows,
    run_reference_sql,
)


@pytest.fixture
def data(spark, odd_dir):
    return Warehouse(spark, odd_dir)


def test_there_are_35_project_criteria():
    assert len({*PROJECT_FILTERS, *PROJECT_OPTIONS}) == 35


def test_defaults_return_all_fields_of_first_ten_records(data):
    page_df = search_projects(data["project_records"])
    assert page_df.columns == ["position", *data["project_records"].columns]
    assert [(row.position, row.appl_id) for row in page_df.collect()] == list(
        enumerate(range(60, 70))
    )


@pytest.mark.parametrize(
    ("criteria", "condition"),
    [
        ({"appl_ids": [61, 61, 5], "org_states": [], "pi_names": None}, "appl_id = 61"),
        ({"project_nums": "a=1"}, "project_num = 'a=1'"),
        (
            {"pi_profile_ids": [2, 9]},
            "list_contains([p.profile_id FOR p IN principal_investigators], 2)",
        ),
        ({"award_amount_range": {"min_amount": 500_000}}, "award_amount >= 500000"),
        ({"date_added": {"to_date": date(2020, 7, 1)}}, "date_added <= '2020-07-01'"),
        (
            {
                "include_active_projects": True,
                "multi_pi_only": False,
                "is_agency_admin": True,
            },
            "true",
        ),
        ({"org_names": ["%", "_"]}, "false"),
        (
            {"agencies": ["LU"], "is_agency_admin": True, "is_agency_funding": True},
            "agency_ic_admin.code = 'LU' OR list_contains([f.code FOR f IN agency_ic_fundings], 'LU')",
        ),
    ],
)
def test_criteria_match_sql_filters(data, criteria, condition):
    expected = connect_duckdb(data.path).sql(
        f"SELECT appl_id FROM project_records WHERE {condition} ORDER BY 1"
    )
    assert (
        collect_sorted_rows(
            search_projects(data["project_records"], limit=500, **criteria), "appl_id"
        )
        == expected.fetchall()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"colours": []},
        {"project_num_split": {"colour": "teal"}},
        {"date_added": {"since": "2020-01-01"}},
        {"date_added": ["soon", None]},
        {"include": ["Colour"]},
        {"sort_field": "colour"},
        {"sort_order": "sideways"},
        {"offset": -1},
        {"limit": 501},
    ],
)
def test_rejects_invalid_arguments(data, arguments):
    with pytest.raises(ValueError):
        search_projects(data["project_records"], **arguments)


@pytest.mark.parametrize("sort_order", ["asc", "desc"])
def test_pages_with_tied_sort_values_do_not_overlap(data, sort_order):
    options = {
        "include": ["ApplId"],
        "limit": 60,
        "sort_field": "AwardAmount",
        "sort_order": sort_order,
    }
    pages = [
        search_projects(data["project_records"], offset=n, **options).collect()
        for n in (0, 60, 120, 180, 10**12)
    ]
    expected = connect_duckdb(data.path).sql(
        f"SELECT appl_id FROM project_records ORDER BY award_amount {sort_order}, 1"
    )
    assert [(row.appl_id,) for page in pages for row in page] == expected.fetchall()


def test_sorts_page_by_relevance(data):
    criteria = {
        "spending_categories": ["Aging", "Infection", "Aging"],
        "agencies": ["KA", "LU"],
    }
    page_df = search_projects(
        data["project_records"], ["appl_id"], use_relevance=True, **criteria
    )
    assert (
        collect_sorted_rows(page_df)
        == collect_sorted_rows(
            run_reference_sql(data.path, "rank_by_relevance"), "position", "appl_id"
        )[:10]
    )


def test_search_uses_predicate_pushdown_and_column_pruning(data, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = explain_plan(
        search_projects(
            data["project_records"], ["ProjectNum"], fiscal_years=[2022, 2023]
        )
    )
    assert "PushedFilters: [In(fiscal_year, [2022,2023])]" in plan
    assert (
        "ReadSchema: struct<appl_id:bigint,fiscal_year:int,project_num:string>" in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_publication_search(data):
    records = collect_sorted_rows(
        run_reference_sql(data.path, "publication_records"), "appl_id", "pmid"
    )
    assert (
        collect_sorted_rows(
            search_publications(data.publications, sort_field="appl_ids"),
            "appl_id",
            "pmid",
        )
        == records[:10]
    )
    appl_id, pmid = records[-1]
    result_df = search_publications(
        data.publications, application_ids=[appl_id], pmids=[pmid, -1]
    )
    assert collect_sorted_rows(result_df, "position", "appl_id", "pmid") == [
        (0, appl_id, pmid)
    ]
    with pytest.raises(ValueError):
        search_publications(data.publications, fiscal_years=[2020])


def test_query_without_entities_returns_no_rows(data):
    assert search_by_entity(
        data.records, "the thon of nothing", data.entity_tagger
    ).isEmpty()


def test_extract_has_35_fields_and_is_replaced_on_rerun(spark, data, tmp_path):
    def read_extract() -> list[list[str]]:
        (part,) = (
            tmp_path / VersionedOutput(spark, f"{tmp_path}/project_data").current()
        ).glob("*.csv")
        with part.open(newline="", encoding="utf-8") as csv_file:
            return list(csv.reader(csv_file))

    first_extract_df = extracts.extract_projects(
        data["project_records"], str(tmp_path), pages=2, page_size=3
    )
    assert collect_sorted_rows(first_extract_df, "appl_id", "page") == [
        (60, 1),
        (61, 1),
        (62, 1),
        (63, 2),
        (64, 2),
        (65, 2),
    ]
    assert [len(row) for row in read_extract()] == [35] * 7
    extracts.extract_projects(
        data["project_records"], str(tmp_path), ["ApplId"], appl_ids=[70, 61]
    )
    assert read_extract() == [["appl_id"], ["61"], ["70"]]


def test_rejected_requests_are_quarantined_with_reason(spark, data, tmp_path):
    requests.process_pending_calls(
        data["search_calls"], data["project_records"], requests.PROJECTS, str(tmp_path)
    )
    reasons = dict(
        collect_sorted_rows(
            read_published(
                spark, str(tmp_path), "rejected", "payload STRING, reason STRING"
            )
        )
    )
    assert reasons['{"criteria": {"colours": []}}'] == "unknown_criterion"
    assert reasons['{"offset": -1}'] == "negative_offset"
    assert reasons['{"limit": 0}'] == reasons['{"limit": 501}'] == "limit_out_of_range"
    assert (
        reasons['{"criteria": {']
        == reasons['{"criteria": {"appl_ids": 5}}']
        == reasons["[]"]
        == "malformed_payload"
    )
    assert "{}" not in reasons
