"""Test JSON edge cases in saved responses and pending requests. All bodies are synthetic."""

from grantgraph.cli import JOBS
from grantgraph.sources.tables import read_published
from tests import odd_tables
from tests.compare import assert_rows

RESPONSE_BODIES = {
    1: '{"meta": {"total": 1, "total": 2}, "results": [{"appl_id": 1, "extra": {"a": 1, "a": 2}}]}',
    2: '{"results": [{"appl_id": 2}]},"end"] junk',
    3: '{"results": [{"appl_id": 3}]},"end',
    4: '{"results": [{"appl_id": 4, "award_amount": 1.5e6}, {"appl_id": 5, "award_amount": 1.5e7}]}',
    5: '{"results": [{"appl_id": 6, "award_amount": 1.5}, {"appl_id": 9223372036854775807, "award_amount": 1e30}]}',
    6: '{"results": [{"appl_id": 7, "project_title": {}, "core_project_num": [], "organization": {"name": [1]}}]}',
    7: r'{"results": [{"appl_id": 8, "project_title": "{\"a\": 1}\\", "organization": {"name": "[1]"}}]}',
    8: '{"results": [], "results": [{"appl_id": 0, "appl_id": 9, "project_title": ""}]}',
}
# appl_id, project_title, award_amount, org_name
EXPECTED_RECORDS = [
    (1, None, None, None),
    (4, None, 1_500_000, None),
    (5, None, 15_000_000, None),
    (6, None, None, None),
    (2**63 - 1, None, None, None),
    (7, None, None, None),
    (8, '{"a": 1}\\', None, "[1]"),
    (9, "", None, None),
]


def test_handles_duplicate_keys_fake_end_markers_exponents_and_nested_values(
    spark, tmp_path
):
    calls = [
        (key, odd_tables.START_TIME, "projects/search", "{}", 200, body)
        for key, body in RESPONSE_BODIES.items()
    ]
    data_dir = odd_tables.write_folder(tmp_path, search_calls=calls)
    fields = ("project_title", "award_amount", "org_name")

    results = JOBS["ingest_search_responses"](spark, data_dir, str(tmp_path / "out"))
    assert_rows(results.select("appl_id", *fields), EXPECTED_RECORDS)
    assert results.filter("core_project_num IS NOT NULL").isEmpty()
    failed = read_published(
        spark, str(tmp_path / "out"), "failed_calls", "call_id BIGINT, reason STRING"
    )
    assert_rows(failed, [(2, "incomplete_json"), (3, "incomplete_json")])

    assert_rows(
        JOBS["stream_search_record_upserts"](spark, data_dir).select(
            "appl_id", *fields
        ),
        EXPECTED_RECORDS,
    )
    assert_rows(
        JOBS["stream_extraction_health"](spark, data_dir).select("n_calls", "n_failed"),
        [(8, 2)],
    )


def test_accepts_request_with_duplicate_json_key(spark, tmp_path):
    payload = '{"sort_field": "a", "sort_field": "b", "criteria": {}, "limit": 1}'
    endpoints = enumerate(["projects/search", "publications/search"])
    data_dir = odd_tables.write_folder(
        tmp_path,
        search_calls=[
            (key, odd_tables.START_TIME, endpoint, payload, None, None)
            for key, endpoint in endpoints
        ],
        project_records=[{"appl_id": 5}, {"appl_id": 6}],
        projects=[
            {
                "row_no": 1,
                "file_year": 2020,
                "application_id": 5,
                "core_project_num": "C",
            }
        ],
        publinks=[(70, "C", 2020)],
    )
    assert_rows(JOBS["answer_project_requests"](spark, data_dir), [(0, 0, 5, 2)])
    assert_rows(
        JOBS["answer_publication_requests"](spark, data_dir), [(1, 0, "C", 70, 5, 1)]
    )
