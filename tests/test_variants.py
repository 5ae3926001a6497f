"""Tests that responses are parsed once and that the primary and fallback parsers agree. All bodies are synthetic."""

import json

import pytest

from grantgraph.plans.warehouse import Warehouse
from grantgraph.schemas import PROJECT_RESULT
from grantgraph.sources import responses
from tests import odd_tables
from tests.compare import assert_rows, explain_plan, collect_sorted_rows

VALUES = [
    *("null", "true", "0", "-7", "12.5", "3000000000", "9223372036854775808"),
    *map(
        json.dumps,
        [
            "",
            "true",
            "TRUE",
            "12.0",
            "12.5",
            " 3",
            "1e3",
            "2024-02-29",
            "2023-02-29",
            "1/2/2020",
            "[1]",
        ],
    ),
    *map(
        json.dumps,
        [
            '{"name": "é\n🧬"}',
            [],
            {},
            ["a", 1, None, [2], {"code": "KA"}],
            {"name": "N", "code": [1]},
        ],
    ),
]


def make_search_calls(spark, tmp_path, bodies: list[str | None]):
    rows = [
        (call_id, odd_tables.START_TIME, "projects/search", "{}", 200, body)
        for call_id, body in enumerate(bodies)
    ]
    return Warehouse(spark, odd_tables.write_folder(tmp_path, search_calls=rows))[
        "search_calls"
    ]


def test_fallback_parser_matches_primary_for_all_fields_and_values(spark, tmp_path):
    records = [
        "{" + ", ".join(f'"{name}": {value}' for name in PROJECT_RESULT.names) + "}"
        for value in VALUES
    ]
    results_json = f'"results": [{", ".join(records + VALUES)}]'
    calls_df = make_search_calls(
        spark, tmp_path, [f"{{{results_json}}}", f'{{"a": 1, "a": 2, {results_json}}}']
    )
    null_flags_df = responses.parse_completed_calls(calls_df).selectExpr(
        "call_id", "isnull(results)", "isnull(marked_results)"
    )
    assert collect_sorted_rows(null_flags_df) == [(0, False, True), (1, True, False)]

    result_df = responses.read_responses(calls_df).results
    primary_rows, fallback_rows = (
        result_df.filter(f"call_id = {call_id}").drop("call_id").toArrow()
        for call_id in (0, 1)
    )
    assert len(primary_rows) == 2 * len(VALUES)
    assert_rows(primary_rows, fallback_rows)


def test_valid_and_malformed_bodies_are_parsed_once_without_fallback(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.debug.maxToStringFields": 1000})
    monkeypatch.setattr(
        responses,
        "_marked_result_rows",
        lambda *_: pytest.fail("A body was read twice"),
    )
    reason_by_body = {
        '{"results": [{"pmid": 1}, {"appl_id": 2}]}': None,
        '{"results": []}': None,
        '{"results": "[1]"}': "no_results",
        "[1]": "no_results",
        '{"results": [{"pmid": 1}': "incomplete_json",
        '{"results": []}, {"results": []}': "incomplete_json",
        "": "incomplete_json",
        None: "incomplete_json",
    }
    calls_df = make_search_calls(spark, tmp_path, list(reason_by_body))
    assert (
        explain_plan(responses.parse_completed_calls(calls_df)).count("parseJson") == 1
    )
    parsed = responses.read_responses(calls_df)
    assert_rows(
        parsed.results.select("position", "pmid", "appl_id"),
        [(0, 1, None), (1, None, 2)],
    )
    assert_rows(
        parsed.failed.select("body", "reason"),
        [case for case in reason_by_body.items() if case[1]],
    )
