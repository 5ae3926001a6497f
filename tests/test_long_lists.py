"""Tests for search with arbitrarily long name and ID lists, checked against brute force. All names are synthetic."""

import random

import pytest

from grantgraph.operators.substrings import substring_join
from grantgraph.plans.warehouse import Warehouse
from grantgraph.search.criteria import score_projects
from grantgraph.search.projects import search_projects
from grantgraph.search.rosters import build_criteria_tables
from tests import odd_tables
from tests.compare import assert_rows, explain_plan, collect_sorted_rows, table


def test_substring_join_matches_brute_force(spark):
    """Include a skewed join key: the repeated-character patterns all look up one n-gram, in a third of the texts."""
    rng, shared_prefix = random.Random(1), "a" * 70
    texts = [
        "".join(rng.choices("ab.\n🧬", k=rng.randrange(50))) for _ in range(200)
    ] + [None, "", "b" * 100_000]
    texts += [shared_prefix + "a" * n for n in range(100)]
    patterns = [
        text[rng.randrange(9) :][: rng.randrange(45)] for text in texts[:200]
    ] + [None, "", "c", ".*", "A"]
    patterns += [shared_prefix + "a" * n for n in range(120)] * 2
    result_df = substring_join(
        table(spark, "a", zip(texts)), table(spark, "a", zip(patterns)), tile_pairs=2000
    )
    expected = {
        (text, pattern)
        for text in texts
        for pattern in patterns
        if None not in (text, pattern) and pattern in text
    }
    assert_rows(result_df, expected)


def test_large_name_and_id_lists_match_brute_force_without_inlining_literals(
    spark, tmp_path
):
    rng = random.Random(2)

    def generate_name() -> str:
        return " ".join(
            "".join(rng.choices(["vel", "mar", "o'k", "ÜL", "is", "ta"], k=3))
            for _ in range(2)
        )

    pi_lists = [
        [
            {"profile_id": rng.randrange(40_000), "full_name": generate_name()}
            for _ in range(n % 4)
        ]
        for n in range(200)
    ]
    rows = [
        {"appl_id": app_id, "fiscal_year": app_id % 5, "principal_investigators": pis}
        for app_id, pis in enumerate(pi_lists)
    ]
    records_df = Warehouse(
        spark, odd_tables.write_folder(tmp_path, project_records=rows)
    )["project_records"]
    names, ids, expected = (
        [generate_name()[1:].upper() for _ in range(20_000)],
        range(0, 40_000, 2),
        [],
    )
    lowercase_patterns = {pattern.lower() for pattern in names}
    for app_id, pis in enumerate(pi_lists):
        full_names = "\n".join(pi["full_name"].lower() for pi in pis)
        match_counts = sum(
            pattern in full_names for pattern in lowercase_patterns
        ), sum(pi["profile_id"] in ids for pi in pis)
        expected += (
            [(-sum(match_counts), app_id)] if all(match_counts) and app_id % 5 else []
        )

    criteria = {
        "pi_names": names,
        "pi_profile_ids": spark.range(0, 40_000, 2),
        "fiscal_years": [1, 2, 3, 4],
    }
    result_df = search_projects(
        records_df, ["appl_id"], offset=3, limit=500, use_relevance=True, **criteria
    )
    assert len(explain_plan(result_df)) < 20_000 and len(expected) > 30
    assert_rows(
        result_df, list(enumerate(app_id for _, app_id in sorted(expected)))[3:]
    )


@pytest.mark.parametrize(
    "criteria",
    [
        {
            "org_names": ["VELMAR", "velmar", "of", "'s", None],
            "org_countries": ["United States"],
        },
        {"agencies": ["KA", "VR", "ka"], "spending_categories": ["Aging", "Sleep"]},
    ],
)
def test_dataframe_and_list_criteria_produce_same_matches_and_scores(
    spark, odd_dir, criteria
):
    records_df = Warehouse(spark, odd_dir)["project_records"]
    criteria_dfs = {
        name: table(spark, "value", zip(values)) for name, values in criteria.items()
    }
    expected = collect_sorted_rows(
        score_projects(records_df, criteria), "appl_id", "score"
    )
    assert (
        collect_sorted_rows(
            score_projects(records_df, criteria_dfs), "appl_id", "score"
        )
        == expected
        != []
    )


def test_roster_criteria_reorder_names_and_skip_malformed_entries(spark):
    names = (
        " DOE ,  JO ANN (contact); ROE,AL;NO COMMA; A, B, C; , ONLY; ONLY, (contact);"
    )
    criteria_dfs = build_criteria_tables(
        table(
            spark,
            "pi_ids, pi_names, org_name, org_city",
            [("1", names, "", "X"), (None,) * 4],
        )
    )
    assert collect_sorted_rows(criteria_dfs["pi_names"]) == [
        ("AL ROE",),
        ("JO ANN DOE",),
    ]
    assert criteria_dfs["org_names"].isEmpty()
