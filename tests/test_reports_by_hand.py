"""Test reports on small tables against hand-computed results."""

from datetime import date

import pytest

from grantgraph.cli import JOBS
from tests import odd_tables
from tests.compare import assert_rows

VOCABULARY = {
    "lexicon": [
        (word, "chmx", word, word, 1.0)
        for word in ("3", "bridge", "far", "old", "new", "other")
    ],
    "curie_prefixes": [("chmx", "chmx", None)],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](
        spark, odd_tables.write_folder(tmp_path, **tables)
    )


def projects(columns: str, *rows: tuple) -> list[dict]:
    """Build project rows for one file, numbering application IDs from 1 unless provided."""
    records = (dict(zip(columns.split(", "), row, strict=True)) for row in rows)
    return [
        {"row_no": n, "file_year": 2020, "application_id": n} | row
        for n, row in enumerate(records, 1)
    ]


def test_merges_funding_periods(run):
    rows = projects(
        "core_project_num, budget_start, budget_end, total_cost",
        ("A", "2020-01-01", "2020-01-31", 10),
        ("A", "1/5/2020", "1/6/2020", None),
        ("A", "2020-02-01", "2020-02-27", 5),
        ("A", "2020-03-01", "2020-03-01", 7),
        ("A", "2020-02-29", "2020-02-28", 99),
        ("B", "2/30/2020", "2020-12-31", 99),
    )
    first = (date(2020, 1, 1), date(2020, 2, 27))
    second = (date(2020, 3, 1), date(2020, 3, 1))
    assert_rows(
        run("funding_spells", projects=rows),
        [("A", *first, 3, 15, None), ("A", *second, 1, 7, 2)],
    )


def test_publication_award_asof_join(run):
    awards = [
        ("A", 2010),
        ("A", 2012),
        ("A", 2012),
        ("A", 2015),
        ("A", None),
        ("B", None),
    ]
    links = [
        (1, "A", 2016),
        (1, "A", 2013),
        (2, "A", 2008),
        (3, "A", 2015),
        (3, "B", 2015),
    ]
    links += [(4, "a", 2015), (None, "A", 2015)]
    result = run(
        "publication_award_asof",
        projects=projects("core_project_num, fy", *awards),
        publinks=links,
    )
    expected = [
        (1, "A", 2013, 2, 2012, 3),
        (2, "A", 2008, None, None, -2),
        (3, "A", 2015, 4, 2015, 5),
    ]
    assert_rows(result, [*expected, (3, "B", 2015, None, None, None)])


def test_emerging_entities(run):
    """Seven recent and three earlier applications have an entity; "other" appears in too few recent ones."""
    recent = [("new old", 2021)] * 5 + [
        ("new other", 2025),
        ("other", 2025),
        ("nothing", 2025),
    ]
    rows = projects(
        "project_title, fy",
        *recent,
        *[("old", 2016)] * 3,
        ("new", 2015),
        ("new", 2026),
        ("new", None)
    )
    expected = [
        ("chmx:new", 1, 6, 0, (7 / 8) / (1 / 4)),
        ("chmx:old", 2, 5, 3, (6 / 8) / (4 / 4)),
    ]
    assert_rows(run("emerging_entities", projects=rows, **VOCABULARY), expected)


def test_indirect_entity_links(run):
    """Across 60 applications, "bridge" has a lift of 3.96 with the source entity and 4.04 with "far"."""
    titles = ["3 bridge"] * 6 + ["bridge far"] * 7 + ["3 far"] + ["other"] * 46
    result = run(
        "indirect_entity_links",
        projects=projects("project_title", *zip(titles)),
        **VOCABULARY
    )
    assert_rows(result, [("chmx:far", 1, 1, 6, "chmx:bridge")])


def test_patent_snapshot_changes(run):
    rows = [
        (99, "1", "Old"),
        (99, "2", None),
        (99, "3", "Back"),
        (100, "1", "New"),
        (100, "1", "Old"),
    ]
    rows += [
        (100, "2", None),
        (100, None, "No id"),
        (250, "1", "New"),
        (250, "2", "Named"),
        (250, "3", "Back"),
    ]
    assert_rows(
        run(
            "patent_snapshot_changes",
            patents=[(n, *row, "A", None) for n, row in enumerate(rows)],
        ),
        [
            (100, "1", "A", "retitled", "Old", "New"),
            (100, "3", "A", "removed", "Back", None),
            (250, "2", "A", "retitled", None, "Named"),
            (250, "3", "A", "added", None, "Back"),
        ],
    )


def test_organization_scorecard(run):
    """Core project A changed organizations, so it counts toward both; the two tie in rank."""
    rows = [
        (" Oak  Lab", "A", 4),
        ("oak lab", "B", 6),
        ("OAK LAB", None, None),
        ("Elm", "A", 10),
        ("Fir", "C", 1),
    ]
    result = run(
        "organization_scorecard",
        projects=projects(
            "org_name, core_project_num, total_cost", *rows, ("  ", "A", 99)
        ),
        publinks=[
            (1, "A", 2020),
            (1, "B", 2020),
            (2, "B", 2020),
            (None, "C", 2020),
            (3, "c", 2020),
        ],
        patents=[(1, 1, "old", None, "C", None), (2, 2, "7", None, "A", None)],
        trials=[
            {
                "row_no": 1,
                "snapshot_epoch": 1,
                "nct_id": "N",
                "core_project_number": "C",
            }
        ],
    )
    assert_rows(
        result,
        [
            ("OAK LAB", 3, 2, 10, 2, 1, 0, 1),
            ("ELM", 1, 1, 10, 1, 1, 0, 1),
            ("FIR", 1, 1, 1, 0, 0, 1, 3),
        ],
    )
