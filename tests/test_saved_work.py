"""Test reuse of saved annotations and graphs, and loading folders produced by external tools as is."""

import csv
import gzip
import io
import json
import zipfile
import zlib
from collections import defaultdict
from contextlib import suppress
from pathlib import Path

import pytest

from grantgraph import stages
from grantgraph.annotation.saved import SavedAnnotations
from grantgraph.annotation.tagger import Tagger
from grantgraph.cli import JOBS
from grantgraph.ingest.source_columns import stage_all_columns
from grantgraph.plans.warehouse import Warehouse
from grantgraph.sources.folders import VersionedOutput
from tests import odd_tables
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
    run_reference_sql,
    table,
)


def forbid_tagging(monkeypatch) -> None:
    monkeypatch.setattr(Tagger, "__init__", lambda *_: pytest.fail("Text was tagged"))


def test_refreshed_annotations_match_full_run_and_are_reused_by_reports(
    spark, odd_dir, tmp_path, monkeypatch
):
    annotations_dir = str(tmp_path)
    actions = JOBS["refresh_annotations"](spark, odd_dir, annotations_dir)
    assert set(collect_sorted_rows(actions, "action")) == {
        ("added",),
        ("changed",),
        ("kept",),
        ("removed",),
    }
    assert_matches_sql(
        SavedAnnotations(spark, annotations_dir).read(), odd_dir, "annotate_projects"
    )

    forbid_tagging(monkeypatch)
    paths_before = set(tmp_path.rglob("*"))
    assert_rows(JOBS["refresh_annotations"](spark, odd_dir, annotations_dir), actions)
    assert collect_sorted_rows(
        JOBS["save_annotations"](spark, odd_dir, annotations_dir), "action"
    ) == [("kept",)]
    assert set(tmp_path.rglob("*")) == paths_before
    assert SavedAnnotations(spark, annotations_dir).table.batch_numbers() == [0, 1]
    for name in (
        "entity_cooccurrence",
        "entity_funding_by_year",
        "institute_entity_profile",
    ):
        assert_matches_sql(
            JOBS[name](spark, odd_dir, annotations_dir=annotations_dir), odd_dir, name
        )


def test_tagging_is_incremental_unless_lexicon_changes(spark, tmp_path, monkeypatch):
    def tag_spy(tagger, rows, texts, fields, original_tag=Tagger.tag):
        tagged.extend(text for row in collect_sorted_rows(rows, *texts) for text in row)
        return original_tag(tagger, rows, texts, fields)

    def refresh() -> list[tuple]:
        return collect_sorted_rows(
            JOBS["save_annotations"](spark, data_dir, str(tmp_path / "saved"))
        )

    projects = [
        {
            "row_no": n,
            "file_year": 2020,
            "application_id": n,
            "project_title": f"ring {n}",
        }
        for n in range(3)
    ]
    data_dir = odd_tables.write_folder(
        tmp_path, projects=projects, **odd_tables.vocabulary()
    )
    tagged = []
    assert refresh() == [("added", 3)]
    monkeypatch.setattr(Tagger, "tag", tag_spy)
    odd_tables.add_part(data_dir, "abstracts", [(1, 2021, 1, "a late abstract")])
    assert refresh() == [("changed", 1), ("kept", 2)] and tagged == [
        "ring 1",
        "a late abstract",
    ]
    odd_tables.add_part(data_dir, "lexicon", [("late", "chmx", "9", "Late", 1.0)])
    assert refresh() == [("changed", 3)]


def test_reports_reuse_published_jsonl_annotations(
    spark, odd_dir, tmp_path, monkeypatch
):
    JOBS["annotate_projects"](spark, odd_dir, str(tmp_path))
    forbid_tagging(monkeypatch)
    report = JOBS["entity_outcome_reach"](spark, odd_dir, annotations_dir=str(tmp_path))
    assert_matches_sql(report, odd_dir, "entity_outcome_reach")


def test_reports_reuse_saved_graph_and_subgraph_loads_completely(
    spark, odd_dir, tmp_path, monkeypatch
):
    exported = JOBS["export_subgraphs"](spark, odd_dir, str(tmp_path))
    forbid_tagging(monkeypatch)
    for name in ("one_hop_paths", "graph_degree_distribution"):
        assert_matches_sql(
            JOBS[name](spark, "no data folder", graph_dir=f"{tmp_path}/graph"),
            odd_dir,
            name,
        )

    subgraph = stages.load_graph_files(
        spark, f"{tmp_path}/institute", f"{tmp_path}/loaded"
    )
    columns = ("id", "label", "name", "n_edges")
    assert_rows(
        subgraph.edge_counts().select(*columns),
        exported.filter("part = 'institute'").select(*columns),
    )
    assert subgraph.nodes.exceptAll(
        Warehouse(spark, "", graph_dir=f"{tmp_path}/graph").graph().nodes
    ).isEmpty()
    for skipped in ("skipped_nodes", "skipped_edges"):
        assert spark.read.parquet(
            f"{VersionedOutput(spark, f'{tmp_path}/loaded').current()}/{skipped}"
        ).isEmpty()


def test_builds_graph_from_unversioned_folder_with_external_annotations(
    spark, tmp_path, monkeypatch
):
    files = {
        "temp_project_data": "FY\tOTHER\tPROJECT_TITLE\tCORE_PROJECT_NUM\tAPPLICATION_ID\n"
        '2020.0\tx\t"Two\nlines"\tA\t1\n\t\t\tA\t2\n2021\t\tNo line\tA\t3\n',
        "publications_data": "PROJECT_NUMBER\tPMID\r\nA\t70.0\r\nA\t70\r\n",
        "patents_data": "PATENT_TITLE\tPATENT_ID\tPROJECT_ID\nZ first\t5\tA\nA second\t5\tB\n",
        "clinical_trials_data": "row_no\tStudy\tClinicalTrials.gov ID\n10\tLater\tN1\n9\tEarlier\tN1\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.tsv.gz").write_bytes(gzip.compress(text.encode()))
    match = {
        "term": {"db": "MESH", "id": "D1", "entry_name": "Ring", "status": "name"},
        "score": 1,
        "url": None,
    }
    mentions = [
        {"text": "x", "matches": []},
        {"text": "ring", "start": 0, "end": 4, "matches": [match]},
    ]
    records = [
        {
            "application_id": n,
            "title_annotations": [],
            "abstract_annotations": mentions[:n],
        }
        for n in (1, 2, 9)
    ]
    (tmp_path / "annotations.jsonl").write_text("\n".join(map(json.dumps, records)))

    forbid_tagging(monkeypatch)
    prefixes = table(
        spark, "synonym, prefix, embedded_prefix", [("mesh", "mesh", "MESH:")]
    )
    graph = stages.staged_to_graph(
        spark, str(tmp_path), str(tmp_path / "out"), prefixes
    )
    assert_rows(
        graph.edge_counts().select("id", "name", "fiscal_year", "n_edges"),
        [
            ("nihreporter.project:1", "Two\nlines", 2020, 3),
            ("nihreporter.project:2", None, None, 4),
            ("nihreporter.project:9", None, None, 1),
            ("mesh:D1", "Ring", None, 2),
            ("pubmed:70", None, None, 4),
            ("google.patent:US5", "Z first", None, 2),
            ("clinicaltrials:N1", "Earlier", None, 0),
        ],
    )


def test_staging_preserves_all_source_columns(spark, tmp_path):
    special_chars = ' a\t"b"\r\nc '
    downloads = {
        "RePORTER_PRJ_C_FY2020.zip": odd_tables.make_zip(
            odd_tables.as_csv(
                [
                    ["ID", "", "Odd.`name", "id"],
                    [1, "x", special_chars, 8],
                    ["NA"],
                    [1, 2, 3, 4, 5],
                ]
            )
        ),
        "RePORTER_PRJ_C_FY2021.zip": odd_tables.make_zip("_line_no,Id\né,1\n"),
        "RePORTER_PRJ_C_FY2022.zip": b"",
        "RePORTER_PUBLINK_C_2020.zip": odd_tables.make_zip(
            "PMID,LOAD_ORDER,_corrupt_record\nNULL,7,x\n"
        ),
        "Patents_1.csv": b"OLD\n1\n",
        "Patents_2.csv": b"NO_RECORDS\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in downloads.items():
        (tmp_path / "in" / name).write_bytes(content)
    assert_rows(
        stage_all_columns(spark, str(tmp_path / "in"), str(tmp_path / "out")),
        [
            ("project", "id", 2, 2020, 2021, 3, 2, 1, 2),
            ("project", "odd.`name", 1, 2020, 2020, 3, 1, 1, len(special_chars)),
            ("project", "_line_no", 1, 2021, 2021, 3, 1, 1, 1),
            ("publink", "pmid", 1, 2020, 2020, 1, 0, 0, 0),
            ("publink", "load_order", 1, 2020, 2020, 1, 1, 1, 1),
            ("publink", "_corrupt_record", 1, 2020, 2020, 1, 1, 1, 1),
            ("patent", "no_records", 1, 2, 2, 0, 0, 0, 0),
        ],
    )
    output_dir = Path(VersionedOutput(spark, str(tmp_path / "out")).current())
    staged = []
    for part in output_dir.glob("project/part-*.gz"):
        with gzip.open(part, "rt", encoding="utf-8", newline="") as stream:
            staged += [
                row["odd.`name"] for row in csv.DictReader(stream, delimiter="\t")
            ]
    assert sorted(staged) == ["", "", special_chars]
    rejected = spark.read.parquet(f"{output_dir}/rejected")
    assert collect_sorted_rows(rejected, "reason") == [
        ("too_many_fields",),
        ("unreadable_archive",),
    ]


def test_staged_column_stats_match_sequential_read(spark, data_dir):
    contents = dict(
        connect_duckdb(data_dir)
        .sql("SELECT file_path, content FROM export_files")
        .fetchall()
    )
    versions = defaultdict(list)
    records = defaultdict(list)
    expected = []
    csv.field_size_limit(2**31 - 1)
    for path, kind, version, is_current, _ in collect_sorted_rows(
        run_reference_sql(data_dir, "catalog_export_files")
    ):
        text = ""
        with suppress(zipfile.BadZipFile, zlib.error, IndexError, UnicodeDecodeError):
            if is_current and path.endswith(".csv"):
                text = contents[path].decode("utf-8-sig")
            elif is_current and kind != "abstract":
                archive = zipfile.ZipFile(io.BytesIO(contents[path]))
                text = archive.read(archive.infolist()[0]).decode("latin-1")
        rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        header = [name.lower() for name in next(rows, [])]
        for name in set(header) - {""}:
            versions[kind, name].append(version)
        padded = (row + [""] * len(header) for row in rows if len(row) <= len(header))
        records[kind] += [
            {name: row[header.index(name)] for name in header} for row in padded
        ]

    for (kind, name), file_versions in versions.items():
        values = [
            row[name]
            for row in records[kind]
            if row.get(name, "") not in ("", "NA", "N/A", "NULL", "None")
        ]
        stats = (
            len(records[kind]),
            len(values),
            len(set(values)),
            sum(map(len, values)),
        )
        expected.append(
            (
                kind,
                name,
                len(file_versions),
                min(file_versions),
                max(file_versions),
                *stats,
            )
        )
    assert_rows(JOBS["stage_source_columns"](spark, data_dir), expected)
