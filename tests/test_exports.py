"""Tests for reading export files and for the pipeline stages that consume them."""

import random

import pyarrow as pa
import pytest

from grantgraph import stages
from grantgraph.ingest import loads
from grantgraph.plans import annotation, graph, ingest, streams
from grantgraph.plans.warehouse import Warehouse
from grantgraph.schemas import PROJECT_SCHEMA
from grantgraph.sources.downloads import (
    EXPORT_KINDS,
    classify_files,
    read_download_folder,
)
from grantgraph.sources.exports import decode_files, validate_files
from grantgraph.sources.folders import VersionedOutput
from tests import brute_force, odd_tables
from tests.brute_force import write_export_tables
from tests.compare import assert_rows, collect_sorted_rows, run_reference_sql


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (ingest.ingest_project_archives, "project"),
        (ingest.ingest_abstract_archives, "abstract"),
        (ingest.ingest_publink_archives, "publink"),
        (streams.stream_ingest_archives, "publink"),
    ],
)
def test_archive_ingestion_returns_valid_records(spark, data_dir, job, kind):
    assert_rows(
        job(spark, data_dir),
        (row.values() for row in brute_force.read_export_records(data_dir, kind)),
    )


def test_loads_only_latest_snapshots(spark, data_dir):
    expected = [
        (row["file_path"], row["line_no"], kind, *list(row.values())[2:6])
        for kind in ("patent", "clinical_trial")
        for row in brute_force.read_export_records(data_dir, kind)
    ]
    assert_rows(ingest.ingest_latest_snapshots(spark, data_dir), expected)


def test_validation_counts_malformed_rows_and_missing_ids(spark, data_dir):
    expected = []
    for file in brute_force.read_export_lines(data_dir):
        width_diffs = [len(line) - len(file["lines"][0]) for line in file["lines"][1:]]
        n_missing_ids = sum(
            row[EXPORT_KINDS[file["kind"]].columns[0].name] is None
            for row in brute_force.parse_file_records(file)
        )
        counts = (
            len(width_diffs),
            sum(d > 0 for d in width_diffs),
            sum(d < 0 for d in width_diffs),
            n_missing_ids,
        )
        expected.append((file["file_path"], file["kind"], bool(file["lines"]), *counts))
    assert_rows(ingest.validate_export_files(spark, data_dir), expected)


def test_splits_archive_into_parsed_and_rejected_rows(spark, tmp_path):
    text = 'pmid,Project_Number\r\n12.0,"é ""x""\r\ny"\r\n\r\n1,2,3\n7\n$5,NA\n'
    files = [
        (
            "d/RePORTER_PUBLINK_C_1999.zip",
            odd_tables.START_TIME,
            odd_tables.make_zip(text, "PMID\n99\n"),
        )
    ]
    folder = odd_tables.write_folder(tmp_path / "data", export_files=files)
    tables = loads.load_exports(
        Warehouse(spark, folder)["export_files"], ["publink"], str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        tables["publink"], "line_no", "file_year", "pmid", "project_number"
    ) == [
        (1, 1999, 12, 'é "x"\r\ny'),
        (3, 1999, 7, None),
        (4, 1999, None, None),
    ]
    assert collect_sorted_rows(tables["rejected"], "line_no", "reason", "fields") == [
        (2, "too_many_fields", ["1", "2", "3"])
    ]


def test_unreadable_files_are_rejected_with_reason(spark, odd_dir, tmp_path):
    tables = loads.load_exports(
        Warehouse(spark, odd_dir)["export_files"], ["project", "patent"], str(tmp_path)
    )
    assert collect_sorted_rows(tables["rejected"], "file_path", "reason") == [
        ("a/RePORTER_PRJ_C_FY2020.zip", "unreadable_archive"),
        ("a/RePORTER_PRJ_C_FY2021.zip", "unreadable_archive"),
        ("a/RePORTER_PRJ_C_FY2022.zip", "no_header"),
        ("c/Patents_1000.csv", "invalid_utf8"),
    ]


def test_exports_to_tables_matches_reference_counts(spark, small_dir, tmp_path):
    expected = run_reference_sql(
        write_export_tables(small_dir, tmp_path), "dataset_counts"
    )
    assert_rows(ingest.exports_to_tables(spark, small_dir), expected)


def test_no_archives_returns_empty_dataframe_with_schema(spark, empty_dir):
    projects_df = ingest.ingest_project_archives(spark, empty_dir)
    assert projects_df.isEmpty()
    assert projects_df.schema.fields[3:] == PROJECT_SCHEMA.fields


def test_download_folder_matches_export_files_table(spark, odd_dir, download_dir):
    validation_df = validate_files(read_download_folder(spark, download_dir))
    expected = [
        (path.removeprefix(f"file:{download_dir}/"), *rest)
        for path, *rest in collect_sorted_rows(validation_df)
    ]
    assert_rows(ingest.validate_export_files(spark, odd_dir), expected)


def test_project_upsert_merges_records_and_is_idempotent(spark, data_dir, tmp_path):
    existing = {
        row["application_id"]: row
        for row in run_reference_sql(data_dir, "current_projects").to_pylist()
    }
    records = brute_force.read_export_records(data_dir, "project")
    incoming = {
        row["application_id"]: row
        for row in records
        if row["application_id"] is not None
    }
    merged_df = ingest.upsert_project_deliveries(spark, data_dir, str(tmp_path))

    expected = []
    for app_id in existing | incoming:
        old = existing.get(app_id)
        new = incoming.get(app_id)
        if old and new:
            action, row = (
                ("updated", new)
                if new["file_year"] >= old["file_year"]
                else ("stale", old)
            )
        else:
            action, row = ("kept", old) if old else ("inserted", new)
        expected.append(
            (app_id, action, *(row[name] for name in merged_df.columns[2:]))
        )
    assert_rows(merged_df, expected)

    rerun_df = loads.upsert_projects(
        Warehouse(spark, data_dir)["export_files"], str(tmp_path)
    )
    assert_rows(
        rerun_df.select(*merged_df.columns).drop("action"), merged_df.drop("action")
    )
    missing_id_df = spark.read.parquet(
        f"{VersionedOutput(spark, str(tmp_path)).current()}/without_id"
    )
    assert missing_id_df.count() == sum(
        row["application_id"] is None for row in records
    )


def test_export_annotations_match_stored_table_annotations(spark, data_dir, tmp_path):
    expected = []
    for app_id, record_no, title, abstract in collect_sorted_rows(
        run_reference_sql(write_export_tables(data_dir, tmp_path), "annotate_projects")
    ):
        terms = {
            (m["matches"][0]["term"]["db"], m["matches"][0]["term"]["id"])
            for m in title + abstract
        }
        expected.append((app_id, record_no, len(title), len(abstract), len(terms)))
    assert_rows(annotation.annotate_exports(spark, data_dir), expected)


def test_exports_to_graph_matches_reference_edges(spark, small_dir, tmp_path):
    expected = run_reference_sql(
        write_export_tables(small_dir, tmp_path), "load_graph_edges"
    )
    assert_rows(graph.exports_to_graph(spark, small_dir), expected)


def test_interrupted_run_resumes_and_skips_completed_stages(
    spark, odd_dir, download_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, odd_dir)
    output = tmp_path / "out"

    def run_pipeline(**options):
        return stages.exports_to_graph(
            spark,
            download_dir,
            str(output),
            warehouse.lexicon,
            warehouse["curie_prefixes"],
            **options,
        )

    def count_completed_versions():
        return [
            len(VersionedOutput(spark, str(output / name)).finished())
            for name in ("staged", "graph_files", "graph")
        ]

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(stages.load, "load_edges", interrupt)
        run_pipeline()
    assert list(
        (output / "graph").glob("*/nodes")
    ), "the stopped stage should have left half of its output"
    assert count_completed_versions() == [1, 1, 0]

    assert_rows(
        run_pipeline().edges,
        run_reference_sql(
            write_export_tables(odd_dir, tmp_path / "tables"), "load_graph_edges"
        ),
    )
    assert count_completed_versions() == [1, 1, 1]

    monkeypatch.setattr(stages, "build_graph_files", interrupt)
    for options, expected_counts in (
        ({}, [2, 1, 1]),
        ({}, [2, 1, 1]),
        ({"resume": False}, [3, 1, 1]),
    ):
        with pytest.raises(KeyboardInterrupt):
            run_pipeline(**options)
        assert count_completed_versions() == expected_counts


def test_streams_snapshots_exceeding_binary_file_max_length(spark, tmp_path, configure):
    rows = [[n, text, "A"] for n, text in enumerate(odd_tables.EDGE_CASE_TEXTS * 20)]
    content = (
        b"\xef\xbb\xbf"
        + odd_tables.as_csv(
            [["PATENT_ID", "PATENT_TITLE", "PROJECT_ID"], *rows]
        ).encode()
    )
    (tmp_path / "a [b]").mkdir()
    for epoch, suffix in enumerate([b"", b"\n\n1\r2,too,many,fields", b"\xff"]):
        (tmp_path / "a [b]" / f"Patents_{epoch}.csv").write_bytes(content + suffix)

    def read_lines():
        return decode_files(
            classify_files(read_download_folder(spark, str(tmp_path)))
        ).toArrow()

    expected = read_lines()
    configure(
        {
            "spark.sql.sources.binaryFile.maxLength": 100,
            "spark.sql.files.maxPartitionBytes": len(content) // 4,
        }
    )
    assert_rows(read_lines(), expected)
