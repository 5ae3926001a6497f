"""Tests for the command-line interface."""

import json
import re

import pytest

from grantgraph.cli import JOBS, main
from grantgraph.sources.tables import read_published
from tests.brute_force import write_export_tables
from tests.compare import assert_rows, explain_plan, run_reference_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_reports_download_catalog_and_missing_files(run, download_dir):
    assert "|patent|4|3|999|1000|" in run("catalog", "--input-dir", download_dir)
    assert "RePORTER_PRJ_C_FY1985.zip" in run(
        "missing", "--input-dir", download_dir, "--run-year", 1987
    )


def test_runs_pipeline_stages_individually(run, download_dir, odd_dir, tmp_path):
    staging_dir, export_dir, graph_dir = (
        tmp_path / name for name in ("staged", "files", "graph")
    )
    assert "n_mentions" in run(
        "annotate",
        "--input-dir",
        download_dir,
        "--output-dir",
        staging_dir,
        "--data-dir",
        odd_dir,
    )
    assert "patent_nodes" in run(
        "build-graph",
        "--input-dir",
        staging_dir,
        "--output-dir",
        export_dir,
        "--data-dir",
        odd_dir,
    )
    assert run("show-import", "--input-dir", export_dir).count(".tsv.gz") == len(
        list(export_dir.glob("*/*/*.tsv.gz"))
    )
    assert "|Patent|2|" in run(
        "load-graph", "--input-dir", export_dir, "--output-dir", graph_dir
    )
    assert (
        run("show-paths", "--input-dir", graph_dir, "--limit", 3).count(
            "|ResearchProject|"
        )
        == 3
    )


def test_find_projects_filters_by_criteria(run, odd_dir):
    output = run(
        "find-projects",
        "--data-dir",
        odd_dir,
        "--criteria",
        '{"appl_ids": [70, 61]}',
        "--include",
        "ApplId",
    )
    assert "|0|61|\n|1|70|" in output


def test_find_projects_supports_id_file_and_cursor(run, odd_dir, tmp_path, capsys):
    (tmp_path / "ids.txt").write_text("70\n\n61\n")
    search_args = [
        "find-projects",
        "--data-dir",
        odd_dir,
        "--include",
        "ApplId",
        "--limit",
        "1",
    ]
    search_args += ["--lists", json.dumps({"appl_ids": str(tmp_path / "ids.txt")})]
    main([*search_args, "--cursor", "*"])
    cursor = re.search(r"\{.*\}", capsys.readouterr().out)[0]
    assert "|1|70|" in run(*search_args, "--cursor", cursor)


def test_run_job_publishes_result(spark, run, odd_dir, tmp_path):
    dir_args = ("--data-dir", odd_dir, "--output-dir", tmp_path)
    run(
        "run-job",
        "--job",
        "missing_export_files",
        "--arguments",
        '{"run_year": 1986}',
        *dir_args,
    )
    assert (
        read_published(
            spark, f"{tmp_path}/result", "missing_export_files", "kind STRING"
        ).count()
        == 5
    )


def test_load_converts_downloads_to_queryable_data_dir(
    spark, download_dir, odd_dir, tmp_path, capsys
):
    dir_args = [
        "--input-dir",
        download_dir,
        "--output-dir",
        str(tmp_path / "out"),
        "--data-dir",
        odd_dir,
    ]
    main(["load", *dir_args, "--buckets", "2"])
    loaded_dir = capsys.readouterr().out.strip()
    expected_dir = write_export_tables(odd_dir, tmp_path / "expected")
    for job in (
        "dataset_counts",
        "project_texts",
        "load_graph_nodes",
        "load_graph_edges",
        "patent_snapshot_changes",
    ):
        assert_rows(
            run_reference_sql(loaded_dir, job), run_reference_sql(expected_dir, job)
        )
    texts_df = JOBS["project_texts"](spark, loaded_dir)
    assert "hashpartitioning" not in explain_plan(texts_df)
    assert_rows(texts_df, run_reference_sql(expected_dir, "project_texts"))


def test_invalid_input_exits_with_error_message(run, odd_dir, tmp_path, capsys):
    error_cases = {
        "Unknown criterion: colours": (
            "find-publications",
            "--data-dir",
            odd_dir,
            "--criteria",
            '{"colours": [1]}',
        ),
        "invalid json_object": (
            "find-projects",
            "--data-dir",
            odd_dir,
            "--criteria",
            "[1]",
        ),
        "Unknown argument": (
            "run-job",
            "--job",
            "funding_rollup",
            "--data-dir",
            odd_dir,
            "--arguments",
            '{"a": 1}',
        ),
        "Path does not exist": ("catalog", "--input-dir", tmp_path / "nowhere"),
        "No finished output": ("show-paths", "--input-dir", tmp_path),
    }
    for message, args in error_cases.items():
        with pytest.raises(SystemExit):
            run(*args)
        assert message in capsys.readouterr().err
