"""Tests that streaming results match batch results regardless of micro-batch boundaries, row order or restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from grantgraph.cli import JOBS
from grantgraph.plans.warehouse import Warehouse
from grantgraph.sources.batch_tables import AppendOnlyTable
from grantgraph.streaming.archives import get_incremental_state, ingest_incremental
from grantgraph.streaming.projects import ProjectUpserts
from grantgraph.streaming.publications import PublicationGraph
from tests import brute_force, odd_tables
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_reference_sql,
)

STREAMED_TABLES = {
    "stream_ingest_archives": ["export_files"],
    "stream_project_upserts": ["projects"],
    "stream_match_abstracts": ["abstracts", "projects"],
    "stream_entity_counts": ["abstracts"],
    "stream_publication_graph": ["publinks"],
    "stream_search_record_upserts": ["search_calls"],
    "stream_extraction_health": ["search_calls"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_recovers_from_mid_batch_failure(spark, tmp_path, monkeypatch, name):
    tables = odd_tables.make_edge_case_tables()
    shuffled_tables = {
        table: random.Random(1).sample(tables[table], len(tables[table]))
        for table in STREAMED_TABLES[name]
    }
    data_dir = odd_tables.write_folder(
        tmp_path / "data", **tables | dict.fromkeys(shuffled_tables, [])
    )

    def append_part_and_run(part_index: int):
        for table, rows in shuffled_tables.items():
            odd_tables.add_part(data_dir, table, rows[part_index::3])
        return JOBS[name](spark, data_dir, str(tmp_path / "out"))

    def add_then_fail(table, df, batch_no, original_add=AppendOnlyTable.add):
        stored = original_add(table, df, batch_no)
        if batch_no == 1:
            raise RuntimeError("stopped after a write")
        return stored

    append_part_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after a write"
    ):
        patch.setattr(AppendOnlyTable, "add", add_then_fail)
        append_part_and_run(1)
    result_df = append_part_and_run(2)
    if name == "stream_ingest_archives":
        assert_rows(
            result_df,
            [
                tuple(record.values())
                for record in brute_force.read_export_records(data_dir, "publink")
            ],
        )
    else:
        assert_matches_sql(result_df, data_dir, name)


def test_publication_tables_match_batch_graph(spark, tmp_path):
    tables = odd_tables.make_edge_case_tables()
    warehouse = Warehouse(spark, odd_tables.write_folder(tmp_path / "data", **tables))
    odd_tables.add_part(
        warehouse.path,
        "publinks",
        [*tables["publinks"][:50], (999, odd_tables.CORE_PROJECT_NUMS[0], 2000)],
    )
    job = PublicationGraph(spark, str(tmp_path / "out"), warehouse.projects)
    job.catch_up(warehouse.stream("publinks", files_per_batch=1))

    assert job.nodes.batch_numbers() == [0, 1]
    nodes = collect_sorted_rows(
        run_reference_sql(warehouse.path, "load_graph_nodes"), "id", "label"
    )
    assert_rows(job.nodes.read(), [node for node in nodes if node[1] == "Publication"])
    edges = [
        edge
        for edge in collect_sorted_rows(
            run_reference_sql(warehouse.path, "load_graph_edges")
        )
        if edge[2] == "has_publication"
    ]
    assert_rows(job.edges.read().groupBy("src", "dst", "type").count(), edges)
    audit_rows = collect_sorted_rows(
        run_reference_sql(warehouse.path, "link_integrity_audit")
    )
    assert job.unlinked.read().count() == sum(
        n
        for source, status, n, _ in audit_rows
        if source == "publinks" and status != "linked"
    )


def test_background_query_processes_available_rows(spark, odd_dir, tmp_path):
    job = ProjectUpserts(spark, str(tmp_path))
    query = job.follow(Warehouse(spark, odd_dir).stream("projects"), "100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        job.result().count() == run_reference_sql(odd_dir, "current_projects").num_rows
    )


def test_incremental_ingest_detects_new_archives(spark, tmp_path):
    def write_archive(path: str, content: bytes):
        file = tmp_path / "in" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        return file

    def ingest_and_get_pmids(force: bool = False) -> list[int]:
        records_df = ingest_incremental(
            spark, str(tmp_path / "in"), "publink", str(tmp_path / "out"), force
        )
        return [pmid for (pmid,) in collect_sorted_rows(records_df, "pmid")]

    write_archive("a/RePORTER_PUBLINK_C_2020.zip", odd_tables.make_zip("PMID\n1\n"))
    write_archive("a/RePORTER_PRJ_C_FY2020.zip", odd_tables.make_zip("PMID\n9\n"))
    assert ingest_and_get_pmids() == ingest_and_get_pmids() == [1]

    late_archive = write_archive(
        "b/RePORTER_PUBLINK_C_2020.zip", odd_tables.make_zip("PMID\n2\n")
    )
    os.utime(late_archive, (10**9, 10**9))
    write_archive("a/RePORTER_PUBLINK_C_2020.zip", odd_tables.make_zip("PMID\n3\n"))
    # Simulate a corrupt archive.
    write_archive("b/RePORTER_PUBLINK_C_2021.zip", b"PK broken")
    assert ingest_and_get_pmids() == [1, 2]
    rejected_df = get_incremental_state(
        spark, "publink", str(tmp_path / "out")
    ).rejected()
    assert collect_sorted_rows(rejected_df, "reason") == [("unreadable_archive",)]
    assert ingest_and_get_pmids(force=True) == ingest_and_get_pmids() == [2, 3]
