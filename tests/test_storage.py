"""Tests for text file I/O, versioned output folders and batch tables."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from grantgraph.ingest.loads import load_responses
from grantgraph.operators.lineage import store
from grantgraph.schemas import ANNOTATION, INT, TABLE_SCHEMAS, STRING, build_struct
from grantgraph.sources import text_files
from grantgraph.sources.batch_tables import UpsertTable
from grantgraph.sources.folders import (
    VersionedOutput,
    new_scratch_folder,
    scratch_space,
    get_shared_folder,
)
from grantgraph.sources.responses import PUBLICATION_ENDPOINT, read_response_folder
from grantgraph.sources.tables import DataFolder, publish_tables, read_published
from tests.compare import assert_rows, collect_sorted_rows, table
from tests.odd_tables import EDGE_CASE_TEXTS

NOTES = build_struct(note=STRING, n=INT)


def read_gzip_parts(folder) -> bytes:
    return b"".join(
        gzip.decompress(part.read_bytes()) for part in sorted(folder.glob("*.tsv.gz"))
    )


def test_tsv_round_trip_preserves_text_and_row_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    notes = [*EDGE_CASE_TEXTS, None, "long " * 40_000]
    rows = [(note, None if note is None else index) for index, note in enumerate(notes)]
    reversed_df = spark.createDataFrame(
        [(*row, index) for index, row in enumerate(rows)][::-1],
        build_struct(NOTES, load_order=INT),
    )
    text_files.write_tsv(reversed_df, str(tmp_path / "notes"), order_by=["load_order"])
    result_df = text_files.with_line_order(
        text_files.read_tsv(spark, str(tmp_path / "notes"), NOTES)
    )
    assert [
        tuple(row)
        for row in result_df.orderBy("load_order").drop("load_order").collect()
    ] == rows


def test_tsv_output_matches_expected_bytes(spark, tmp_path):
    rows = [(' a "b"\tc\n ', 1), (" plain ", None), (None, 3), ("bare\rreturn", 4)]
    text_files.write_tsv(
        spark.createDataFrame(rows, NOTES).coalesce(1), str(tmp_path / "notes")
    )
    assert (
        read_gzip_parts(tmp_path / "notes")
        == b'note\tn\n" a ""b""\tc\n "\t1\n plain \t\n\t3\n"bare\rreturn"\t4\n'
    )


def test_empty_tsv_includes_header(spark, tmp_path):
    text_files.write_tsv(spark.createDataFrame([], NOTES), str(tmp_path / "notes"))
    assert read_gzip_parts(tmp_path / "notes") == b"note\tn\n"


def test_rejects_tsv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "notes.tsv").write_text("n\tnote\n1\t2\n")
    with pytest.raises(Exception, match="header"):
        text_files.read_tsv(spark, str(tmp_path), NOTES).collect()


def test_csv_round_trip_preserves_nested_fields(spark, odd_dir, tmp_path):
    records_df = DataFolder(spark, odd_dir)["project_records"]
    text_files.write_csv(records_df, str(tmp_path / "records"))
    assert_rows(
        text_files.read_csv(
            spark, str(tmp_path / "records"), TABLE_SCHEMAS["project_records"]
        ),
        records_df.replace("", None),
    )


def test_annotation_json_preserves_empty_arrays(spark, tmp_path):
    mention = {"text": "β", "start": 0, "end": 1, "matches": []}
    record = {
        "application_id": 1,
        "record_no": 1,
        "title_annotations": [mention],
        "abstract_annotations": [],
    }
    text_files.write_annotations(
        spark.createDataFrame([record], ANNOTATION), str(tmp_path / "lines")
    )
    assert (
        json.loads(
            b"".join(part.read_bytes() for part in (tmp_path / "lines").glob("*.json"))
        )
        == record
    )


def test_loads_saved_responses_from_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.json").write_text(
        '{\n"results": [{"core_project_num": "R01", "pmid": 5, "appl_id": 6}]\n}'
    )
    (tmp_path / "in/2.json").write_text('{"message": "busy"}')
    (tmp_path / "in/3.json").write_text('{"results": [')
    tables = load_responses(
        read_response_folder(spark, str(tmp_path / "in"), PUBLICATION_ENDPOINT),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(
        tables["publication_results"], "position", "core_project_num", "pmid", "appl_id"
    ) == [(0, "R01", 5, 6)]
    assert collect_sorted_rows(tables["failed_calls"], "reason") == [
        ("incomplete_json",),
        ("no_results",),
    ]


def test_failed_write_preserves_previously_published_tables(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        VersionedOutput(spark, root).current()
    publish_tables(spark, root, {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="stopped"):
        publish_tables(
            spark,
            root,
            {
                "a": spark.range(2),
                "b": spark.range(1).selectExpr("int(raise_error('stopped')) id"),
            },
        )
    assert read_published(spark, root, "a", "id BIGINT").count() == 1
    publish_tables(spark, root, {"a": spark.range(3)})
    assert read_published(spark, root, "a", "id BIGINT").count() == 3


def test_upsert_table_applies_each_batch_once_across_compactions(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    counts = UpsertTable(
        spark, str(tmp_path), "key BIGINT, n BIGINT", sum_by_key, compact_every=2
    )
    assert counts.read().isEmpty()
    for batch_no in (0, 1, 1, 2, 2, 3, 0, 4, 5):
        counts.add(table(spark, "key, n", [(-1, 1), (-1, 1), (batch_no, 1)]), batch_no)
    assert collect_sorted_rows(counts.read()) == [
        (-1, 12),
        *((key, 1) for key in range(6)),
    ]
    assert collect_sorted_rows(counts.read(before=2)) == [(-1, 4), (0, 1), (1, 1)]
    assert len({path.rsplit("/", 1)[0] for path in counts.read().inputFiles()}) == 2


def test_scratch_space_deletes_only_files_created_in_its_scope(spark):
    outer_df = store(spark.range(1))
    with scratch_space(spark):
        inner_files = store(spark.range(1)).inputFiles()
    assert [
        Path(urlparse(files[0]).path).exists()
        for files in (outer_df.inputFiles(), inner_files)
    ] == [True, False]


@pytest.mark.parametrize(
    ("master", "setting"), [("yarn", "hdfs://cluster/shared/"), ("yarn", None)]
)
def test_cluster_requires_shared_checkpoint_dir(master, setting):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": setting}
    )
    if setting:
        assert new_scratch_folder(session, "step").startswith(
            "hdfs://cluster/shared/grantgraph/"
        )
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(session)
