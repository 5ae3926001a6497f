"""Batch loads. Each publishes its tables and rejected records as one new version under an output directory."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.ingest.current import (
    conform_to_schema,
    current_projects,
    with_load_order,
)
from grantgraph.operators.ranking import with_preceding_total
from grantgraph.operators.skew import skew_join
from grantgraph.schemas import INT, PROJECT_SCHEMA, TABLE_SCHEMAS, build_struct
from grantgraph.sources import responses
from grantgraph.sources.downloads import EXPORT_KINDS, classify_files, get_current_files
from grantgraph.sources.exports import (
    DECLARED_HEADERS,
    get_valid_records,
    get_rejected_lines,
    materialize_lines,
    decode_and_materialize,
)
from grantgraph.sources.folders import VersionedOutput
from grantgraph.sources.tables import (
    DataFolder,
    publish_tables,
    read_published,
    write_tables,
)
from grantgraph.sources.zipped_csv import read_zipped_csv

# Maps each export kind to its target table in a data folder.
EXPORT_TABLES = {
    "project": "projects",
    "abstract": "abstracts",
    "publink": "publinks",
    "patent": "patents",
    "clinical_trial": "trials",
}
STORED_PROJECT_SCHEMA = build_struct(PROJECT_SCHEMA, file_year=INT)


def load_exports(
    files: DataFrame, kinds: Sequence[str], output_dir: str
) -> dict[str, DataFrame]:
    """Fully reload the tables for ``kinds`` from the current files, recording dropped input in ``rejected``."""
    return _publish_records(
        decode_and_materialize(get_current_files(files, *kinds)), kinds, output_dir
    )


def load_archive_folder(
    spark: SparkSession, input_dir: str, kinds: Sequence[str], output_dir: str
) -> dict[str, DataFrame]:
    """Load the yearly ``kinds`` in ``input_dir`` like ``load_exports``, but stream archives instead of buffering them."""
    lines_by_kind = (
        classify_files(
            read_zipped_csv(
                spark,
                input_dir,
                DECLARED_HEADERS[kind],
                f"{EXPORT_KINDS[kind].file_prefix}*.zip",
            ),
            kind,
        )
        for kind in kinds
    )
    return _publish_records(
        materialize_lines(reduce(DataFrame.union, lines_by_kind)), kinds, output_dir
    )


def load_data_folder(
    files: DataFrame, output_dir: str, **extra_tables: DataFrame
) -> DataFolder:
    """Load all downloads, including historical snapshots, into a data folder that the built-in jobs can read.

    Rows are numbered by version, file and line. This only requires sorting the per-file line counts.
    """
    spark = files.sparkSession
    lines = decode_and_materialize(classify_files(files))
    with VersionedOutput(spark, output_dir).publish() as version_dir:
        line_counts = lines.groupBy("version", "file_path").agg(
            F.max("line_no").alias("n_lines")
        )
        file_offsets = with_preceding_total(
            line_counts, "lines_before", F.col("n_lines"), ["version", "file_path"]
        )
        tables = dict(extra_tables, rejected=get_rejected_lines(lines))
        for kind, name in EXPORT_TABLES.items():
            records = skew_join(
                get_valid_records(lines, kind), file_offsets, "file_path"
            )
            if "application_id" in records.columns:
                tables[f"{name}_without_id"] = get_valid_records(lines, kind).filter(
                    "application_id IS NULL"
                )
                records = records.filter("application_id IS NOT NULL")
            tables[name] = conform_to_schema(
                records.withColumn("row_no", F.expr("lines_before + line_no")),
                TABLE_SCHEMAS[name],
            )
        write_tables(
            spark,
            version_dir,
            {f"{name}.parquet": table for name, table in tables.items()},
        )
    return DataFolder(spark, version_dir)


def load_responses(api_calls: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Flatten saved API responses into ``project_results``, ``publication_results`` and ``failed_calls``.

    Also returns ``all_results``, a view of every endpoint's results with the union of their fields.
    """
    with VersionedOutput(api_calls.sparkSession, output_dir).publish() as version_dir:
        parsed = responses.read_responses(api_calls, version_dir)
        tables = {
            "publication_results": parsed.of_endpoint(responses.PUBLICATION_ENDPOINT),
            "failed_calls": parsed.failed,
        }
        tables = write_tables(api_calls.sparkSession, version_dir, tables)
    return {
        **tables,
        "project_results": parsed.of_endpoint(responses.PROJECT_ENDPOINT),
        "all_results": parsed.results,
    }


def create_project_table(projects: DataFrame, table_dir: str) -> DataFrame:
    """Create the target table for project upserts. Expects one row per application."""
    tables = {"projects": conform_to_schema(projects, STORED_PROJECT_SCHEMA)}
    return publish_tables(projects.sparkSession, table_dir, tables)["projects"]


def upsert_projects(files: DataFrame, table_dir: str) -> DataFrame:
    """Upsert incoming project archives into the stored table and return it with each row's ``action``.

    Incoming rows without an id are written to ``without_id``, and malformed files and lines to ``rejected``.
    """
    spark = files.sparkSession
    existing = read_published(spark, table_dir, "projects", STORED_PROJECT_SCHEMA)
    lines = decode_and_materialize(get_current_files(files, "project"))
    incoming = get_valid_records(lines, "project")
    tables = {
        "projects": merge_projects(
            existing, current_projects(with_load_order(incoming))
        ),
        "without_id": incoming.filter("application_id IS NULL"),
        "rejected": get_rejected_lines(lines),
    }
    return publish_tables(spark, table_dir, tables)["projects"]


def merge_projects(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge on ``application_id``. An incoming row fully replaces the existing row unless it is from an older file."""
    row_struct = F.struct(
        *(name for name in STORED_PROJECT_SCHEMA.names if name != "application_id")
    )
    old = existing.select("application_id", row_struct.alias("old"))
    new = incoming.select("application_id", row_struct.alias("new"))
    action_expr = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                     WHEN new.file_year >= old.file_year THEN 'updated' ELSE 'stale' END AS action"""
    return (
        old.join(new, "application_id", "full")
        .selectExpr("*", action_expr)
        .selectExpr(
            "application_id",
            "action",
            "if(action IN ('inserted', 'updated'), new, old) AS winner",
        )
        .select("application_id", "action", "winner.*")
    )


def _publish_records(
    lines: DataFrame, kinds: Sequence[str], output_dir: str
) -> dict[str, DataFrame]:
    tables = {kind: get_valid_records(lines, kind) for kind in kinds}
    return publish_tables(
        lines.sparkSession,
        output_dir,
        {**tables, "rejected": get_rejected_lines(lines)},
    )
