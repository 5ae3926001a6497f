"""Jobs that ingest downloaded files and saved responses, and validate and maintain the loaded tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from grantgraph.analytics import quality
from grantgraph.functions.text import escape_newlines, escape_text
from grantgraph.ingest import current, history, loads, source_columns
from grantgraph.operators.skew import ensure_parallelism
from grantgraph.plans.warehouse import Warehouse
from grantgraph.sources import downloads, exports
from grantgraph.sources.folders import VersionedOutput, new_scratch_folder


def catalog_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recognized export files with their kind, version and whether they need to be loaded."""
    catalog = downloads.catalog_files(Warehouse(spark, data_dir)["export_files"])
    return catalog.select("file_path", "kind", "version", "is_current", "kind_files")


def count_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and version range for each kind of export."""
    return downloads.count_files(Warehouse(spark, data_dir)["export_files"])


def missing_export_files(
    spark: SparkSession, data_dir: str, run_year: int = 2026
) -> DataFrame:
    """List the archives and snapshots that are expected as of ``run_year`` but missing from the download."""
    return downloads.find_missing_files(
        Warehouse(spark, data_dir)["export_files"], run_year
    )


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that would be dropped or repaired when loading each export file."""
    return exports.validate_files(Warehouse(spark, data_dir)["export_files"])


def ingest_project_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the yearly project archives into one typed table, handling schema drift between years."""
    return _load_export_tables(spark, data_dir, output_dir, "project")["project"]


def ingest_abstract_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the yearly abstract archives without modifying their text."""
    return _load_export_tables(spark, data_dir, output_dir, "abstract")["abstract"]


def ingest_publink_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the yearly archives of links between publications and core projects."""
    return _load_export_tables(spark, data_dir, output_dir, "publink")["publink"]


def ingest_latest_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the patent and trial tables with their latest snapshots, and union them under a common schema."""
    tables = _load_export_tables(spark, data_dir, output_dir, *downloads.SNAPSHOT_KINDS)
    columns_by_kind = {
        "patent": ("patent_id", "patent_title", "project_id"),
        "clinical_trial": ("nct_id", "study", "core_project_number"),
    }
    aligned_dfs = (
        tables[kind].selectExpr(
            "file_path", "line_no", f"'{kind}'", "snapshot_epoch", *columns
        )
        for kind, columns in columns_by_kind.items()
    )
    output_columns = (
        "file_path",
        "line_no",
        "kind",
        "snapshot_epoch",
        "item_id",
        "title",
        "core_project_num",
    )
    return reduce(DataFrame.union, aligned_dfs).toDF(*output_columns)


def stage_source_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the export files with all source columns, and report each column's provenance and completeness."""
    files = Warehouse(spark, data_dir)["export_files"]
    return source_columns.stage_all_columns(
        spark, files, output_dir or new_scratch_folder(spark, "source-columns")
    )


def exports_to_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all export files into a new data folder, and return file, row and ID counts per table."""
    files = Warehouse(spark, data_dir)["export_files"]
    return quality.dataset_counts(
        loads.load_data_folder(files, output_dir or new_scratch_folder(spark, "tables"))
    )


def upsert_project_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the downloaded archives into a table seeded with the current projects, and return each row's action."""
    warehouse = Warehouse(spark, data_dir)
    table_dir = output_dir or new_scratch_folder(spark, "projects")
    if VersionedOutput(spark, table_dir).latest() is None:
        loads.create_project_table(warehouse.projects, table_dir)
    return loads.upsert_projects(warehouse["export_files"], table_dir).select(
        "application_id",
        "action",
        "file_year",
        "core_project_num",
        "project_title",
        "fy",
        "total_cost",
        "org_name",
    )


def ingest_search_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the saved responses into typed tables, and return the main fields of every result."""
    calls = Warehouse(spark, data_dir)["search_calls"]
    tables = loads.load_responses(
        calls, output_dir or new_scratch_folder(spark, "responses")
    )
    return tables["all_results"].selectExpr(
        *("call_id", "position", "endpoint", "appl_id", "core_project_num", "pmid"),
        *("project_title", "award_amount", "budget_start"),
        "organization.name AS org_name",
        "array_size(agency_ic_fundings) AS n_fundings",
    )


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, row and ID counts for each export table."""
    return quality.dataset_counts(Warehouse(spark, data_dir))


def project_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed attributes of each application."""
    return current.select_project_attributes(Warehouse(spark, data_dir).projects)


def escape_export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abstract in the two escaped formats required by line-based loaders."""
    return ensure_parallelism(Warehouse(spark, data_dir)["abstracts"], "row_no").select(
        "row_no",
        "application_id",
        escape_text("abstract_text").alias("escaped_text"),
        escape_newlines("abstract_text").alias("newline_escaped"),
    )


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many link rows become graph edges and why the rest are dropped."""
    warehouse = Warehouse(spark, data_dir)
    return quality.check_link_integrity(warehouse.projects, warehouse.links)


def reconcile_export_with_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications that differ between the bulk export and the search service."""
    warehouse = Warehouse(spark, data_dir)
    return quality.reconcile_sources(warehouse.projects, warehouse["project_records"])


def patent_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patent links added, removed or retitled in each snapshot."""
    return history.diff_patent_snapshots(Warehouse(spark, data_dir).lines("patents"))


def trial_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored history with new snapshots, and return each trial's status periods."""
    trials = Warehouse(spark, data_dir).lines("trials")
    return history.update_status_history(
        trials, output_dir or new_scratch_folder(spark, "trials")
    )


def _load_export_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None, *kinds: str
) -> dict[str, DataFrame]:
    files = Warehouse(spark, data_dir)["export_files"]
    return loads.load_exports(
        files, kinds, output_dir or new_scratch_folder(spark, "exports")
    )
