"""Data quality checks on loaded tables: profiling, referential integrity and source reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.analytics.outcomes import CORE_PROJECT_COL
from grantgraph.functions.identifiers import EDGE_TYPES, PATENT, PUBLICATION, TRIAL
from grantgraph.operators.skew import skew_join
from grantgraph.sources.tables import DataFolder

# Each export table's version column (which identifies a row's source file) and id column.
VERSION_AND_ID_COLS = {
    "projects": ("file_year", "application_id"),
    "abstracts": ("file_year", "application_id"),
    "publinks": ("file_year", "pmid"),
    "patents": ("snapshot_epoch", "patent_id"),
    "trials": ("snapshot_epoch", "nct_id"),
}
_LINK_TABLES = {PUBLICATION: "publinks", PATENT: "patents", TRIAL: "trials"}


def dataset_counts(tables: DataFolder) -> DataFrame:
    """Return file, row and id counts for each export table, including duplicates and old snapshots."""

    def summarize_table(name: str) -> DataFrame:
        version_col, id_col = VERSION_AND_ID_COLS[name]
        return tables[name].selectExpr(
            f"'{name}' AS dataset",
            f"count(DISTINCT {version_col}) AS n_files",
            f"bigint(min({version_col})) AS first_version",
            f"bigint(max({version_col})) AS last_version",
            "count(*) AS n_rows",
            f"count(DISTINCT {id_col}) AS n_ids",
            f"count_if({id_col} IS NULL) AS n_null_ids",
        )

    return reduce(DataFrame.union, map(summarize_table, VERSION_AND_ID_COLS))


def check_link_integrity(projects: DataFrame, links: DataFrame) -> DataFrame:
    """Count ``outcome_links`` by source table and by the reason they are or are not loaded as edges."""
    link_counts = links.groupBy(
        "type", CORE_PROJECT_COL, F.expr("dst IS NULL AS lacks_id")
    ).count()
    core_projects = projects.groupBy(CORE_PROJECT_COL).agg(
        F.expr("any(project_title IS NOT NULL) AS is_titled")
    )
    with_exact_match = link_counts.join(
        core_projects, CORE_PROJECT_COL, "left"
    ).withColumn("tidied", F.upper(F.trim(CORE_PROJECT_COL)))
    with_near_match = skew_join(
        with_exact_match,
        core_projects.toDF("tidied", "near_is_titled"),
        "tidied",
        "left",
    )
    source_cases = " ".join(
        f"WHEN '{EDGE_TYPES[label]}' THEN '{table}'"
        for label, table in _LINK_TABLES.items()
    )
    status = f"""CASE WHEN lacks_id THEN 'missing_id'
                      WHEN {CORE_PROJECT_COL} IS NULL THEN 'missing_project'
                      WHEN is_titled THEN 'linked'
                      WHEN NOT is_titled THEN 'untitled_only'
                      WHEN near_is_titled IS NOT NULL THEN 'near_match'
                      ELSE 'unknown_project' END AS status"""
    return with_near_match.groupBy(
        F.expr(f"CASE type {source_cases} END AS source"), F.expr(status)
    ).agg(
        F.expr("sum(count) AS n_rows"),
        F.expr(f"count({CORE_PROJECT_COL}) AS n_numbers"),
    )


def reconcile_sources(projects: DataFrame, records: DataFrame) -> DataFrame:
    """Return applications that are missing from either the export or the search service, or differ between them."""

    def normalize_source(
        df: DataFrame, name: str, key_col: str, cost_col: str
    ) -> DataFrame:
        struct_expr = f"struct({cost_col} AS cost, {CORE_PROJECT_COL} AS core, lower(trim(project_title)) AS title) AS {name}"
        return df.selectExpr(f"{key_col} AS application_id", struct_expr)

    export = normalize_source(projects, "export", "application_id", "total_cost")
    search = normalize_source(records, "search", "appl_id", "award_amount")
    status = "CASE WHEN search IS NULL THEN 'export_only' WHEN export IS NULL THEN 'search_only' ELSE 'differs' END"
    mismatch_flags = (
        f"if(status = 'differs', NOT (export.{field} <=> search.{field}), NULL) AS {field}_differs"
        for field in ("cost", "core", "title")
    )
    return (
        export.join(search, "application_id", "full")
        .filter("NOT (export <=> search)")
        .withColumn("status", F.expr(status))
        .selectExpr(
            "application_id",
            "status",
            *mismatch_flags,
            "export.cost AS export_cost",
            "search.cost AS search_amount",
        )
    )
