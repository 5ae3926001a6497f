"""Incremental refresh of the stored publication edges, at a cost proportional to each new year's changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.ingest.current import current_projects
from grantgraph.operators.lineage import store
from grantgraph.operators.skew import fan_out_join, ensure_parallelism
from grantgraph.sources.batch_tables import UpsertTable

_CHANGES_SCHEMA = (
    "application_id BIGINT, pmid BIGINT, n_before BIGINT, n_after BIGINT, year INT"
)


def compute_edge_changes(
    project_rows: DataFrame, publinks: DataFrame, year: int
) -> DataFrame:
    """Return the application-publication pairs whose edge count is changed by the files from ``year`` onward.

    Neither the old nor the new edge table is built in full. Applications with an unchanged core project join only
    to new links; only those that are new, reassigned or newly untitled join to existing links.
    """
    old = _select_linkable_applications(
        project_rows.filter(f"file_year < {year}")
    ).withColumnRenamed("project_number", "old_core")
    new = _select_linkable_applications(project_rows).withColumnRenamed(
        "project_number", "new_core"
    )
    applications = store(old.join(new, "application_id", "full"))
    link_counts = _count_links(
        publinks, f"count_if(file_year < {year}) AS n_before", "count(*) AS n_after"
    )

    unchanged_apps = applications.filter("old_core = new_core").selectExpr(
        "application_id", "new_core AS project_number"
    )
    incremental_edges = fan_out_join(
        link_counts.filter("n_before != n_after"), unchanged_apps, "project_number"
    )

    unpivot_expr = (
        "stack(2, old_core, false, new_core, true) AS (project_number, is_new)"
    )
    changed_apps = applications.filter("NOT (old_core <=> new_core)").selectExpr(
        "application_id", unpivot_expr
    )
    recomputed_edges = (
        fan_out_join(link_counts, changed_apps, "project_number")
        .groupBy("application_id", "pmid")
        .agg(
            F.expr("sum(if(is_new, 0, n_before)) AS n_before"),
            F.expr("sum(if(is_new, n_after, 0)) AS n_after"),
        )
    )
    return recomputed_edges.filter("n_before != n_after").unionByName(
        incremental_edges.drop("project_number")
    )


class PublicationEdges:
    """A stored table of ``application_id, pmid, n_edges``, refreshed incrementally one file year at a time."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = UpsertTable(spark, table_dir, _CHANGES_SCHEMA, _get_latest_counts)

    def create(
        self, project_rows: DataFrame, publinks: DataFrame, last_year: int
    ) -> None:
        """Build the table from the files up to and including ``last_year``."""
        year_filter = f"file_year <= {last_year}"
        link_counts = _count_links(
            publinks.filter(year_filter), "0L AS n_before", "count(*) AS n_after"
        )
        edges = fan_out_join(
            ensure_parallelism(link_counts),
            _select_linkable_applications(project_rows.filter(year_filter)),
            "project_number",
        )
        self.table.add_merged(
            edges.drop("project_number").withColumn("year", F.lit(last_year)), last_year
        )

    def refresh(
        self, project_rows: DataFrame, publinks: DataFrame, year: int
    ) -> DataFrame:
        """Upsert and return the result of ``compute_edge_changes`` for ``year``. This operation is idempotent."""
        if not {year - 1, year} & set(self.table.batch_numbers()):
            raise ValueError(f"The table does not hold the files up to {year - 1} yet")
        changes = compute_edge_changes(project_rows, publinks, year).withColumn(
            "year", F.lit(year)
        )
        return self.table.add_merged(changes, year).drop("year")

    def read(self) -> DataFrame:
        """Return the application-publication pairs that currently have at least one edge."""
        return (
            self.table.read()
            .filter("n_after > 0")
            .selectExpr("application_id", "pmid", "n_after AS n_edges")
        )


def _select_linkable_applications(project_rows: DataFrame) -> DataFrame:
    valid_projects = current_projects(project_rows).dropna(
        subset=["project_title", "core_project_num"]
    )
    return valid_projects.selectExpr(
        "application_id", "core_project_num AS project_number"
    )


def _count_links(publinks: DataFrame, *count_exprs: str) -> DataFrame:
    key_cols = ["project_number", "pmid"]
    return (
        publinks.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(*map(F.expr, count_exprs))
    )


def _get_latest_counts(changes: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, "year").alias(name) for name in ("n_before", "n_after", "year")
    )
    return changes.groupBy("application_id", "pmid").agg(*latest_values)
