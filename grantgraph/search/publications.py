"""Search publication records."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store
from grantgraph.operators.skew import skew_join
from grantgraph.search.criteria import matching_publications
from grantgraph.search.cursors import SortKey
from grantgraph.search.paging import DEFAULT_PAGE_SIZE, get_page, resolve_sort_key


def publication_records(publinks: DataFrame, projects: DataFrame) -> DataFrame:
    """Build one record per publication and known core project, with the project's latest application as ``appl_id``."""
    links = (
        publinks.selectExpr("project_number AS core_project_num", "pmid")
        .dropna()
        .distinct()
    )
    latest_applications = projects.groupBy("core_project_num").agg(
        F.expr("max(application_id) AS appl_id")
    )
    return skew_join(links, latest_applications, "core_project_num")


def get_publication_order(
    records: DataFrame, sort_field: str = "appl_id", sort_order: str = "asc"
) -> list[SortKey]:
    """Return a total order for publication records: the sort field, with ``appl_id`` and ``pmid`` as tiebreakers."""
    return [
        resolve_sort_key(records.columns, sort_field, sort_order),
        SortKey("appl_id"),
        SortKey("pmid"),
    ]


def search_publications(
    records: DataFrame,
    offset: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
    sort_field: str = "appl_id",
    sort_order: str = "asc",
    cursor: str | None = None,
    **criteria: Any,
) -> DataFrame:
    """Return one page of matches for ``application_ids``, ``pmids`` and ``core_proj_nums`` (lists or DataFrames)."""
    order = get_publication_order(records, sort_field, sort_order)
    return get_page(
        matching_publications(records, criteria), order, offset, limit, cursor
    )


def get_cohort_publications(records: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return all records of the publications linked to ``cohort``, a single-column DataFrame of core projects.

    Each record gets an ``in_cohort`` flag and counts of its publication's projects inside and outside the cohort.
    """
    records = store(records)
    cohort = store(cohort.toDF("core_project_num").distinct())
    cohort_records = matching_publications(records, {"core_proj_nums": cohort})
    linked_records = matching_publications(
        records, {"pmids": cohort_records.select("pmid")}
    )
    flagged = skew_join(
        linked_records,
        cohort.selectExpr("*", "true AS in_cohort"),
        "core_project_num",
        "left",
    )
    flagged = store(flagged.fillna(False, "in_cohort"))
    counts = flagged.groupBy("pmid").agg(
        F.expr("count_if(in_cohort) AS n_cohort"),
        F.expr("count_if(NOT in_cohort) AS n_outside"),
    )
    return skew_join(flagged, counts, "pmid").select(
        *records.columns, "in_cohort", "n_cohort", "n_outside"
    )
