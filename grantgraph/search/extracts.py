"""Extract the first pages of a search in a single pass and save them as CSV."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from grantgraph.operators.lineage import store
from grantgraph.schemas import PROJECT_RESULT, PUBLICATION_RESULT
from grantgraph.search.criteria import matching_publications
from grantgraph.search.cursors import SortKey
from grantgraph.search.paging import MAX_PAGE_SIZE, top_n_with_position, select_fields
from grantgraph.search.projects import get_matches_and_order
from grantgraph.search.publications import get_publication_order
from grantgraph.sources.folders import VersionedOutput
from grantgraph.sources.text_files import read_csv, write_csv

PROJECT_FIELDS = tuple(PROJECT_RESULT.names)
# The search service lets a client page through 15,000 projects and 10,000 publications.
DEFAULT_PROJECT_PAGES = 30
DEFAULT_PUBLICATION_PAGES = 20


def extract_projects(
    records: DataFrame,
    output_dir: str,
    include: Sequence[str] = PROJECT_FIELDS,
    exclude: Sequence[str] = (),
    pages: int = DEFAULT_PROJECT_PAGES,
    page_size: int = MAX_PAGE_SIZE,
    sort_field: str = "appl_id",
    **criteria: Any,
) -> DataFrame:
    """Publish ``project_data``, read it back and return it with each record's ``page`` and ``position``.

    ``appl_id`` is always written. Only IDs are ranked; the wide rows are joined back afterwards.
    """
    fields = dict.fromkeys(
        ["appl_id", *select_fields(records.columns, include, exclude)]
    )
    matches, order = get_matches_and_order(records, criteria, sort_field)
    positions = _assign_page_positions(matches, ["appl_id"], order, pages, page_size)
    sorted_df = matches.join(positions, "appl_id").orderBy("position").select(*fields)
    return _publish_csv(sorted_df, f"{output_dir}/project_data").join(
        positions, "appl_id"
    )


def extract_publications(
    records: DataFrame,
    output_dir: str,
    pages: int = DEFAULT_PUBLICATION_PAGES,
    page_size: int = MAX_PAGE_SIZE,
    sort_field: str = "appl_id",
    **criteria: Any,
) -> DataFrame:
    """Publish ``publication_data``, read it back and return it with each record's ``page`` and ``position``."""
    fields = PUBLICATION_RESULT.names
    matches = matching_publications(records, criteria)
    positions = _assign_page_positions(
        matches, fields, get_publication_order(records, sort_field), pages, page_size
    )
    return _publish_csv(
        positions.orderBy("position").select(*fields), f"{output_dir}/publication_data"
    ).join(positions, fields)


def _assign_page_positions(
    matches: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[SortKey],
    pages: int,
    page_size: int,
) -> DataFrame:
    if pages < 1 or page_size < 1:
        raise ValueError("An extract needs at least one page of at least one record")
    ranked = top_n_with_position(matches, order, pages * page_size)
    return store(
        ranked.selectExpr(
            *key_cols, f"int(position DIV {page_size} + 1) AS page", "position"
        )
    )


def _publish_csv(df: DataFrame, root: str) -> DataFrame:
    with VersionedOutput(df.sparkSession, root).publish() as path:
        write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
