"""Field selection, sorting and pagination."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from grantgraph.operators.lineage import store_with_metrics
from grantgraph.operators.ranking import top_rows
from grantgraph.search.cursors import (
    NEAR_ROWS,
    START_CURSOR,
    Cursor,
    SortKey,
    encode_cursor,
    to_sort_columns,
)

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 500


def resolve_field_name(columns: Sequence[str], name: str) -> str:
    """Resolve ``name`` to a column. ``ApplId``, ``appl_id`` and the plural ``appl_ids`` are the same field."""
    columns_by_name = {column.replace("_", ""): column for column in columns}
    normalized_name = name.replace("_", "").lower()
    column = columns_by_name.get(normalized_name) or columns_by_name.get(
        normalized_name.removesuffix("s")
    )
    if column is None:
        raise ValueError(f"Unknown field: {name}")
    return column


def select_fields(
    columns: Sequence[str], include: Sequence[str] = (), exclude: Sequence[str] = ()
) -> list[str]:
    """Return the columns in ``include`` (all columns if it is empty), minus those in ``exclude``."""
    included = dict.fromkeys(
        resolve_field_name(columns, name) for name in include or columns
    )
    excluded = {resolve_field_name(columns, name) for name in exclude}
    return [column for column in included if column not in excluded]


def resolve_sort_key(
    columns: Sequence[str], sort_field: str, sort_order: str = "asc"
) -> SortKey:
    """Build the sort key for a field. Nulls sort last in both directions."""
    if sort_order not in ("asc", "desc"):
        raise ValueError(f"Unknown sort order: {sort_order}")
    return SortKey(resolve_field_name(columns, sort_field), sort_order == "desc")


def top_n_with_position(
    df: DataFrame, order: Sequence[SortKey], n: int, start: int = 0
) -> DataFrame:
    """Return the first ``n`` rows with a ``position`` numbered from ``start``. ``order`` must leave no ties."""
    return top_rows(df, [], to_sort_columns(order), n).selectExpr(
        f"rank - 1 + {start}L AS position", *df.columns
    )


def get_page(
    df: DataFrame,
    order: Sequence[SortKey],
    offset: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
    cursor: str | None = None,
    near_rows: int = NEAR_ROWS,
) -> DataFrame:
    """Return up to ``limit`` sorted rows starting at ``offset``, each with its ``position`` in the full result.

    With a ``cursor``, the offset is relative to it, and each row gets a ``cursor`` for resuming after that row. Start
    with ``cursors.START_CURSOR``. At most ``near_rows`` rows before the page are sorted, regardless of its depth.
    """
    if offset < 0 or not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(
            f"A page needs an offset of 0 or more and a limit from 1 to {MAX_PAGE_SIZE}"
        )
    parsed_cursor = Cursor.parse(cursor or START_CURSOR, order)
    start = parsed_cursor.n_passed + offset
    if seek_cursor := parsed_cursor.moved_towards(df, start, near_rows):
        page_df = top_n_with_position(
            df.filter(seek_cursor.ahead(df)),
            order,
            start + limit - seek_cursor.n_passed,
            seek_cursor.n_passed,
        )
    else:
        page_df = top_n_with_position(df.limit(0), order, limit)
    page_df = page_df.filter(f"position >= {start}").orderBy("position")
    return page_df.withColumn("cursor", encode_cursor(order)) if cursor else page_df


def iter_pages(
    search: Callable[..., DataFrame], offset: int = 0
) -> Iterator[DataFrame]:
    """Yield materialized pages, ending with the first empty one. ``search`` must accept ``offset`` and ``cursor``."""
    cursor = START_CURSOR
    while True:
        page_df, metrics = store_with_metrics(
            search(offset=offset, cursor=cursor), last="max_by(cursor, position)"
        )
        offset, cursor = 0, metrics["last"]
        yield page_df.drop("cursor")
        if cursor is None:
            return
