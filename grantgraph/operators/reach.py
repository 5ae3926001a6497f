"""Exact distinct counts of the items reachable from each owner through shared intermediate nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store
from grantgraph.operators.skew import TASK_ROWS, repartition_by_row_count, skew_join


def count_reachable_items(
    owners: DataFrame,
    links: DataFrame,
    join_key: str,
    item_col: str,
    category_cols: Sequence[str] = (),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Count the distinct ``item_col`` values linked to any of an owner's ``join_key`` values, as ``n_items``.

    ``owners`` has distinct rows of ``join_key`` and the columns that identify an owner. Counts are also grouped by
    the ``category_cols`` of ``links``, and owners with no reachable items are omitted.

    An item with a single link cannot be reached twice, so such items are pre-aggregated before the join. Only
    the others fan out to owners and are deduplicated per owner. The fan-out is counted up front, so that no task
    has to deduplicate more than about ``task_rows`` rows.
    """
    links = links.select(join_key, item_col, *category_cols).dropna()
    links = repartition_by_row_count(
        links, links.count(), join_key, item_col, task_rows=task_rows
    ).distinct()
    shared_items = (
        links.groupBy(item_col, *category_cols)
        .count()
        .filter("count > 1")
        .selectExpr(item_col, *category_cols, f"{item_col} AS shared_item")
    )
    flagged_links = store(
        skew_join(links, shared_items, [item_col, *category_cols], "left").select(
            join_key, *category_cols, "shared_item"
        )
    )
    single_link_counts = (
        flagged_links.filter("shared_item IS NULL")
        .groupBy(*flagged_links.columns)
        .count()
    )
    weighted_links = single_link_counts.union(
        flagged_links.filter("shared_item IS NOT NULL").selectExpr("*", "1L")
    )

    owners, group_cols = store(owners), [*owners.drop(join_key).columns, *category_cols]
    n_joined_rows = (
        skew_join(owners, weighted_links.groupBy(join_key).count(), join_key)
        .select(F.sum("count"))
        .first()[0]
        or 0
    )
    joined_df = repartition_by_row_count(
        skew_join(weighted_links, owners, join_key),
        n_joined_rows,
        *group_cols,
        "shared_item",
        task_rows=task_rows,
    )
    item_counts = joined_df.groupBy(*group_cols, "shared_item").agg(
        F.sum("count").alias("n")
    )
    return item_counts.groupBy(*group_cols).agg(
        F.expr("sum(if(shared_item IS NULL, n, 1)) AS n_items")
    )
