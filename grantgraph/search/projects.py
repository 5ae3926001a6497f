"""Search project records."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.annotation.records import Records
from grantgraph.annotation.tagger import Tagger
from grantgraph.operators.ranking import with_position
from grantgraph.search.criteria import (
    Criteria,
    matching_projects,
    build_project_filter,
    pushable_filter,
    score_projects,
)
from grantgraph.search.cursors import SortKey, to_sort_columns
from grantgraph.search.paging import (
    DEFAULT_PAGE_SIZE,
    get_page,
    select_fields,
    resolve_sort_key,
)


def search_projects(
    records: DataFrame,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    offset: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
    sort_field: str = "appl_id",
    sort_order: str = "asc",
    cursor: str | None = None,
    **criteria: Any,
) -> DataFrame:
    """Return one page of the records that match ``criteria``, with their ``position`` and the selected fields.

    See ``search.criteria.PROJECT_FILTERS`` and ``PROJECT_OPTIONS`` for the supported criteria, and ``paging.get_page``
    for ``cursor``.
    """
    fields = select_fields(records.columns, include, exclude)
    matches, order = get_matches_and_order(records, criteria, sort_field, sort_order)
    return get_page(matches, order, offset, limit, cursor).select(
        "position", *fields, *(["cursor"] if cursor else [])
    )


def get_matches_and_order(
    records: DataFrame,
    criteria: Criteria,
    sort_field: str = "appl_id",
    sort_order: str = "asc",
) -> tuple[DataFrame, list[SortKey]]:
    """Return the matching records and their total order: ``score`` if relevance is used, the sort field, then ID."""
    order = [
        resolve_sort_key(records.columns, sort_field, sort_order),
        SortKey("appl_id"),
    ]
    if criteria.get("use_relevance"):
        return score_projects(records, criteria), [
            SortKey("score", descending=True),
            *order,
        ]
    return matching_projects(records, criteria), order


def rank_by_relevance(records: DataFrame, **criteria: Any) -> DataFrame:
    """Return all matches with their ``score`` (the number of requested values matched) and ``position``."""
    matches, order = get_matches_and_order(records, {**criteria, "use_relevance": True})
    return with_position(matches.select("appl_id", "score"), to_sort_columns(order))


def run_searches(
    records: DataFrame, searches: Mapping[str, Criteria], *columns: str
) -> DataFrame:
    """Run named searches in one scan, unpaginated. Return ``search``, ``appl_id`` and any extra SQL ``columns``."""
    matched_names = F.array(
        *(
            F.when(build_project_filter(criteria), name)
            for name, criteria in searches.items()
        )
    )
    candidates = records.filter(
        reduce(operator.or_, map(pushable_filter, searches.values()), F.lit(False))
    )
    exploded = candidates.select(
        F.explode(matched_names).alias("search"), "appl_id", *map(F.expr, columns)
    )
    return exploded.filter("search IS NOT NULL")


def search_by_entity(records: Records, query: str, tagger: Tagger) -> DataFrame:
    """Return the applications that mention every entity in a free-text query, by any of its synonyms.

    ``tagger`` must be built from ``Lexicon.entities``.
    """
    spark = records.projects.sparkSession
    tagged_query = tagger.tag(
        spark.range(1).withColumn("query", F.lit(query)), ["query"], ["entity_id"]
    )
    entity_ids = tagged_query.selectExpr(
        "array_distinct(array_compact(query.entity_id))"
    ).collect()[0][0]

    unpivot_expr = "stack(2, true, title_annotations, false, abstract_annotations) AS (in_title, mentions)"
    return (
        records.tagged(tagger, ["entity_id"], "project_title")
        .selectExpr("application_id", "project_title", unpivot_expr)
        .selectExpr("application_id", "project_title", "in_title", "inline(mentions)")
        .filter(F.col("entity_id").isin(entity_ids))
        .groupBy("application_id", "project_title")
        .agg(
            F.expr("count(*) n_mentions"),
            F.expr("any(in_title) in_title"),
            F.expr("collect_set(entity_id) found"),
        )
        .filter(f"size(found) = {len(entity_ids)}")
        .drop("found")
    )
