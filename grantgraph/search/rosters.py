"""Bulk search by the investigators, organizations and cities of a set of awards."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.parsing import investigator_ids, parse_investigator_names
from grantgraph.operators.lineage import store
from grantgraph.search.criteria import PROJECT_FILTERS, ListCriterion
from grantgraph.session import run_concurrently


def build_criteria_tables(projects: DataFrame) -> dict[str, DataFrame]:
    """Build DataFrames of the projects' investigators, organizations and cities, keyed by search criterion.

    Each can be passed directly to a project search. Empty strings are dropped, as they are a substring of every name.
    """
    roster = store(projects.select("pi_ids", "pi_names", "org_name", "org_city"))
    investigators = roster.select(F.explode(parse_investigator_names("pi_names")))
    organizations, cities = (
        roster.select(name).filter(f"{name} != ''") for name in ("org_name", "org_city")
    )
    return {
        "pi_profile_ids": roster.select(F.explode(investigator_ids("pi_ids"))),
        "pi_names": investigators,
        "po_names": investigators,
        "org_names": organizations,
        "org_names_exact_match": organizations,
        "org_cities": cities,
    }


def matches_by_value(
    records: DataFrame, criteria: Mapping[str, DataFrame | Iterable]
) -> DataFrame:
    """Run one search per criterion and return the ``criterion``, ``list_value`` and ``appl_id`` of each match.

    Values are cast to strings, and lowercased for case-insensitive criteria. The result has no duplicates.
    """
    if invalid := sorted(
        name
        for name in criteria
        if not isinstance(PROJECT_FILTERS.get(name), ListCriterion)
    ):
        raise ValueError(f"Not a criterion that takes a list: {', '.join(invalid)}")

    def search(name: str) -> DataFrame:
        matches = PROJECT_FILTERS[name].matched_values(
            records, criteria[name], "appl_id"
        )
        return matches.selectExpr(
            f"'{name}' AS criterion",
            "string(list_value) AS list_value",
            "owner AS appl_id",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            records.sparkSession, (partial(search, name) for name in criteria)
        ),
    )
