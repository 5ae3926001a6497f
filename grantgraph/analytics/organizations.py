"""Scorecards and entity resolution for funded organizations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.analytics.outcomes import (
    CORE_PROJECT_COL,
    OUTCOME_COUNTS,
    count_outcomes_by_owner,
)
from grantgraph.functions.text import normalize_name
from grantgraph.operators.components import connected_components
from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import with_preceding_total
from grantgraph.operators.skew import skew_join

# Organization identifier fields in a search record.
IDENTIFIERS = ("duns", "uei", "ipf")


def organization_scorecard(projects: DataFrame, links: DataFrame) -> DataFrame:
    """Summarize each organization's awards, funding and distinct outcomes, ranked by funding; ties share a rank."""
    org_projects = store(
        projects.withColumn("organization", normalize_name("org_name"))
        .dropna(subset="organization")
        .groupBy("organization", CORE_PROJECT_COL)
        .agg(F.expr("count(*) AS n"), F.expr("sum(total_cost) AS cost"))
    )
    funding = org_projects.groupBy("organization").agg(
        F.expr("sum(n) AS n_applications"),
        F.expr(f"count({CORE_PROJECT_COL}) AS n_core_projects"),
        F.expr("coalesce(sum(cost), 0) AS total_cost"),
    )
    ranks = with_preceding_total(
        funding.groupBy("total_cost").count(),
        "ahead",
        F.col("count"),
        [F.desc("total_cost")],
    )
    outcomes = count_outcomes_by_owner(
        org_projects.select("organization", CORE_PROJECT_COL), links
    )
    scorecard = skew_join(
        funding.join(outcomes, "organization", "left").fillna(0), ranks, "total_cost"
    )
    return scorecard.selectExpr(
        *funding.columns, *OUTCOME_COUNTS, "ahead + 1 AS cost_rank"
    )


def resolve_organizations(records: DataFrame) -> DataFrame:
    """Cluster search records connected by shared organization identifiers, and pick a canonical name per cluster.

    Connected components are computed over identifiers, which are far fewer than the records.
    """
    id_exprs = ", ".join(
        f"concat('{id_type}:', nullif(organization.{id_type}, ''))"
        for id_type in IDENTIFIERS
    )
    records_with_ids = records.selectExpr(
        "appl_id", "organization.name", f"array_compact(array({id_exprs})) AS ids"
    )
    components = connected_components(
        records_with_ids.selectExpr("get(ids, 0) AS a", "explode(ids) AS b").distinct()
    )

    nodes = records_with_ids.selectExpr(
        "appl_id", "name", "coalesce(get(ids, 0), concat('record:', appl_id)) AS node"
    )
    members = skew_join(nodes, components, "node", "left").selectExpr(
        "appl_id", "name", "coalesce(component, node) AS component"
    )
    organizations = (
        members.groupBy("component", "name")
        .agg(F.expr("count(*) AS n"), F.expr("min(appl_id) AS first_id"))
        .groupBy("component")
        .agg(
            F.expr("min(first_id) AS org_key"),
            F.expr("sum(n) AS n_records"),
            F.expr("min_by(name, struct(name IS NULL, -n, name)) AS org_name"),
        )
    )
    return skew_join(members, organizations, "component").select(
        "appl_id", "org_key", "n_records", "org_name"
    )
