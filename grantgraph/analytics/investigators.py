"""Investigator portfolios and collaboration network analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.analytics.outcomes import CORE_PROJECT_COL
from grantgraph.functions.parsing import investigator_ids
from grantgraph.operators.coreness import compute_core_numbers
from grantgraph.operators.lineage import store
from grantgraph.operators.pairs import count_triangles
from grantgraph.operators.reach import count_reachable_items
from grantgraph.operators.skew import tiled_join


def investigator_portfolios(projects: DataFrame, publinks: DataFrame) -> DataFrame:
    """Summarize each investigator's awards, equal share of award costs, and distinct project publications."""
    pi_projects = (
        projects.withColumn("team", investigator_ids("pi_ids"))
        .selectExpr(
            CORE_PROJECT_COL,
            "fy",
            "try_divide(coalesce(total_cost, 0), size(team)) AS share",
            "explode(team) AS pi_id",
        )
        .groupBy("pi_id", CORE_PROJECT_COL)
        .agg(
            F.expr("count(*) n"),
            F.expr("min(fy) first_fy"),
            F.expr("max(fy) last_fy"),
            F.expr("sum(share) share"),
        )
    )
    funding = pi_projects.groupBy("pi_id").agg(
        F.expr("sum(n) AS n_applications"),
        F.expr(f"count({CORE_PROJECT_COL}) AS n_core_projects"),
        F.expr("min(first_fy) AS first_fy"),
        F.expr("max(last_fy) AS last_fy"),
        F.expr("sum(share) AS shared_cost"),
    )
    links = publinks.withColumnRenamed("project_number", CORE_PROJECT_COL)
    publication_counts = count_reachable_items(
        pi_projects.select("pi_id", CORE_PROJECT_COL), links, CORE_PROJECT_COL, "pmid"
    )
    joined = funding.join(publication_counts, "pi_id", "left")
    return joined.selectExpr(*funding.columns, "coalesce(n_items, 0) AS n_publications")


def count_collaborations(projects: DataFrame) -> DataFrame:
    """Return collaborating investigator pairs ``a < b`` with their shared application count and first fiscal year.

    Applications are pre-aggregated by team, so each team's pairs are generated only once.
    """
    teams = (
        projects.groupBy(F.sort_array(investigator_ids("pi_ids")).alias("team"))
        .agg(
            F.expr("min(application_id) AS team_id"),
            F.expr("count(*) AS n"),
            F.expr("min(fy) AS fy"),
        )
        .filter("size(team) > 1")
    )
    members = store(teams.selectExpr("team_id", "n", "fy", "explode(team) AS a"))
    pairs = tiled_join(
        members, members.selectExpr("team_id", "a AS b"), "team_id"
    ).filter("a < b")
    return pairs.groupBy("a", "b").agg(
        F.expr("sum(n) AS n_applications"), F.expr("min(fy) AS first_fy")
    )


def build_collaboration_network(projects: DataFrame) -> DataFrame:
    """Return collaboration edges with ``n_common``, the number of other investigators who work with both."""
    pairs = store(count_collaborations(projects))
    return pairs.join(
        count_triangles(pairs.select("a", "b")), ["a", "b"], "left"
    ).selectExpr(
        "a AS pi_a",
        "b AS pi_b",
        "n_applications",
        "first_fy",
        "coalesce(n_triangles, 0) AS n_common",
    )


def compute_investigator_core_numbers(projects: DataFrame) -> DataFrame:
    """Compute each investigator's degree and k-core number in the collaboration network."""
    investigators = projects.select(
        F.explode(investigator_ids("pi_ids")).alias("pi_id")
    ).distinct()
    core_numbers = compute_core_numbers(
        count_collaborations(projects).select("a", "b")
    ).toDF("pi_id", "n_collaborators", "core_number")
    return investigators.join(core_numbers, "pi_id", "left").fillna(0)
