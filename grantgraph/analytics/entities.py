"""Funding, trends and outcomes by entity. ``entity_sets`` is the output of ``annotation.entities.entity_sets``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.analytics.outcomes import (
    CORE_PROJECT_COL,
    count_outcomes_by_owner,
    build_publication_sketches,
)
from grantgraph.annotation.entities import explode_entity_sets
from grantgraph.functions.numbers import exact_ratio
from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import top_rows
from grantgraph.operators.skew import skew_join


def aggregate_entity_funding(entity_sets: DataFrame) -> DataFrame:
    """Sum ``total_cost`` by entity and ``fy``, both in full and split evenly among each application's entities."""
    cost_shares = explode_entity_sets(
        entity_sets.withColumn("share", F.expr("total_cost / size(entities)"))
    )
    return cost_shares.groupBy("entity_id", "fy").agg(
        F.expr("count(*) AS n_projects"),
        F.expr("sum(total_cost) AS total_cost"),
        F.expr("sum(share) AS shared_cost"),
    )


def emerging_entities(
    entity_sets: DataFrame,
    last_fy: int,
    years: int = 5,
    min_recent: int = 5,
    n: int = 100,
) -> DataFrame:
    """Return the top ``n`` entities by growth in application share across two consecutive periods up to ``last_fy``.

    Add-one smoothing keeps growth finite for entities with no earlier applications.
    """
    both_periods = entity_sets.filter(
        f"fy BETWEEN {last_fy - 2 * years + 1} AND {last_fy}"
    )
    # Append a null sentinel entity to every application to count the total applications in each period.
    explode_with_sentinel = "explode(array_append(entities, NULL)) AS entity_id"
    counts = store(
        both_periods.selectExpr(
            f"fy > {last_fy - years} AS is_recent", explode_with_sentinel
        )
        .groupBy("entity_id")
        .agg(
            F.expr("count_if(is_recent) AS n_recent"),
            F.expr("count_if(NOT is_recent) AS n_earlier"),
        )
    )
    ratio = F.expr("(n_recent + 1) / (n_earlier + 1)")
    overall_ratio = counts.filter("entity_id IS NULL").select(ratio).scalar()
    order = [
        F.desc(exact_ratio("n_recent + 1", "n_earlier + 1")),
        F.desc("n_recent"),
        "entity_id",
    ]
    top_entities = top_rows(
        counts.filter(f"entity_id IS NOT NULL AND n_recent >= {min_recent}"),
        [],
        order,
        n,
    )
    return top_entities.select(
        "entity_id",
        "rank",
        "n_recent",
        "n_earlier",
        (ratio / overall_ratio).alias("growth"),
    )


def build_institute_profiles(
    links: DataFrame, entity_names: DataFrame, min_projects: int = 5, n: int = 10
) -> DataFrame:
    """Return the top ``n`` entities per institute, ranked by the institute's share of the entity's applications.

    ``links`` has one row per application and ``entity_id`` with the ``administering_ic``, and ``entity_names`` has one
    ``name`` per entity.
    """
    counts = (
        links.dropna(subset="administering_ic")
        .groupBy("administering_ic", "entity_id")
        .count()
    )
    totals = counts.groupBy("entity_id").agg(F.sum("count").alias("total"))
    candidates = skew_join(
        counts.filter(f"count >= {min_projects}"), totals, "entity_id"
    )
    order = [F.desc(exact_ratio("count", "total")), F.desc("count"), "entity_id"]
    return skew_join(
        top_rows(candidates, ["administering_ic"], order, n), entity_names, "entity_id"
    ).selectExpr(
        "administering_ic",
        "entity_id",
        "rank",
        "name",
        "count AS n_projects",
        "count / total AS share",
    )


def entity_outcome_reach(entity_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Count each entity's applications, applications with any ``outcome_links``, and distinct outcomes."""
    entity_projects = store(
        explode_entity_sets(entity_sets).groupBy("entity_id", CORE_PROJECT_COL).count()
    )
    projects_with_outcomes = (
        links.dropna().selectExpr(CORE_PROJECT_COL, "true AS has_outcome").distinct()
    )
    application_counts = (
        skew_join(entity_projects, projects_with_outcomes, CORE_PROJECT_COL, "left")
        .groupBy("entity_id")
        .agg(
            F.expr("sum(count) AS n_projects"),
            F.expr("sum(if(has_outcome, count, 0)) AS n_projects_with_outcome"),
        )
    )
    return application_counts.join(
        count_outcomes_by_owner(entity_projects.drop("count"), links),
        "entity_id",
        "left",
    ).fillna(0)


def estimate_entity_publications(
    entity_sets: DataFrame, publinks: DataFrame
) -> DataFrame:
    """Count each entity's core projects and estimate their distinct publications by merging HLL sketches."""
    entity_projects = (
        explode_entity_sets(entity_sets)
        .select("entity_id", CORE_PROJECT_COL)
        .distinct()
    )
    return (
        skew_join(
            entity_projects,
            build_publication_sketches(publinks),
            CORE_PROJECT_COL,
            "left",
        )
        .groupBy("entity_id")
        .agg(
            F.expr(f"count({CORE_PROJECT_COL}) AS n_core_projects"),
            F.expr(
                "coalesce(hll_sketch_estimate(hll_union_agg(sketch, true)), 0) AS n_publications"
            ),
        )
    )
