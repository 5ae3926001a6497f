"""Entity co-occurrence analysis. ``entity_sets`` is the output of ``annotation.entities.entity_sets``."""

from fractions import Fraction
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.annotation.entities import explode_entity_sets
from grantgraph.operators.communities import find_communities
from grantgraph.operators.components import connected_components
from grantgraph.operators.lineage import store, store_with_count
from grantgraph.operators.pagerank import pagerank
from grantgraph.operators.pairs import find_frequent_pairs
from grantgraph.operators.skew import skew_join, tiled_join
from grantgraph.session import run_concurrently

MIN_SHARED_PROJECTS = 5


def compute_cooccurrence(
    entity_sets: DataFrame, min_projects: int = MIN_SHARED_PROJECTS
) -> DataFrame:
    """Return entity pairs in at least ``min_projects`` applications, with their ``lift`` (observed / expected)."""
    entity_sets, n_total = store_with_count(entity_sets)
    return _count_entity_pairs(entity_sets, min_projects).selectExpr(
        "*", f"double(n_projects) * {n_total} / (double(n_a) * n_b) AS lift"
    )


def find_frequent_entity_pairs(
    entity_sets: DataFrame, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return entity pairs that occur in at least a ``min_support`` fraction of all applications.

    Few entities can be that frequent, so exact counting is as cheap as using a sketch.
    """
    entity_sets, n_total = store_with_count(entity_sets)
    pairs = _count_entity_pairs(entity_sets, max(ceil(min_support * n_total), 1))
    return pairs.selectExpr(
        "entity_a", "entity_b", "n_projects", f"{n_total}L AS n_total"
    )


def find_indirect_links(
    entity_sets: DataFrame,
    source: str,
    min_lift: int = 2,
    min_projects: int = MIN_SHARED_PROJECTS,
) -> DataFrame:
    """Find entities associated with ``source`` not directly but through a common neighbour (a bridge).

    Associated entities co-occur with at least ``min_lift``. Only pairs containing the source or a bridge are counted.
    """
    entity_sets, n_total = store_with_count(entity_sets)
    links = explode_entity_sets(entity_sets)
    totals = store(links.groupBy("entity_id").agg(F.expr("count(*) AS n")))
    is_source = F.col("entity_id") == source

    def build_association_predicate(n_shared: str, n_other: str) -> str:
        lift_threshold = f"{min_lift} * CAST(n AS DECIMAL(19)) * {n_other}"
        return f"{n_shared} >= {min_projects} AND CAST({n_shared} AS DECIMAL(19)) * {n_total} >= {lift_threshold}"

    direct = store(
        explode_entity_sets(entity_sets.filter(F.array_contains("entities", source)))
        .groupBy("entity_id")
        .agg(F.expr("count(*) AS n_direct"))
        .join(totals.filter(~is_source), "entity_id")
        .withColumn("n_source", totals.filter(is_source).select("n").scalar())
        .withColumn(
            "is_partner", F.expr(build_association_predicate("n_direct", "n_source"))
        )
    )
    bridges = direct.filter("is_partner").selectExpr(
        "entity_id", "n AS n_bridge", "n_direct AS to_source"
    )
    bridge_links = skew_join(links, bridges, "entity_id").withColumnRenamed(
        "entity_id", "bridge"
    )
    candidates = (
        totals.filter(~is_source)
        .filter(f"n >= {min_projects}")
        .join(bridges, "entity_id", "left_anti")
    )
    return (
        tiled_join(
            bridge_links, skew_join(links, candidates, "entity_id"), "application_id"
        )
        .groupBy("entity_id", "n", "bridge", "n_bridge", "to_source")
        .count()
        .filter(build_association_predicate("count", "n_bridge"))
        .withColumn("support", F.least("count", "to_source"))
        .groupBy("entity_id")
        .agg(
            F.expr("count(*) AS n_bridges"),
            F.expr("sum(support) AS support"),
            F.expr("min_by(bridge, struct(-support, bridge)) AS best_bridge"),
        )
        .join(direct, "entity_id", "left")
        .selectExpr(
            "entity_id",
            "coalesce(n_direct, 0) AS n_direct",
            "n_bridges",
            "support",
            "best_bridge",
        )
    )


def score_related_entities(entity_sets: DataFrame, source: str) -> DataFrame:
    """Score entities reachable from ``source`` using personalized PageRank on the application-entity graph."""
    entity_sets = store(
        entity_sets.groupBy("entities").agg(
            F.expr("min(application_id) AS stand_in"), F.expr("count(*) AS copies")
        )
    )
    edges = explode_entity_sets(entity_sets).selectExpr(
        "entity_id AS left", "string(stand_in) AS right", "copies"
    )
    star_edges = entity_sets.selectExpr(
        "entities[0] AS a", "explode(entities) AS b"
    ).distinct()
    # Distant entities can score below any tolerance, so reachability comes from connected components instead.
    scores, components = run_concurrently(
        entity_sets.sparkSession,
        [
            partial(pagerank, edges, source=source),
            partial(connected_components, star_edges),
        ],
    )
    source_component = (
        components.filter(F.col("node") == source).select("component").scalar()
    )
    reachable = scores.filter("is_left").join(
        components.filter(F.col("component") == source_component), "node", "left_semi"
    )
    total_score = scores.filter("is_left").select(F.sum("score")).scalar()
    return reachable.select(
        F.expr("node AS entity_id"), (F.col("score") / total_score).alias("score")
    )


def detect_entity_communities(
    entity_sets: DataFrame, min_projects: int = MIN_SHARED_PROJECTS
) -> DataFrame:
    """Detect connected communities in the co-occurrence graph, weighted by the number of shared applications."""
    edges = _count_entity_pairs(store(entity_sets), min_projects).selectExpr(
        "entity_a AS a", "entity_b AS b", "n_projects AS weight"
    )
    return find_communities(edges).toDF(
        "entity_id", "strength", "community", "community_size"
    )


def _count_entity_pairs(entity_sets: DataFrame, min_projects: int) -> DataFrame:
    pairs = find_frequent_pairs(
        entity_sets.selectExpr("application_id AS group", "explode(entities) AS item"),
        min_projects,
    )
    return pairs.selectExpr(
        "a AS entity_a", "b AS entity_b", "n_shared AS n_projects", "n_a", "n_b"
    )
