"""Reports on the entities that projects study.

Each job tags the corpus unless ``annotations_dir`` points to annotations saved by an earlier job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.analytics import associations, entities, overlap
from grantgraph.graph.build import build_entity_nodes, outcome_links, term_edges
from grantgraph.operators.lineage import store
from grantgraph.plans.graph import DEFAULT_ENTITY
from grantgraph.plans.warehouse import Warehouse


def entity_funding_by_year(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Aggregate funding by entity and fiscal year, both in full and without double counting."""
    return entities.aggregate_entity_funding(
        Warehouse(spark, data_dir, annotations_dir).entity_sets("fy", "total_cost")
    )


def emerging_entities(
    spark: SparkSession,
    data_dir: str,
    last_fy: int = 2025,
    annotations_dir: str | None = None,
) -> DataFrame:
    """Return the 100 entities whose share of projects grew most in the five years up to ``last_fy``."""
    return entities.emerging_entities(
        Warehouse(spark, data_dir, annotations_dir).entity_sets("fy"), last_fy
    )


def institute_entity_profile(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Return the ten entities most specific to each institute, with their graph node names."""
    data = Warehouse(spark, data_dir, annotations_dir)
    terms = store(data.terms)
    prefixes = data["curie_prefixes"]
    links = (
        term_edges(terms, prefixes)
        .selectExpr("application_id", "dst AS entity_id")
        .dropna()
        .distinct()
    )
    names = (
        build_entity_nodes(terms, prefixes)
        .groupBy("id")
        .agg(F.expr("nullif(min(name), '')"))
        .toDF("entity_id", "name")
    )
    return entities.build_institute_profiles(
        links.join(data.projects, "application_id"), names
    )


def entity_outcome_reach(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Count the patents and trials linked to each entity through the projects that study it."""
    data = Warehouse(spark, data_dir, annotations_dir)
    links = outcome_links(patents=data.patents, trials=data.trials)
    return entities.entity_outcome_reach(
        data.entity_sets("core_project_num"), links
    ).drop("n_publications")


def approx_entity_publication_reach(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct publications linked to each entity."""
    data = Warehouse(spark, data_dir, annotations_dir)
    return entities.estimate_entity_publications(
        data.entity_sets("core_project_num"), data["publinks"]
    )


def entity_cooccurrence(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Return the entity pairs that co-occur in projects, and how much more often they do than expected by chance."""
    return associations.compute_cooccurrence(
        Warehouse(spark, data_dir, annotations_dir).entity_sets()
    )


def approx_frequent_entity_pairs(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Find the entity pairs that occur in at least 0.5% of all projects."""
    return associations.find_frequent_entity_pairs(
        Warehouse(spark, data_dir, annotations_dir).entity_sets()
    )


def indirect_entity_links(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_ENTITY,
    annotations_dir: str | None = None,
) -> DataFrame:
    """Find entities that share strongly associated neighbours with ``source`` but have no strong direct link to it."""
    return associations.find_indirect_links(
        Warehouse(spark, data_dir, annotations_dir).entity_sets(), source
    )


def related_entities(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_ENTITY,
    annotations_dir: str | None = None,
) -> DataFrame:
    """Score entities by their proximity to ``source`` over all paths through shared projects."""
    return associations.score_related_entities(
        Warehouse(spark, data_dir, annotations_dir).entity_sets(), source
    )


def entity_communities(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Detect communities (research themes) in the entity co-occurrence network."""
    return associations.detect_entity_communities(
        Warehouse(spark, data_dir, annotations_dir).entity_sets()
    )


def similar_projects(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Find potentially overlapping awards: applications from different core projects with near-identical entity sets."""
    return overlap.find_similar_projects(
        Warehouse(spark, data_dir, annotations_dir).entity_sets("core_project_num")
    )


def approx_nearest_projects(
    spark: SparkSession, data_dir: str, annotations_dir: str | None = None
) -> DataFrame:
    """Find each application's five approximate nearest neighbours from other core projects."""
    return overlap.approx_nearest_projects(
        Warehouse(spark, data_dir, annotations_dir).entity_sets("core_project_num")
    )
