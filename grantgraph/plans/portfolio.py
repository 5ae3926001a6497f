"""Reports on funding, outcomes, organizations and investigators."""

from pyspark.sql import DataFrame, SparkSession

from grantgraph.analytics import funding, investigators, organizations, outcomes
from grantgraph.ingest.current import select_project_attributes
from grantgraph.plans.warehouse import Warehouse
from grantgraph.sources.folders import new_scratch_folder
from grantgraph.sources.tables import publish_tables


def institute_publication_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the publications linked to each institute's projects, by fiscal year."""
    warehouse = Warehouse(spark, data_dir)
    return outcomes.institute_publication_counts(
        warehouse.projects, warehouse["publinks"]
    )


def approx_institute_publications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a compact summary per institute and year, and roll them up to estimate distinct publication counts."""
    warehouse = Warehouse(spark, data_dir)
    summaries = outcomes.build_institute_summaries(
        warehouse.projects, warehouse["publinks"]
    )
    tables = publish_tables(
        spark,
        output_dir or new_scratch_folder(spark, "summaries"),
        {"summaries": summaries},
    )
    return outcomes.roll_up_summaries(tables["summaries"])


def funding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate awards by institute, fiscal year and activity, with subtotals."""
    return funding.funding_rollup(Warehouse(spark, data_dir).projects)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate award amount quantiles by activity and fiscal year."""
    return funding.estimate_cost_quantiles(Warehouse(spark, data_dir).projects)


def funding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core project's continuous funding periods and the gaps between them."""
    return funding.funding_spells(
        select_project_attributes(Warehouse(spark, data_dir).projects)
    )


def core_project_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each core project's cost, publications, patents and trials."""
    warehouse = Warehouse(spark, data_dir)
    return outcomes.core_project_outcomes(warehouse.projects, warehouse.links)


def publication_cost_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publication's cost as its allocated share of the costs of its linked projects."""
    warehouse = Warehouse(spark, data_dir)
    return funding.allocate_publication_costs(warehouse.projects, warehouse["publinks"])


def publication_award_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the award in effect as of each publication, and the years since the project was first funded."""
    warehouse = Warehouse(spark, data_dir)
    return funding.attribute_publications_to_awards(
        warehouse.projects, warehouse["publinks"]
    )


def cofunded_project_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of core projects that co-fund multiple publications."""
    warehouse = Warehouse(spark, data_dir)
    return outcomes.find_cofunded_pairs(warehouse.projects, warehouse["publinks"])


def research_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of core projects linked by shared publications, patents and trials."""
    warehouse = Warehouse(spark, data_dir)
    return outcomes.find_research_components(warehouse.projects, warehouse.links)


def organization_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funded organizations by total funding, and include their project outcomes."""
    warehouse = Warehouse(spark, data_dir)
    return organizations.organization_scorecard(warehouse.projects, warehouse.links)


def resolve_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each organization to a canonical key and name across name changes and mergers."""
    return organizations.resolve_organizations(
        Warehouse(spark, data_dir)["project_records"]
    )


def investigator_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each investigator's awards, funding share and publications."""
    warehouse = Warehouse(spark, data_dir)
    return investigators.investigator_portfolios(
        warehouse.projects, warehouse["publinks"]
    )


def investigator_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of investigators who share awards, and count their common collaborators."""
    return investigators.build_collaboration_network(
        Warehouse(spark, data_dir).projects
    )


def investigator_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investigator's k-core number in the collaboration network."""
    return investigators.compute_investigator_core_numbers(
        Warehouse(spark, data_dir).projects
    )
