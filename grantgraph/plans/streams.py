"""Jobs that read the tables of a data folder as streams of part files.

Each job processes the available files and returns the current state. A later run with the same ``output_dir``
processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from grantgraph.plans.warehouse import Warehouse
from grantgraph.sources.folders import new_scratch_folder
from grantgraph.streaming.archives import ArchiveIngest
from grantgraph.streaming.entities import EntityCounts
from grantgraph.streaming.projects import AbstractMatching, ProjectUpserts
from grantgraph.streaming.publications import PublicationGraph
from grantgraph.streaming.responses import ExtractionHealth, SearchRecordUpserts


def stream_ingest_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kind: str = "publink",
    force: bool = False,
) -> DataFrame:
    """Ingest each yearly archive of the given ``kind`` once as it arrives. Set ``force`` to reprocess all of them."""
    job = ArchiveIngest(
        spark, output_dir or new_scratch_folder(spark, "archives"), kind, force
    )
    return job.catch_up(Warehouse(spark, data_dir).stream("export_files"))


def stream_project_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected rows as they arrive to maintain the current row for each application."""
    job = ProjectUpserts(spark, output_dir or new_scratch_folder(spark, "projects"))
    return job.catch_up(Warehouse(spark, data_dir).stream("projects")).select(
        "application_id",
        "file_year",
        "row_no",
        "core_project_num",
        "project_title",
        "fy",
        "total_cost",
        "n_versions",
    )


def stream_match_abstracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match projects and abstracts from two streams, and report which applications are still unmatched."""
    warehouse = Warehouse(spark, data_dir)
    job = AbstractMatching(spark, output_dir or new_scratch_folder(spark, "matches"))
    return job.catch_up(
        job.both_sides(warehouse.stream("projects"), warehouse.stream("abstracts"))
    )


def stream_entity_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Annotate abstracts as they arrive, and maintain running entity counts by file year."""
    warehouse = Warehouse(spark, data_dir)
    job = EntityCounts(
        spark,
        output_dir or new_scratch_folder(spark, "entities"),
        warehouse.lexicon,
        warehouse["curie_prefixes"],
    )
    return job.catch_up(warehouse.stream("abstracts"))


def stream_publication_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally add publication nodes and edges as links arrive, and return their counts per publication."""
    warehouse = Warehouse(spark, data_dir)
    job = PublicationGraph(
        spark,
        output_dir or new_scratch_folder(spark, "publications"),
        warehouse.projects,
    )
    return job.catch_up(warehouse.stream("publinks"))


def stream_search_record_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert results from incoming responses into a replica of the search records."""
    warehouse = Warehouse(spark, data_dir)
    job = SearchRecordUpserts(
        spark,
        output_dir or new_scratch_folder(spark, "records"),
        warehouse["project_records"],
    )
    return job.catch_up(warehouse.stream("search_calls")).selectExpr(
        "appl_id",
        "last_call_id",
        "project_title",
        "award_amount",
        "organization.name AS org_name",
        "cong_dist",
    )


def stream_extraction_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor a running extraction with daily counts of calls, failures and fetched records."""
    job = ExtractionHealth(spark, output_dir or new_scratch_folder(spark, "health"))
    return job.catch_up(Warehouse(spark, data_dir).stream("search_calls"))
