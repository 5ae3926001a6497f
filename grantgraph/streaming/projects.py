"""Streaming jobs that upsert projects and match them to abstracts. Export records may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.schemas import LONG, TABLE_SCHEMAS, build_struct
from grantgraph.sources.batch_tables import UpsertTable
from grantgraph.streaming.jobs import StreamJob

_MATCHES_SCHEMA = """application_id BIGINT, project STRUCT<file_year: INT, row_no: BIGINT, project_title: STRING>,
              abstract STRUCT<file_year: INT, row_no: BIGINT>, n_abstracts BIGINT"""


class ProjectUpserts(StreamJob):
    """Upserts the entire latest record for each application, and counts all of its records as ``n_versions``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = build_struct(TABLE_SCHEMAS["projects"], n_versions=LONG)
        self.projects = UpsertTable(
            spark, f"{root}/projects", schema, _get_latest_projects
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.projects.add(batch.selectExpr("*", "1L AS n_versions"), batch_id)

    def result(self) -> DataFrame:
        return self.projects.read()


class AbstractMatching(StreamJob):
    """Tracks which applications have a title and an abstract. Its input is the union built by ``both_sides``.

    A stream-stream join would need a bound on the delay between the two streams, and would keep every record in
    its state. Upserting keeps one small row per application.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.matches = UpsertTable(
            spark, f"{root}/matches", _MATCHES_SCHEMA, _merge_match_state
        )

    @staticmethod
    def both_sides(projects: DataFrame, abstracts: DataFrame) -> DataFrame:
        """Union the project records and the abstracts with non-null text into one stream."""
        project_updates = projects.selectExpr(
            "application_id", "struct(file_year, row_no, project_title) AS project"
        )
        abstract_updates = abstracts.filter("abstract_text IS NOT NULL").selectExpr(
            "application_id",
            "struct(file_year, row_no) AS abstract",
            "1L AS n_abstracts",
        )
        return project_updates.unionByName(abstract_updates, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.matches.add(batch, batch_id)

    def result(self) -> DataFrame:
        status = """CASE WHEN project IS NULL THEN 'no_project' WHEN project.project_title IS NULL THEN 'untitled'
                         WHEN n_abstracts = 0 THEN 'no_abstract' ELSE 'ready' END AS status"""
        return self.matches.read().selectExpr(
            "application_id",
            status,
            "project.project_title",
            "n_abstracts",
            "abstract.row_no AS newest_abstract_row",
        )


def _get_latest_projects(lines: DataFrame) -> DataFrame:
    payload = F.struct(*lines.drop("application_id", "n_versions").columns)
    merged = lines.groupBy("application_id").agg(
        F.max_by(payload, F.struct("file_year", "row_no")).alias("line"),
        F.expr("sum(n_versions) AS n_versions"),
    )
    return merged.select("application_id", "line.*", "n_versions")


def _merge_match_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy("application_id").agg(
        F.expr("max(project) AS project"),
        F.expr("max(abstract) AS abstract"),
        F.expr("coalesce(sum(n_abstracts), 0) AS n_abstracts"),
    )
