"""Incrementally build publication nodes and edges from a stream of publication links."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.functions.identifiers import PUBLICATION, node_id
from grantgraph.graph.build import link_edges, outcome_links, publication_nodes
from grantgraph.graph.load import EDGE_SCHEMA
from grantgraph.operators.lineage import cached, store
from grantgraph.operators.skew import skew_join
from grantgraph.schemas import TABLE_SCHEMAS, STRING, build_struct
from grantgraph.session import run_concurrently
from grantgraph.sources.batch_tables import AppendOnlyTable, UpsertTable
from grantgraph.streaming.jobs import StreamJob

_LINK_COUNTS_SCHEMA = "pmid BIGINT, project_number STRING, n_links BIGINT, n_edges BIGINT, n_projects BIGINT, first_year INT"


class PublicationGraph(StreamJob):
    """Inserts each publication into ``nodes`` once, appends ``edges``, and writes unmatched links to ``unlinked``.

    ``projects`` is a static DataFrame with one row per application.
    """

    def __init__(self, spark: SparkSession, root: str, projects: DataFrame):
        super().__init__(spark, root)
        valid_projects = projects.dropna(subset=["project_title", "core_project_num"])
        self.applications = store(
            valid_projects.select("application_id", "core_project_num")
        )
        self.nodes = UpsertTable(
            spark,
            f"{root}/nodes",
            "id STRING, label STRING",
            merge=lambda unique_nodes: unique_nodes,
        )
        self.edges = AppendOnlyTable(spark, f"{root}/edges", EDGE_SCHEMA)
        self.unlinked = AppendOnlyTable(
            spark,
            f"{root}/unlinked",
            build_struct(TABLE_SCHEMAS["publinks"], reason=STRING),
        )
        self.link_counts = UpsertTable(
            spark, f"{root}/link_counts", _LINK_COUNTS_SCHEMA, _sum_link_counts
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        application_counts = (
            self.applications.groupBy("core_project_num")
            .count()
            .toDF("project_number", "n_projects")
        )
        with cached(
            skew_join(batch, application_counts, "project_number", "left").fillna(
                0, "n_projects"
            )
        ) as links:
            links_with_pmid = links.filter("pmid IS NOT NULL")
            nodes = publication_nodes(links_with_pmid).distinct()
            # Semi-join the stored nodes against the batch first, so a small batch does not shuffle the stored table.
            existing_nodes = self.nodes.read(before=batch_id).join(
                nodes, "id", "left_semi"
            )
            reason_expr = (
                "if(pmid IS NULL, 'missing_pmid', 'no_titled_application') AS reason"
            )
            unlinked = links.filter("pmid IS NULL OR n_projects = 0").selectExpr(
                *batch.columns, reason_expr
            )
            counts = links_with_pmid.selectExpr(
                "*", "1L AS n_links", "n_projects AS n_edges", "file_year AS first_year"
            )
            writes = [
                (self.nodes, nodes.join(existing_nodes, "id", "left_anti")),
                (
                    self.edges,
                    link_edges(self.applications, outcome_links(links_with_pmid)),
                ),
                (self.unlinked, unlinked),
                (self.link_counts, counts),
            ]
            run_concurrently(
                self.spark, (partial(table.add, df, batch_id) for table, df in writes)
            )

    def result(self) -> DataFrame:
        """Return the link, edge and application counts and the first year for each publication.

        Each application belongs to one core project, so summing across core projects does not double count.
        """
        totals = (
            self.link_counts.read()
            .groupBy("pmid")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_links", "n_edges", "n_projects")
                ),
                F.expr("min(first_year) AS first_year"),
            )
        )
        return totals.select(
            node_id(PUBLICATION, "pmid").alias("id"), *totals.columns[1:]
        )


def _sum_link_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("pmid", "project_number").agg(
        F.expr("sum(n_links) AS n_links"),
        F.expr("sum(n_edges) AS n_edges"),
        F.expr("max(n_projects) AS n_projects"),
        F.expr("min(first_year) AS first_year"),
    )
