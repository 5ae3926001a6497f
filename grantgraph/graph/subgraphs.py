"""Extract the subgraph around selected projects from a loaded graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.identifiers import (
    EDGE_TYPES,
    ENTITY,
    PATENT,
    PROJECT,
    PUBLICATION,
    TRIAL,
)
from grantgraph.graph.files import RawGraph
from grantgraph.graph.model import Graph
from grantgraph.operators.lineage import store
from grantgraph.operators.skew import SizedTable


def projects_linked_to(node_id: str) -> Callable[[Graph], DataFrame]:
    """Return a selector for the projects with an edge to the given node, such as an entity."""

    def select_projects(graph: Graph) -> DataFrame:
        linked_ids = (
            graph.hops().filter(F.col("dst") == node_id).selectExpr("src AS id")
        )
        return graph.nodes_among(linked_ids).filter(F.col("label") == PROJECT)

    return select_projects


def projects_of_institute(institute_code: str) -> Callable[[Graph], DataFrame]:
    """Return a selector for the projects administered by the given institute."""
    return lambda graph: graph.nodes.filter(
        (F.col("label") == PROJECT) & (F.col("administering_ic") == institute_code)
    )


def extract_subgraph(graph: Graph, seeds: DataFrame) -> Graph:
    """Return the subgraph of nodes whose ``id`` is in ``seeds``, their outgoing edges and the destination nodes."""
    seeds = SizedTable.of(seeds.select("id"))
    edges = store(
        seeds.join_to(graph.hops().withColumnRenamed("src", "id"), "id", "left_semi")
    )
    nodes = store(graph.nodes_among(seeds.rows.union(edges.select("dst")).distinct()))
    return Graph(nodes, edges.selectExpr("id AS src", "dst", "type"))


def as_raw_graph(graph: Graph) -> RawGraph:
    """Split a graph into the seven raw tables. Loading them reproduces the graph with no skipped rows."""

    def select_nodes(label: str, name_col: str = "name") -> DataFrame:
        return graph.nodes.filter(F.col("label") == label).withColumnRenamed(
            "name", name_col
        )

    is_entity_edge = F.col("type") == EDGE_TYPES[ENTITY]
    return {
        "bio_entity_nodes": select_nodes(ENTITY),
        "research_project_nodes": select_nodes(PROJECT, "title"),
        "patent_nodes": select_nodes(PATENT),
        "clinical_trial_nodes": select_nodes(TRIAL, "study"),
        "publication_nodes": select_nodes(PUBLICATION),
        "project_entity_edges": graph.hops().filter(is_entity_edge),
        "patent_trial_publink_project_edges": graph.hops().filter(~is_entity_edge),
    }
