"""Whole-graph algorithms. They treat the loaded graph as undirected and count parallel edges once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.graph.model import Graph
from grantgraph.operators.embeddings import DIMENSIONS, PASSES, node_vectors
from grantgraph.operators.lineage import store
from grantgraph.operators.pagerank import pagerank
from grantgraph.operators.skew import skew_join
from grantgraph.operators.traversal import shortest_paths


def compute_node_pagerank(graph: Graph, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of every node with at least one edge. The scores sum to one."""
    if graph.is_two_sided:
        compressed = graph.twins()
        return graph.labelled(
            compressed.expand(
                pagerank(compressed.edges, damping=damping).drop("is_left")
            )
        )
    # The bipartite double cover has a copy of every node on each side, so each copy gets half of the node's score.
    bipartite_edges = store(
        graph.neighbours().selectExpr(
            "node AS left", "neighbour AS right", "1L AS copies"
        )
    )
    return graph.labelled(
        pagerank(bipartite_edges, damping=damping)
        .filter("is_left")
        .selectExpr("node", "2 * score AS score")
    )


def find_shortest_paths(graph: Graph, source: str) -> DataFrame:
    """Return each node reachable from ``source``, with its shortest-path length ``hops`` and predecessor ``via``."""
    compressed = graph.twins(apart=source)
    directed_edges = (
        compressed.edges.select("left", "right")
        .union(compressed.edges.select("right", "left"))
        .toDF("node", "neighbour")
    )
    if directed_edges.filter(F.col("node") == source).isEmpty():
        return (
            graph.labels()
            .filter(F.col("id") == source)
            .selectExpr("*", "0 AS hops", "string(NULL) AS via")
        )
    return graph.labelled(compressed.expand(shortest_paths(directed_edges, source)))


def compute_node_embeddings(
    graph: Graph, dimensions: int = DIMENSIONS, passes: int = PASSES
) -> DataFrame:
    """Compute an ``embedding`` for every node: a unit vector, or a zero vector for isolated nodes."""
    compressed = graph.twins()
    vectors = node_vectors(compressed.edges, dimensions, passes).withColumnRenamed(
        "node", "stand_in"
    )
    # Map nodes to their representatives first to avoid shuffling duplicated vectors.
    nodes = graph.labels().join(
        compressed.members.withColumnRenamed("node", "id"), "id", "left"
    )
    embedded_nodes = skew_join(
        nodes.withColumn("stand_in", F.coalesce("stand_in", "id")),
        vectors,
        "stand_in",
        "left",
    )
    return embedded_nodes.selectExpr(
        "id",
        "label",
        f"coalesce(embedding, array_repeat(0F, {dimensions})) AS embedding",
    )
