"""The loaded graph model and general-purpose graph queries."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.identifiers import (
    ID_PREFIXES,
    PROJECT,
    label_from_node_id,
    node_id,
)
from grantgraph.graph import build, load
from grantgraph.graph.files import RawGraph
from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import top_rows
from grantgraph.operators.skew import repartition_by_row_count, skew_join
from grantgraph.operators.twins import MergedGraph, merge_equivalent_nodes

_CORE_PROJECT_COL = "core_project_num"
_PATH_ORDER = ("src", "type", "dst")


class Graph:
    """``nodes`` with unique ids, and one row of ``edges`` per ``src, dst, type``, with ``n_edges`` parallel edges."""

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self.nodes = nodes
        self._each_edge = edges

    @cached_property
    def edges(self) -> DataFrame:
        """Distinct edges with their counts. Few edges are parallel, so repartition first to bound task size."""
        edge_rows = self._each_edge
        return count_parallel_edges(
            repartition_by_row_count(edge_rows, edge_rows.count(), *edge_rows.columns)
        )

    def nodes_among(self, ids: DataFrame) -> DataFrame:
        """Return the nodes whose ``id`` is in ``ids``."""
        return self.nodes.join(ids, "id", "left_semi")

    def labels(self) -> DataFrame:
        """Return the ``id`` and ``label`` of every node."""
        return self.nodes.select("id", "label")

    def labelled(self, df: DataFrame) -> DataFrame:
        """Replace the ``node`` column with leading ``id`` and ``label`` columns. Expects one row per node."""
        return self.labels().join(df.withColumnRenamed("node", "id"), "id")

    def hops(self, limit: int | None = None) -> DataFrame:
        """Return ``src, type, dst`` per edge, including parallel edges. Rows past ``limit`` may be omitted."""
        return self._each_edge.select(*_PATH_ORDER)

    def end_counts(self) -> DataFrame:
        """Count incident edges (``n_edges``), including parallel edges, for each node ``id`` that has any."""
        # Aggregate each endpoint column separately to avoid building an array per edge.
        src_ids = self.hops().select("src")
        dst_ids = self.hops().filter("NOT dst <=> src").select("dst")
        counts = count_parallel_edges(src_ids.toDF("id")).union(
            count_parallel_edges(dst_ids.toDF("id"))
        )
        return counts.groupBy("id").agg(F.sum("n_edges").alias("n_edges"))

    def edge_counts(self) -> DataFrame:
        """Return every node with its incident edge count (``n_edges``), including parallel edges."""
        return self.nodes.join(self.end_counts(), "id", "left").fillna(0, "n_edges")

    def neighbours(self) -> DataFrame:
        """Return each distinct ``node, neighbour`` pair, ignoring edge direction, with the ``n_edges`` between them."""
        symmetric_edges = self.edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (node, neighbour)", "n_edges"
        )
        return symmetric_edges.groupBy("node", "neighbour").agg(
            F.sum("n_edges").alias("n_edges")
        )

    def degrees(self) -> DataFrame:
        """Return each node's ``degree`` (distinct neighbours) and ``n_ends`` (incident edge endpoints)."""
        counts = (
            self.neighbours()
            .groupBy("node")
            .agg(F.count("*"), F.sum("n_edges"))
            .toDF("id", "degree", "n_ends")
        )
        return self.labels().join(counts, "id", "left").fillna(0)

    @cached_property
    def is_two_sided(self) -> bool:
        """Whether sources and destinations form a bipartition, i.e. no node is both a ``src`` and a ``dst``."""
        return (
            self.edges.select("src")
            .distinct()
            .intersect(self.edges.select("dst").distinct())
            .isEmpty()
        )

    def twins(self, apart: str | None = None) -> MergedGraph:
        """Materialize the distinct edges, merging destination nodes with identical neighbours, except ``apart``."""
        pairs = self.edges.selectExpr("src AS left", "dst AS right").distinct()
        if not self.is_two_sided:
            return MergedGraph(
                store(pairs.selectExpr("*", "1L AS copies")),
                pairs.toDF("node", "stand_in").limit(0),
            )
        merged = merge_equivalent_nodes(pairs, apart)
        return MergedGraph(store(merged.edges), merged.members)


class DerivedGraph(Graph):
    """A graph computed directly from its ``sources``. Requires that each id's prefix determines its label.

    The graph is then bipartite between projects and all other nodes, and an edge is dangling only if its
    project has no title or its ``dst`` is null. All applications of a core project share the same outcomes,
    so most queries run before the fan-out join from links to applications, or skip that join.
    """

    is_two_sided = True

    def __init__(self, sources: build.GraphSources):
        self.sources = sources
        self.titled = sources.projects.filter("project_title IS NOT NULL").select(
            "application_id", _CORE_PROJECT_COL
        )
        self.outcome_links = count_parallel_edges(
            sources.links.filter("dst IS NOT NULL")
        )
        self.entity_edges = count_parallel_edges(
            sources.entity_edges.filter("dst IS NOT NULL")
        )

    @cached_property
    def nodes(self) -> DataFrame:
        return load.deduplicate_nodes_by_id(
            load.union_nodes(self.sources.node_tables())
        )

    @cached_property
    def edges(self) -> DataFrame:
        return self.entity_edges.unionByName(
            build.link_edges(self.titled, self.outcome_links)
        )

    def nodes_among(self, ids: DataFrame) -> DataFrame:
        return load.deduplicate_nodes_by_id(
            load.union_nodes(self.sources.node_tables()).join(ids, "id", "left_semi")
        )

    def labels(self) -> DataFrame:
        dst_ids = (
            self.sources.links.select("dst")
            .union(self.sources.entity_edges.select("dst"))
            .dropna()
            .distinct()
        )
        return self.labelled(
            dst_ids.union(self.titled.select(node_id(PROJECT, "application_id"))).toDF(
                "node"
            )
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        return df.select(
            F.expr("node AS id"),
            label_from_node_id("node").alias("label"),
            *df.drop("node").columns,
        )

    def hops(self, limit: int | None = None) -> DataFrame:
        projects = self.titled
        links = self.sources.links.filter("dst IS NOT NULL")
        if limit is not None:
            linked_projects = skew_join(
                projects,
                links.select(_CORE_PROJECT_COL).distinct(),
                _CORE_PROJECT_COL,
                "left_semi",
            )
            projects = store(
                top_rows(
                    linked_projects, [], [node_id(PROJECT, "application_id")], limit
                )
            )
            links = links.join(projects, _CORE_PROJECT_COL, "left_semi")
        outcome_edges = build.link_edges(projects, links, most_projects=limit)
        return (
            self.sources.entity_edges.dropna()
            .unionByName(outcome_edges)
            .select(*_PATH_ORDER)
        )

    def degrees(self) -> DataFrame:
        core_link_counts = self.outcome_links.groupBy(_CORE_PROJECT_COL).agg(
            F.expr("count(*) AS n"), F.expr("sum(n_edges) AS n_edges")
        )
        projects = skew_join(self.titled, core_link_counts, _CORE_PROJECT_COL, "left")
        outcomes = skew_join(
            self.outcome_links,
            self.titled.groupBy(_CORE_PROJECT_COL).count(),
            _CORE_PROJECT_COL,
            "left",
        )
        partial_degrees = (
            self.entity_edges.selectExpr(
                "explode(array(src, dst)) AS node", "1L AS degree", "n_edges AS n_ends"
            )
            .union(projects.select(node_id(PROJECT, "application_id"), "n", "n_edges"))
            .union(outcomes.selectExpr("dst", "count", "count * n_edges"))
        )
        return self.labelled(
            partial_degrees.fillna(0)
            .groupBy("node")
            .sum()
            .toDF(*partial_degrees.columns)
        )

    def twins(self, apart: str | None = None) -> MergedGraph:
        projects = store(self.titled)
        valid_links = skew_join(
            self.outcome_links,
            projects.select(_CORE_PROJECT_COL).distinct(),
            _CORE_PROJECT_COL,
            "left_semi",
        )
        merged_outcomes = merge_equivalent_nodes(
            valid_links.selectExpr(f"{_CORE_PROJECT_COL} AS left", "dst AS right"),
            apart,
        )
        outcome_edges = build.link_edges(
            projects, merged_outcomes.edges.toDF(_CORE_PROJECT_COL, "dst", "copies")
        )
        # Each set is bounded by the lexicon size and keeps a project's edges adjacent, which improves compression.
        entity_sets = self.sources.entity_edges.groupBy("src").agg(
            F.expr("collect_set(dst) AS entities")
        )
        edges = outcome_edges.union(
            entity_sets.selectExpr("src", "explode(entities)", "1L")
        ).toDF("left", "right", "copies")
        return MergedGraph(store(edges), merged_outcomes.members)


def count_parallel_edges(df: DataFrame) -> DataFrame:
    """Group identical rows and count them as ``n_edges``."""
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS n_edges"))


def load_graph(raw_graph: RawGraph) -> Graph:
    """Load a raw graph without publishing it, keeping the first node per id and dropping dangling edges."""
    nodes = load.deduplicate_nodes_by_id(load.union_nodes(raw_graph))
    return Graph(nodes, load.filter_valid_edges(load.union_edges(raw_graph), nodes))


def derive_graph(sources: build.GraphSources) -> Graph:
    """Derive the graph directly, falling back to a full build and load if a vocabulary shares a label's prefix."""
    reserved_prefixes = [prefix.split(":")[0] for prefix in ID_PREFIXES.values()]
    if sources.prefixes.filter(
        F.substring_index("prefix", ":", 1).isin(reserved_prefixes)
    ).isEmpty():
        return DerivedGraph(sources)
    return load_graph(build.build_graph(sources))


def get_one_hop_paths(graph: Graph, limit: int | None = None) -> DataFrame:
    """Return one-hop paths with the label and name of both nodes; parallel edges are separate paths.

    With a ``limit``, return only the first paths ordered by ``src, type, dst``, with a 1-based ``position``.
    The limit is applied before joining to the nodes.
    """
    if limit is None:
        hops, nodes = graph.hops(), graph.nodes
    else:
        top_hops = top_rows(graph.hops(limit), [], _PATH_ORDER, limit)
        hops = store(top_hops.selectExpr("int(rank) AS position", *_PATH_ORDER))
        endpoint_ids = hops.selectExpr("explode(array(src, dst)) AS id")
        nodes = store(graph.nodes_among(endpoint_ids).select("id", "label", "name"))

    position_cols = hops.drop(*_PATH_ORDER).columns
    for side in ("src", "dst"):
        hops = skew_join(
            hops,
            nodes.select("id", "label", "name").toDF(
                side, f"{side}_label", f"{side}_name"
            ),
            side,
        )
    return hops.select(
        *position_cols,
        "src",
        "src_label",
        "src_name",
        "type",
        "dst",
        "dst_label",
        "dst_name",
    )


def compute_degree_distribution(graph: Graph) -> DataFrame:
    """Count nodes and their incident edge endpoints by label and degree (number of distinct neighbours)."""
    grouped = graph.degrees().groupBy("label", "degree")
    return grouped.agg(
        F.expr("count(*) AS n_nodes"), F.expr("sum(n_ends) AS n_edge_ends")
    )
