"""Jobs that build, load and query the property graph.

Queries build the graph from the data directory unless ``graph_dir`` points to one loaded by an earlier job.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from grantgraph import stages
from grantgraph.graph import algorithms, build, load, model, subgraphs
from grantgraph.graph.files import NODE_FILES, read_graph, write_graph
from grantgraph.graph.refresh import PublicationEdges
from grantgraph.operators.embeddings import PASSES
from grantgraph.plans.warehouse import Warehouse
from grantgraph.session import run_concurrently
from grantgraph.sources.folders import VersionedOutput, new_scratch_folder

# Default source entity for graph searches.
DEFAULT_ENTITY = "chmx:3"


def project_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ResearchProject nodes with their properties."""
    return build.project_nodes(Warehouse(spark, data_dir).projects)


def entity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the BioEntity nodes for all entities mentioned by at least one project."""
    data = Warehouse(spark, data_dir)
    return build.build_entity_nodes(data.terms, data["curie_prefixes"])


def outcome_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Patent, ClinicalTrial and Publication nodes, including those not linked to a known project."""
    data = Warehouse(spark, data_dir)
    named_nodes = (
        build.patent_nodes(data.patents)
        .union(build.build_trial_nodes(data.trials))
        .drop("load_order")
    )
    return named_nodes.unionByName(
        build.publication_nodes(data["publinks"]), allowMissingColumns=True
    )


def term_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge from each annotation record to each term that its mentions are grounded to."""
    data = Warehouse(spark, data_dir)
    return build.term_edges(data.terms, data["curie_prefixes"])


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an edge from each application to every publication, patent and trial linked to its core project."""
    data = Warehouse(spark, data_dir)
    return build.link_edges(data.projects, data.links)


def core_project_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the applications for each core project."""
    return build.core_project_applications(Warehouse(spark, data_dir).projects)


def build_graph_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the stored tables, build the seven import files from them, and return summary counts per file."""
    data = Warehouse(spark, data_dir)
    output_root = output_dir or new_scratch_folder(spark, "graph")
    stages.stage_tables(
        data.exports(), data.abstracts, data.lexicon, f"{output_root}/staged"
    )
    stages.build_graph_files(
        spark,
        f"{output_root}/staged",
        f"{output_root}/graph_files",
        data["curie_prefixes"],
    )
    return build.describe_graph(read_graph(spark, f"{output_root}/graph_files"))


def load_graph_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five node files and import them into one table with unique ids."""
    output_root = output_dir or new_scratch_folder(spark, "graph")
    write_graph(
        spark,
        Warehouse(spark, data_dir).graph_sources().node_tables(),
        f"{output_root}/node_files",
    )
    with VersionedOutput(spark, f"{output_root}/nodes").publish() as version_dir:
        nodes = load.load_nodes(
            read_graph(spark, f"{output_root}/node_files", list(NODE_FILES)),
            version_dir,
        )
    return nodes.select("id", "label", "name", "fiscal_year", "total_cost")


def load_graph_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all graph files and import them, dropping dangling edges and counting parallel edges."""
    output_root = output_dir or new_scratch_folder(spark, "graph")
    write_graph(
        spark,
        build.build_graph(Warehouse(spark, data_dir).graph_sources()),
        f"{output_root}/graph_files",
    )
    return stages.load_graph_files(
        spark, f"{output_root}/graph_files", f"{output_root}/graph"
    ).edges


def exports_to_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run or resume the pipeline from downloaded exports to loaded graph, and return the edges with their counts."""
    data = Warehouse(spark, data_dir)
    output_root = output_dir or new_scratch_folder(spark, "graph")
    return stages.exports_to_graph(
        spark, data["export_files"], output_root, data.lexicon, data["curie_prefixes"]
    ).edges


def graph_with_source_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline preserving all columns, and return the loaded nodes with their source record values."""
    data = Warehouse(spark, data_dir)
    output_root = output_dir or new_scratch_folder(spark, "graph")
    lexicon_args = data.lexicon, data["curie_prefixes"]
    loaded_graph = stages.exports_to_graph(
        spark, data["export_files"], output_root, *lexicon_args, all_columns=True
    )
    return loaded_graph.edge_counts().select(
        "id", "label", "name", "source_columns", "n_edges"
    )


def refresh_publication_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2025
) -> DataFrame:
    """Snapshot the publication edges from before ``year``, apply that year's files, and return the changes."""
    data = Warehouse(spark, data_dir)
    edges = PublicationEdges(
        spark, output_dir or new_scratch_folder(spark, "publication-edges")
    )
    edges.create(data.lines("projects"), data["publinks"], year - 1)
    return edges.refresh(data.lines("projects"), data["publinks"], year)


def export_subgraphs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entity: str = DEFAULT_ENTITY,
    institute: str = "KA",
    graph_dir: str | None = None,
) -> DataFrame:
    """Export the subgraphs for one topic and one institute, and return their nodes with retained and cut edge counts."""
    output_root = output_dir or new_scratch_folder(spark, "subgraphs")
    if graph_dir is None:
        graph_dir, sources = (
            f"{output_root}/graph",
            Warehouse(spark, data_dir).graph_sources(),
        )
        stages.save_graph(
            spark, build.build_graph(sources), graph_dir, sources.possible_ends
        )
    selectors = {
        "topic": subgraphs.projects_linked_to(entity),
        "institute": subgraphs.projects_of_institute(institute),
    }

    def export(name: str) -> DataFrame:
        subgraph = stages.export_subgraph(
            spark, graph_dir, selectors[name], f"{output_root}/{name}"
        )
        return subgraph.edge_counts().selectExpr(
            f"'{name}' AS part", "id", "label", "name", "n_edges"
        )

    subgraph_nodes = reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(export, name) for name in selectors)),
    )
    total_edge_counts = (
        stages.read_loaded_graph(spark, graph_dir)
        .end_counts()
        .selectExpr("id", "n_edges AS n_loaded")
    )
    return subgraph_nodes.join(total_edge_counts, "id", "left").selectExpr(
        *subgraph_nodes.columns, "coalesce(n_loaded, 0) - n_edges AS n_cut"
    )


def one_hop_paths(
    spark: SparkSession, data_dir: str, limit: int = 25, graph_dir: str | None = None
) -> DataFrame:
    """Preview the loaded graph by returning its first ``limit`` edges with their source and destination nodes."""
    return model.get_one_hop_paths(
        Warehouse(spark, data_dir, graph_dir=graph_dir).graph(), limit
    )


def graph_degree_distribution(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Compute the degree distribution for each node label."""
    return model.compute_degree_distribution(
        Warehouse(spark, data_dir, graph_dir=graph_dir).graph()
    )


def graph_pagerank(
    spark: SparkSession, data_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Compute PageRank for every project, entity and outcome in the full graph."""
    return algorithms.compute_node_pagerank(
        Warehouse(spark, data_dir, graph_dir=graph_dir).graph()
    )


def hops_from_entity(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_ENTITY,
    graph_dir: str | None = None,
) -> DataFrame:
    """Find a shortest path from ``source`` to every reachable node."""
    return algorithms.find_shortest_paths(
        Warehouse(spark, data_dir, graph_dir=graph_dir).graph(), source
    )


def graph_node_embeddings(
    spark: SparkSession,
    data_dir: str,
    passes: int = PASSES,
    graph_dir: str | None = None,
) -> DataFrame:
    """Compute an embedding for every node, for use in similarity search and downstream models."""
    return algorithms.compute_node_embeddings(
        Warehouse(spark, data_dir, graph_dir=graph_dir).graph(), passes=passes
    )
