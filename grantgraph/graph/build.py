"""Build the nodes and edges of the raw graph. The source of every edge is a project."""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.annotation.lexicon import normalize_curies
from grantgraph.functions.identifiers import (
    EDGE_TYPES,
    ENTITY,
    PATENT,
    PROJECT,
    PUBLICATION,
    TRIAL,
    node_id,
)
from grantgraph.functions.text import flatten_newlines
from grantgraph.graph.files import (
    EDGE_FILES,
    PROJECT_PROPERTIES,
    RawGraph,
    get_source_column_names,
)
from grantgraph.operators.skew import fan_out_join, ensure_parallelism
from grantgraph.sources.folders import list_input_files


def project_nodes(projects: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Build one node per application in the annotation ``records``, with null properties if not in ``projects``.

    Without ``records``, use the applications that have a title, since those are the ones that get a record.
    """
    if records is None:
        annotated = projects.filter("project_title IS NOT NULL")
    else:
        annotated = (
            records.select("application_id")
            .distinct()
            .join(projects, "application_id", "left")
        )
    properties = annotated.withColumnsRenamed(
        {"project_title": "title", "fy": "fiscal_year"}
    )
    nodes = _as_nodes(properties, PROJECT, "application_id")
    return nodes.select(
        "id", "label", *PROJECT_PROPERTIES.names, *get_source_column_names(projects)
    )


def build_entity_nodes(terms: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Build one node per ``raw_curie``, named from the last record. Different raw CURIEs may normalize to one id."""
    latest_name = F.expr("max(struct(application_id, record_no, name)).name AS name")
    entity_names = (
        terms.dropna(subset="raw_curie").groupBy("raw_curie").agg(latest_name)
    )
    normalized = normalize_curies(entity_names, "raw_curie", prefixes)
    return normalized.selectExpr(
        "raw_curie", "curie AS id", f"'{ENTITY}' AS label", "name"
    )


def patent_nodes(patents: DataFrame) -> DataFrame:
    """Build one node per distinct patent id and title, replacing line breaks in the title with spaces."""
    return deduplicate_nodes(
        _as_nodes(patents, PATENT, "patent_id").withColumn(
            "name", flatten_newlines("patent_title")
        )
    )


def build_trial_nodes(trials: DataFrame) -> DataFrame:
    """Build one node per distinct trial id and title."""
    return deduplicate_nodes(
        _as_nodes(trials, TRIAL, "nct_id").withColumnRenamed("study", "name")
    )


def publication_nodes(publinks: DataFrame) -> DataFrame:
    """Build one node per link row. Duplicates are removed on import."""
    return _as_nodes(publinks, PUBLICATION, "pmid").select("id", "label")


def deduplicate_nodes(nodes: DataFrame) -> DataFrame:
    """Deduplicate nodes by id, label and name, keeping the first row's ``load_order`` and source columns."""
    source_aggs = (
        F.min_by(name, "load_order").alias(name)
        for name in get_source_column_names(nodes)
    )
    return nodes.groupBy("id", "label", "name").agg(
        F.min("load_order").alias("load_order"), *source_aggs
    )


def term_edges(terms: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add project-to-entity edge columns to the record terms. ``dst`` is null for an unknown vocabulary."""
    return normalize_curies(
        terms.dropna(subset="raw_curie"), "raw_curie", prefixes
    ).select(
        *terms.columns,
        node_id(PROJECT, "application_id").alias("src"),
        F.expr("curie AS dst"),
        F.lit(EDGE_TYPES[ENTITY]).alias("type"),
    )


def outcome_links(
    publinks: DataFrame | None = None,
    patents: DataFrame | None = None,
    trials: DataFrame | None = None,
) -> DataFrame:
    """The rows of the given link tables in one shape: ``core_project_num``, the outcome ``dst``, and edge ``type``."""
    sources = (
        (publinks, PUBLICATION, "pmid", "project_number"),
        (patents, PATENT, "patent_id", "project_id"),
        (trials, TRIAL, "nct_id", "core_project_number"),
    )
    normalized_links = (
        table.select(
            project_col, node_id(label, id_col), F.lit(EDGE_TYPES[label])
        ).toDF("core_project_num", "dst", "type")
        for table, label, id_col, project_col in sources
        if table is not None
    )
    return reduce(DataFrame.union, normalized_links)


def link_edges(
    projects: DataFrame, links: DataFrame, most_projects: int | None = None
) -> DataFrame:
    """Build an edge from every application of a core project to each of that project's ``outcome_links``.

    Passing ``most_projects``, an upper bound on the row count of ``projects``, can avoid an extra scan.
    """
    applications = projects.select(
        "core_project_num", node_id(PROJECT, "application_id").alias("src")
    )
    edges = fan_out_join(
        ensure_parallelism(links),
        applications,
        "core_project_num",
        most_right=most_projects,
    )
    return edges.select("src", *links.drop("core_project_num").columns)


def core_project_applications(projects: DataFrame) -> DataFrame:
    """Collect each core project's application ids into a sorted array. Other jobs use a join instead of this array."""
    return (
        projects.filter("core_project_num IS NOT NULL")
        .groupBy("core_project_num")
        .agg(
            F.expr("sort_array(collect_list(application_id)) AS application_ids"),
            F.expr("count(*) AS n_applications"),
            F.expr("max(application_id) AS latest_application_id"),
        )
    )


@dataclass(frozen=True)
class GraphSources:
    """Input tables for building a graph.

    ``terms``, the output of ``extract_record_terms``, feeds three tables, so it should be cached or materialized.
    """

    projects: DataFrame
    publinks: DataFrame
    patents: DataFrame
    trials: DataFrame
    terms: DataFrame
    prefixes: DataFrame

    @cached_property
    def links(self) -> DataFrame:
        """The ``outcome_links`` of all three link tables."""
        return outcome_links(self.publinks, self.patents, self.trials)

    @cached_property
    def entity_edges(self) -> DataFrame:
        """The raw edges from projects to entities."""
        return term_edges(self.terms, self.prefixes).select("src", "dst", "type")

    @cached_property
    def possible_ends(self) -> DataFrame:
        """A superset of all edge endpoint ``id`` values, computed before links fan out to applications."""
        link_endpoints = self.projects.select(node_id(PROJECT, "application_id")).union(
            self.links.select("dst")
        )
        return self.entity_edges.selectExpr("explode(array(src, dst)) AS id").union(
            link_endpoints
        )

    def node_tables(self) -> RawGraph:
        """Build the five node tables."""
        return {
            "bio_entity_nodes": build_entity_nodes(self.terms, self.prefixes).drop(
                "raw_curie"
            ),
            "research_project_nodes": project_nodes(self.projects, self.terms),
            "patent_nodes": patent_nodes(self.patents),
            "clinical_trial_nodes": build_trial_nodes(self.trials).withColumnRenamed(
                "name", "study"
            ),
            "publication_nodes": publication_nodes(self.publinks),
        }


def build_graph(sources: GraphSources) -> RawGraph:
    """Build the seven tables of the raw graph."""
    return {
        **sources.node_tables(),
        "project_entity_edges": sources.entity_edges,
        "patent_trial_publink_project_edges": link_edges(
            sources.projects, sources.links
        ),
    }


def describe_graph(graph: RawGraph) -> DataFrame:
    """Count each table's rows, null ids (``dst`` for edges), and distinct keys among the remaining rows.

    Keys are compared by a 128-bit hash to avoid shuffling or grouping strings.
    """

    def hash_keys(file_no: int, name: str) -> DataFrame:
        key_cols = ("dst", "src", "type") if name in EDGE_FILES else ("id",)
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = ", ".join(f"{column}, isnull({column})" for column in key_cols)
        hash_exprs = (
            f"xxhash64({seed}, {hash_inputs}) AS half{seed}" for seed in (0, 1)
        )
        return graph[name].selectExpr(
            f"{file_no} AS file_no", f"{key_cols[0]} IS NOT NULL AS has_id", *hash_exprs
        )

    hashed_keys = reduce(DataFrame.union, starmap(hash_keys, enumerate(graph)))
    # Part files have a bounded row count, so one partition per file also bounds the rows per task.
    n_partitions = max(
        hashed_keys.sparkSession.sparkContext.defaultParallelism,
        len(list_input_files(hashed_keys)),
    )
    key_counts = (
        hashed_keys.repartition(n_partitions, "half0")
        .groupBy(*hashed_keys.columns)
        .count()
    )
    file_names = F.lit(list(graph))
    zero_counts = key_counts.sparkSession.range(1).select(
        F.explode(file_names), F.lit(False), F.lit(0)
    )
    return (
        key_counts.select(
            file_names[F.col("file_no")].alias("file_name"), "has_id", "count"
        )
        .union(zero_counts)
        .groupBy("file_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(has_id, 0, count)) AS n_null_ids"),
            F.expr("count_if(has_id) AS n_distinct"),
        )
    )


def _as_nodes(df: DataFrame, label: str, source_id_col: str) -> DataFrame:
    return df.withColumns({"id": node_id(label, source_id_col), "label": F.lit(label)})
