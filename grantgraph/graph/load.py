"""Load the raw graph by deduplicating nodes on id and dropping dangling edges."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from grantgraph.functions.identifiers import ENTITY
from grantgraph.graph.files import (
    EDGE_FILES,
    NODE_FILES,
    PROJECT_PROPERTIES,
    RawGraph,
    get_source_column_names,
)
from grantgraph.operators.membership import mark_members
from grantgraph.operators.ranking import first_rows
from grantgraph.operators.skew import BROADCAST_ROWS
from grantgraph.schemas import STRING, build_struct, texts
from grantgraph.sources.tables import write_split_tables, write_table

# Each node file's name column is normalized to ``name`` in the loaded graph.
_NAME_COLUMNS = {"title": "name", "study": "name"}
# Deduplication keeps the first row per id in this order. Entities have no natural order, so they sort by name.
_DEDUP_ORDER = ("file_no", f"if(label = '{ENTITY}', name, NULL)", "load_order")

NODE_SCHEMA = build_struct(
    texts("id", "label", "name"),
    **{f.name: f.dataType for f in PROJECT_PROPERTIES if f.name != "title"},
)
EDGE_SCHEMA = texts("src", "dst", "type")


def union_nodes(graph: RawGraph) -> DataFrame:
    """Union the node tables, adding ``file_no`` (source table index) and ``n_rows`` (source rows represented).

    Empty properties become null. If any nodes have ``source_columns``, the others get an empty array.
    """
    tables = (
        graph[name]
        .withColumnsRenamed(_NAME_COLUMNS)
        .withColumn("file_no", F.lit(file_no))
        for file_no, name in enumerate(NODE_FILES)
    )
    node_rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    property_exprs = [
        f"nullif({f.name}, '') AS {f.name}" if f.dataType == STRING else f.name
        for f in NODE_SCHEMA.fields[2:]
    ]
    property_exprs += [
        f"coalesce({name}, array()) AS {name}"
        for name in get_source_column_names(node_rows)
    ]
    n_rows_expr = (
        "coalesce(n_rows, 1) AS n_rows"
        if "n_rows" in node_rows.columns
        else "1L AS n_rows"
    )
    return node_rows.selectExpr(
        "id", "label", *property_exprs, "file_no", "load_order", n_rows_expr
    )


def union_edges(graph: RawGraph) -> DataFrame:
    """Union the edge tables."""
    return reduce(DataFrame.unionByName, (graph[name] for name in EDGE_FILES))


def deduplicate_nodes_by_id(node_rows: DataFrame) -> DataFrame:
    """Keep the first ``union_nodes`` row for each non-null id. All labels share one id space."""
    deduplicated = first_rows(
        node_rows.filter("id IS NOT NULL"), ["id"], list(map(F.expr, _DEDUP_ORDER))
    )
    return deduplicated.select(*NODE_SCHEMA.names, *get_source_column_names(node_rows))


def flag_dangling_edges(
    edges: DataFrame,
    nodes: DataFrame,
    broadcast_rows: int = BROADCAST_ROWS,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Add ``missing_end``: null if both endpoints exist in ``nodes``, otherwise ``src``, ``dst`` or ``both``.

    Edges far outnumber their distinct endpoints, and few endpoints are missing, so only the endpoints are joined
    to the nodes and the edges are flagged during the scan. To save a pass over the edges, supply ``ends``, a
    DataFrame whose ``id`` column includes every endpoint.
    """
    if ends is None:
        ends = edges.selectExpr("explode(array(src, dst)) AS id")
    missing_ids = ends.dropna().distinct().join(nodes, "id", "left_anti")
    marked = mark_members(
        edges, missing_ids, {"lacks_src": "src", "lacks_dst": "dst"}, broadcast_rows
    )
    flagged = marked.selectExpr(
        "*",
        *(
            f"{side} IS NOT NULL AND NOT lacks_{side} AS has_{side}"
            for side in ("src", "dst")
        ),
    )
    missing_end_expr = "CASE WHEN has_src AND has_dst THEN NULL WHEN has_dst THEN 'src' WHEN has_src THEN 'dst' ELSE 'both' END"
    return flagged.selectExpr(*edges.columns, f"{missing_end_expr} AS missing_end")


def filter_valid_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges whose endpoints both exist in ``nodes``, including parallel edges."""
    return (
        flag_dangling_edges(edges, nodes)
        .filter("missing_end IS NULL")
        .drop("missing_end")
    )


def load_nodes(graph: RawGraph, output_dir: str) -> DataFrame:
    """Write the ``nodes`` and ``skipped_nodes`` tables to ``output_dir`` and return the nodes.

    A single aggregation picks the same row per id as ``deduplicate_nodes_by_id`` and records the id's row count
    (``n_rows``) and source ``files``.
    """
    source_files = F.filter(
        F.lit(list(NODE_FILES)), lambda _, file_no: F.getbit("file_bits", file_no) == 1
    )
    # Publications have one row per link, so pre-aggregate them before the sort that carries all node properties.
    publications = (
        graph["publication_nodes"]
        .groupBy("id", "label")
        .agg(F.expr("count(*) AS n_rows"))
    )
    node_rows = union_nodes({**graph, "publication_nodes": publications})
    columns = [*NODE_SCHEMA.names, *get_source_column_names(node_rows)]
    nodes_by_id = (
        node_rows.groupBy("id")
        .agg(
            F.expr(
                f"min_by(struct({', '.join(columns[1:])}), struct({', '.join(_DEDUP_ORDER)})) AS first"
            ),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("bit_or(shiftleft(1, file_no)) AS file_bits"),
        )
        .select("id", "first.*", "n_rows", source_files.alias("files"))
    )
    null_id_metrics = Observation()
    metric_exprs = (
        "max(if(id IS NULL, n_rows, NULL)) n_rows",
        "max(if(id IS NULL, array_join(files, ' '), NULL)) files",
    )
    nodes = write_table(
        nodes_by_id.observe(null_id_metrics, *map(F.expr, metric_exprs)).filter(
            "id IS NOT NULL"
        ),
        f"{output_dir}/nodes",
    )

    skipped = nodes.filter("n_rows > 1").selectExpr(
        "id", "'duplicate_id' AS reason", "n_rows - 1 AS n_skipped", "files"
    )
    if null_id_metrics.get["n_rows"]:
        missing_id_row = (
            None,
            "missing_id",
            null_id_metrics.get["n_rows"],
            null_id_metrics.get["files"].split(),
        )
        skipped = skipped.union(
            nodes.sparkSession.range(1, numPartitions=1).select(
                *map(F.lit, missing_id_row)
            )
        )
    skipped.write.parquet(f"{output_dir}/skipped_nodes")
    return nodes.select(*columns)


def load_edges(
    graph: RawGraph, nodes: DataFrame, output_dir: str, ends: DataFrame | None = None
) -> DataFrame:
    """Write the ``edges`` and ``skipped_edges`` tables to ``output_dir`` in one pass and return the edges."""
    table_name_expr = "if(missing_end IS NULL, 'edges', 'skipped_edges') AS table_name"
    flagged = flag_dangling_edges(union_edges(graph), nodes, ends=ends).selectExpr(
        "*", table_name_expr
    )
    write_split_tables(flagged, output_dir, ["edges", "skipped_edges"])
    return nodes.sparkSession.read.schema(EDGE_SCHEMA).parquet(f"{output_dir}/edges")
