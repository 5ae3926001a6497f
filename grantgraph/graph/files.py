"""Read and write the seven raw graph files in the bulk import format used by graph databases."""

from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.functions.parsing import parse_as
from grantgraph.schemas import INT, LONG, SOURCE_COLUMNS, STRING, build_struct, texts
from grantgraph.session import run_concurrently
from grantgraph.sources.folders import (
    VersionedOutput,
    create_marker,
    exists,
    list_input_files,
)
from grantgraph.sources.text_blocks import read_split_tsv
from grantgraph.sources.text_files import read_tsv, with_line_order, write_tsv

# Tables keyed by file name. Ids may be duplicated or null, and edges may be parallel or dangling.
RawGraph = Mapping[str, DataFrame]

PROJECT_PROPERTIES = build_struct(
    activity=STRING,
    administering_ic=STRING,
    application_type=STRING,
    title=STRING,
    fiscal_year=INT,
    project_start=STRING,
    project_end=STRING,
    budget_start=STRING,
    budget_end=STRING,
    total_cost=LONG,
    org_name=STRING,
    org_state=STRING,
    core_project_num=STRING,
)

# Node file schemas, in import order.
NODE_FILES = {
    "bio_entity_nodes": texts("id", "label", "name"),
    "research_project_nodes": build_struct(texts("id", "label"), PROJECT_PROPERTIES),
    "patent_nodes": texts("id", "label", "name"),
    "clinical_trial_nodes": texts("id", "label", "study"),
    "publication_nodes": texts("id", "label"),
}
EDGE_FILES = {
    "project_entity_edges": texts("src", "dst", "type"),
    "patent_trial_publink_project_edges": texts("src", "dst", "type"),
}
GRAPH_FILES = NODE_FILES | EDGE_FILES
# Files whose nodes each come from one export record, and the marker file written when they keep its source columns.
SOURCED_FILES = ("research_project_nodes", "patent_nodes", "clinical_trial_nodes")
SOURCE_COLUMNS_MARKER = "_WITH_SOURCE_COLUMNS"

# Headers that identify each column's role to the importer.
IMPORT_HEADERS = {
    "id": "id:ID",
    "label": ":LABEL",
    "src": ":START_ID",
    "dst": ":END_ID",
    "type": ":TYPE",
}
# Bulk importer options required to load these files into a graph database.
IMPORT_OPTIONS = (
    "--delimiter=TAB",
    "--multiline-fields=true",
    "--skip-duplicate-nodes=true",
    "--skip-bad-relationships=true",
)


def get_source_column_names(table: DataFrame) -> list[str]:
    """Return ``["source_columns"]`` if the table has that column, otherwise an empty list."""
    return [name for name in table.columns if name == "source_columns"]


def write_graph(spark: SparkSession, graph: RawGraph, output_dir: str) -> None:
    """Publish each raw graph table as a folder of gzip TSV part files with headers.

    Nodes with a ``load_order`` are written in that order. Any ``source_columns`` are serialized as a JSON object in
    one extra property, so source headers cannot be mistaken for the importer's reserved headers.
    """
    has_source_cols = any(
        get_source_column_names(graph[name]) for name in SOURCED_FILES if name in graph
    )

    def write_table(name: str, folder: str) -> None:
        sort_cols = [column for column in graph[name].columns if column == "load_order"]
        source_exprs = ["to_json(map_from_entries(source_columns)) source_columns"] * (
            has_source_cols and name in SOURCED_FILES
        )
        table = graph[name].selectExpr(
            *GRAPH_FILES[name].names, *source_exprs, *sort_cols
        )
        write_tsv(
            table.withColumnsRenamed(IMPORT_HEADERS), f"{folder}/{name}", sort_cols
        )

    with VersionedOutput(spark, output_dir).publish() as folder:
        run_concurrently(spark, (partial(write_table, name, folder) for name in graph))
        if has_source_cols:
            create_marker(spark, f"{folder}/{SOURCE_COLUMNS_MARKER}")


def read_graph(
    spark: SparkSession, input_dir: str, names: Sequence[str] = tuple(GRAPH_FILES)
) -> RawGraph:
    """Read published graph files, or a plain folder with one ``<name>.tsv.gz`` file of any size per table.

    Empty properties are read as null, and node tables with properties get a ``load_order`` column.
    """
    if folder := VersionedOutput(spark, input_dir).latest():
        has_source_cols = exists(spark, f"{folder}/{SOURCE_COLUMNS_MARKER}")
        tables = [
            _read_published(spark, f"{folder}/{name}", name, has_source_cols)
            for name in names
        ]
    else:
        tables = run_concurrently(
            spark,
            (partial(_read_plain, spark, f"{input_dir}/{n}.tsv.gz", n) for n in names),
        )
    return {
        name: _cast_properties(table, name)
        for name, table in zip(names, tables, strict=True)
    }


def build_import_arguments(spark: SparkSession, input_dir: str) -> list[str]:
    """Build the bulk importer arguments that load the published files the same way as ``graph.load``.

    Each part file has its own header, so each is passed as a separate argument, in row order.
    """
    arguments = list(IMPORT_OPTIONS)
    for name, table in read_graph(spark, input_dir).items():
        part_files = sorted(list_input_files(table), key=lambda uri: (len(uri), uri))
        option_name = "nodes" if name in NODE_FILES else "relationships"
        arguments += [
            f"--{option_name}={unquote(uri.removeprefix('file://'))}"
            for uri in part_files
        ]
    return arguments


def _get_headers(name: str, has_source_cols: bool) -> dict[str, str]:
    """Map each column name of a graph file to its TSV header."""
    columns = GRAPH_FILES[name].names + ["source_columns"] * (
        has_source_cols and name in SOURCED_FILES
    )
    return {column: IMPORT_HEADERS.get(column, column) for column in columns}


def _read_published(
    spark: SparkSession, path: str, name: str, has_source_cols: bool
) -> DataFrame:
    headers = _get_headers(name, has_source_cols)
    table = read_tsv(spark, path, texts(*headers.values()), keep_empty_text=False)
    return with_line_order(table).toDF(*headers, "load_order")


def _read_plain(spark: SparkSession, path: str, name: str) -> DataFrame:
    actual_headers, table = read_split_tsv(spark, path)
    headers = _get_headers(name, "source_columns" in actual_headers)
    if actual_headers != list(headers.values()):
        raise ValueError(f"{path} must have the header {', '.join(headers.values())}")
    return table.selectExpr(
        *(f"nullif(c{n}, '') AS {column}" for n, column in enumerate(headers)),
        "load_order",
    )


def _cast_properties(table: DataFrame, name: str) -> DataFrame:
    # Other tools write integers as 2020.0, which Spark's reader rejects.
    typed_cols = {
        f.name: parse_as(table[f.name], f.dataType)
        for f in GRAPH_FILES[name]
        if f.dataType != STRING
    }
    if "source_columns" in table.columns:
        source_map = F.from_json("source_columns", "map<string, string>")
        typed_cols["source_columns"] = F.map_entries(source_map).cast(SOURCE_COLUMNS)
    has_properties = name in NODE_FILES and len(NODE_FILES[name]) > 2
    return table.withColumns(typed_cols) if has_properties else table.drop("load_order")
