"""Pipeline stages from a download folder to a loaded graph: annotate, build, load.

Each stage reads the current version of the previous stage's output and publishes a new version of its own.
"""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grantgraph import schemas
from grantgraph.annotation.lexicon import Lexicon
from grantgraph.annotation.records import (
    Records,
    annotate_projects,
    extract_record_terms,
)
from grantgraph.functions.parsing import parse_integer
from grantgraph.graph import load
from grantgraph.graph.build import GraphSources, build_graph
from grantgraph.graph.files import (
    SOURCE_COLUMNS_MARKER,
    RawGraph,
    get_source_column_names,
    read_graph,
    write_graph,
)
from grantgraph.graph.model import Graph
from grantgraph.graph.subgraphs import as_raw_graph, extract_subgraph
from grantgraph.ingest.current import (
    conform_to_schema,
    current_projects,
    with_load_order,
)
from grantgraph.ingest.loads import EXPORT_TABLES
from grantgraph.ingest.source_columns import (
    SourceTable,
    build_source_tables,
    with_declared_names,
)
from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import last_rows
from grantgraph.session import run_concurrently
from grantgraph.sources.downloads import get_current_files, read_download_folder
from grantgraph.sources.exports import (
    DECLARED_HEADERS,
    get_valid_records,
    get_rejected_lines,
    decode_and_materialize,
)
from grantgraph.sources.folders import VersionedOutput, create_marker, exists
from grantgraph.sources.tables import read_published
from grantgraph.sources.text_blocks import read_split_tsv
from grantgraph.sources.text_files import (
    read_annotations,
    read_tsv,
    with_line_order,
    write_annotations,
    write_tsv,
)

STAGED_TABLES = {
    "projects": schemas.dates_as_strings(schemas.PROJECT_SCHEMA),
    "publinks": schemas.PUBLINK_SCHEMA,
    "patents": schemas.PATENT_SCHEMA,
    "trials": schemas.TRIAL_SCHEMA,
}
# Maps each staged table to the export kind that populates it.
_STAGED_KINDS = {
    name: kind for kind, name in EXPORT_TABLES.items() if name in STAGED_TABLES
}
# Patent and trial nodes take their name from their first row, so these tables are staged in load order.
_ORDERED_TABLES = ("patents", "trials")
_LARGE_TABLES = ("projects", "publinks")

# File names of the staged tables and the annotations in a plain (unversioned) folder.
PLAIN_FILES = {
    "projects": "temp_project_data.tsv.gz",
    "publinks": "publications_data.tsv.gz",
    "patents": "patents_data.tsv.gz",
    "trials": "clinical_trials_data.tsv.gz",
}
PLAIN_ANNOTATIONS = "annotations.jsonl"


def annotate_exports(
    spark: SparkSession,
    downloads: DataFrame | str,
    output_dir: str,
    lexicon: Lexicon,
    all_columns: bool = False,
) -> DataFrame:
    """Stage the current exports from a download folder or a DataFrame of files, and annotate their projects.

    Returns the written annotations. Unreadable files and skipped records go to ``rejected``. With ``all_columns``,
    the staged tables retain every source record and column as text, and the nodes of a graph built from them
    carry those values in ``source_columns``. In both modes, each file is decoded only once.
    """
    files = get_current_files(
        read_download_folder(spark, downloads)
        if isinstance(downloads, str)
        else downloads
    )
    lines = decode_and_materialize(
        files,
        {"abstract": DECLARED_HEADERS["abstract"]} if all_columns else DECLARED_HEADERS,
    )
    abstracts = with_load_order(get_valid_records(lines, "abstract")).filter(
        "application_id IS NOT NULL"
    )
    if all_columns:
        source_tables = {table.kind: table for table in build_source_tables(lines)[1]}
        projects = current_projects(
            source_tables["project"].declared(STAGED_TABLES["projects"])
        )
        writers = [table.write for table in source_tables.values()]
    else:
        tables = {
            name: with_load_order(get_valid_records(lines, kind))
            for name, kind in _STAGED_KINDS.items()
        }
        projects = tables["projects"] = current_projects(tables["projects"])
        writers = [
            partial(_write_staged_table, table, name) for name, table in tables.items()
        ]
    writers.append(
        lambda folder: get_rejected_lines(lines).write.parquet(f"{folder}/rejected")
    )
    return _publish_annotated(
        Records(projects, abstracts), lexicon, output_dir, writers
    )


def stage_tables(
    tables: Mapping[str, DataFrame],
    abstracts: DataFrame,
    lexicon: Lexicon,
    output_dir: str,
) -> DataFrame:
    """Publish the four ``STAGED_TABLES`` as gzip TSV, and the projects' ``annotations`` as JSON Lines."""
    writers = [
        partial(_write_staged_table, tables[name], name) for name in STAGED_TABLES
    ]
    return _publish_annotated(
        Records(tables["projects"], abstracts), lexicon, output_dir, writers
    )


def read_staged(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read the ``STAGED_TABLES`` and ``annotations`` from the current published version or from a plain folder.

    A plain folder contains the ``PLAIN_FILES`` and annotations from any tagger, in which ``record_no`` is optional.
    """
    if exists(spark, f"{input_dir}/{PLAIN_ANNOTATIONS}"):
        folder, annotations_name, reader = (
            input_dir,
            PLAIN_ANNOTATIONS,
            _read_plain_table,
        )
    else:
        folder, annotations_name = (
            VersionedOutput(spark, input_dir).current(),
            "annotations",
        )
        reader = (
            _read_declared_columns
            if exists(spark, f"{folder}/projects")
            else _read_all_columns
        )
    tables = run_concurrently(
        spark, (partial(reader, spark, folder, name) for name in STAGED_TABLES)
    )
    return dict(
        zip(STAGED_TABLES, tables, strict=True),
        annotations=read_annotations(spark, f"{folder}/{annotations_name}"),
    )


def build_graph_files(
    spark: SparkSession, input_dir: str, output_dir: str, prefixes: DataFrame
) -> None:
    """Build the seven raw graph files from the staged tables and annotations."""
    staged = read_staged(spark, input_dir)
    # Each of these feeds several output files, so materialize them to avoid repeated parsing.
    shared = {
        "terms": extract_record_terms(staged.pop("annotations")),
        **{name: staged[name] for name in _LARGE_TABLES},
    }
    staged.update(
        zip(
            shared,
            run_concurrently(
                spark, (partial(store, table) for table in shared.values())
            ),
            strict=True,
        )
    )
    write_graph(
        spark, build_graph(GraphSources(**staged, prefixes=prefixes)), output_dir
    )


def load_graph_files(spark: SparkSession, input_dir: str, output_dir: str) -> Graph:
    """Load the seven graph files into ``nodes`` and ``edges``, with rejects in ``skipped_nodes`` and ``skipped_edges``."""
    return save_graph(spark, read_graph(spark, input_dir), output_dir)


def staged_to_graph(
    spark: SparkSession, input_dir: str, output_dir: str, prefixes: DataFrame
) -> Graph:
    """Build and load a graph from staged data or a plain folder into ``graph_files`` and ``graph`` under ``output_dir``."""
    build_graph_files(spark, input_dir, f"{output_dir}/graph_files", prefixes)
    return load_graph_files(spark, f"{output_dir}/graph_files", f"{output_dir}/graph")


def save_graph(
    spark: SparkSession, raw: RawGraph, output_dir: str, ends: DataFrame | None = None
) -> Graph:
    """Load and publish a raw graph, so that downstream jobs need neither its sources nor a tagger.

    Pass ``ends``, a DataFrame whose ``id`` column includes every edge endpoint, to avoid an extra scan of the edges.
    """
    with VersionedOutput(spark, output_dir).publish() as folder:
        nodes = load.load_nodes(raw, folder)
        edges = load.load_edges(raw, nodes, folder, ends)
        if get_source_column_names(nodes):
            create_marker(spark, f"{folder}/{SOURCE_COLUMNS_MARKER}")
    return Graph(nodes, edges)


def export_subgraph(
    spark: SparkSession,
    input_dir: str,
    seeds: Callable[[Graph], DataFrame],
    output_dir: str,
) -> Graph:
    """Export the projects selected by ``seeds``, with their edges, from a saved graph to new graph files."""
    graph = read_loaded_graph(spark, input_dir)
    subgraph = extract_subgraph(graph, seeds(graph))
    write_graph(spark, as_raw_graph(subgraph), output_dir)
    return subgraph


def read_loaded_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Read the latest graph published by ``load_graph_files`` or ``save_graph``."""
    has_source_columns = exists(
        spark, f"{VersionedOutput(spark, input_dir).current()}/{SOURCE_COLUMNS_MARKER}"
    )
    schema = (
        schemas.build_struct(load.NODE_SCHEMA, source_columns=schemas.SOURCE_COLUMNS)
        if has_source_columns
        else load.NODE_SCHEMA
    )
    nodes = read_published(spark, input_dir, "nodes", schema)
    return Graph(nodes, read_published(spark, input_dir, "edges", load.EDGE_SCHEMA))


def exports_to_graph(
    spark: SparkSession,
    downloads: DataFrame | str,
    output_dir: str,
    lexicon: Lexicon,
    prefixes: DataFrame,
    resume: bool = True,
    all_columns: bool = False,
) -> Graph:
    """Run all three stages, writing to ``staged``, ``graph_files`` and ``graph`` under ``output_dir``.

    Each completed stage writes a numbered marker to ``progress``. If the previous run was interrupted, this run
    resumes after its last marker, unless ``resume`` is False. After a complete run, it restarts from the first stage.
    """
    staged_dir, graph_files_dir, graph_dir = (
        f"{output_dir}/{name}" for name in ("staged", "graph_files", "graph")
    )
    stages = (
        partial(annotate_exports, spark, downloads, staged_dir, lexicon, all_columns),
        partial(build_graph_files, spark, staged_dir, graph_files_dir, prefixes),
        partial(load_graph_files, spark, graph_files_dir, graph_dir),
    )
    progress = VersionedOutput(spark, f"{output_dir}/progress")
    last_marker = max(progress.finished(), default=0)
    if not resume and last_marker % len(stages):
        last_marker += len(stages) - last_marker % len(stages)
        progress.mark(last_marker)
    for marker, stage in enumerate(
        stages[last_marker % len(stages) :], last_marker + 1
    ):
        stage()
        progress.mark(marker)
    return read_loaded_graph(spark, graph_dir)


def _publish_annotated(
    records: Records,
    lexicon: Lexicon,
    output_dir: str,
    writers: Iterable[Callable[[str], object]],
) -> DataFrame:
    """Publish the records' annotations and the output of ``writers`` as one version, and return the annotations."""
    spark = records.projects.sparkSession

    def annotate_and_write(folder: str) -> None:
        write_annotations(annotate_projects(records, lexicon), f"{folder}/annotations")

    with VersionedOutput(spark, output_dir).publish() as folder:
        run_concurrently(
            spark,
            (partial(writer, folder) for writer in (annotate_and_write, *writers)),
        )
    return read_annotations(spark, f"{folder}/annotations")


def _write_staged_table(table: DataFrame, name: str, folder: str) -> None:
    sort_columns = ["load_order"] if name in _ORDERED_TABLES else []
    write_tsv(
        table.select(*STAGED_TABLES[name].names, *sort_columns),
        f"{folder}/{name}",
        sort_columns,
    )


def _read_declared_columns(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = read_tsv(spark, f"{folder}/{name}", STAGED_TABLES[name])
    return with_line_order(table) if name in _ORDERED_TABLES else table


def _read_all_columns(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = SourceTable.read(spark, folder, _STAGED_KINDS[name]).declared(
        STAGED_TABLES[name]
    )
    if name == "publinks":
        return table.select(*STAGED_TABLES[name].names)
    return current_projects(table) if name == "projects" else table


def _read_plain_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a plain folder, matching columns by header regardless of case or position.

    The load order comes from ``row_no`` if that column exists, and from the line order otherwise.
    """
    headers, table = read_split_tsv(spark, f"{folder}/{PLAIN_FILES[name]}")
    if "row_no" in (lowercase_headers := [header.lower() for header in headers]):
        table = table.withColumn(
            "load_order", parse_integer(table[lowercase_headers.index("row_no")])
        )
    table = with_declared_names(table, headers, _STAGED_KINDS[name])
    table = conform_to_schema(
        table, STAGED_TABLES[name], *([] if name == "publinks" else ["load_order"])
    )
    if name == "projects":
        return last_rows(
            table.filter("application_id IS NOT NULL"),
            ["application_id"],
            ["load_order"],
        )
    return table
