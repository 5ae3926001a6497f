"""Command-line interface. Run ``python -m grantgraph``, or pass ``grantgraph/__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import json
import shlex
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from grantgraph import stages
from grantgraph.annotation.bucketed import save_bucketed
from grantgraph.graph import subgraphs
from grantgraph.graph.build import describe_graph
from grantgraph.graph.files import build_import_arguments, read_graph
from grantgraph.graph.model import Graph, get_one_hop_paths
from grantgraph.ingest import loads
from grantgraph.ingest.source_columns import stage_all_columns
from grantgraph.plans import (
    annotation,
    entities,
    graph,
    ingest,
    learning,
    portfolio,
    search,
    streams,
)
from grantgraph.plans.warehouse import BUCKETED_RECORDS, Warehouse
from grantgraph.search import extracts
from grantgraph.search.paging import DEFAULT_PAGE_SIZE
from grantgraph.search.projects import search_projects
from grantgraph.search.publications import search_publications
from grantgraph.session import LOCAL_SETTINGS, get_session
from grantgraph.sources import downloads
from grantgraph.sources.exports import validate_files
from grantgraph.sources.folders import scratch_space
from grantgraph.sources.responses import RESULT_SCHEMAS, read_response_folder
from grantgraph.sources.tables import publish_tables
from grantgraph.streaming.archives import ingest_incremental

JOBS = {
    name: job
    for module in (
        ingest,
        annotation,
        graph,
        search,
        portfolio,
        entities,
        streams,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_VOCABULARY = ("lexicon", "stopwords", "curie_prefixes")


def json_object(text: str) -> dict:
    """Parse an option value that must be a JSON object."""
    return {**json.loads(text)}


# argparse settings for the parameters of the commands below. A parameter without a default is a required option.
_OPTIONS = {
    "input_dir": {
        "help": "the download folder, or the output folder of the stage before"
    },
    "output_dir": {"help": "where to publish the output"},
    "data_dir": {
        "help": f"a folder of Parquet tables; the stages need only {', '.join(_VOCABULARY)}"
    },
    "job": {"choices": sorted(JOBS), "metavar": "JOB", "help": "see list-jobs"},
    "kind": {"choices": downloads.YEARLY_KINDS},
    "endpoint": {"choices": list(RESULT_SCHEMAS)},
    "criteria": {
        "type": json_object,
        "help": 'a JSON object such as {"fiscal_years": [2024]}',
    },
    "arguments": {
        "type": json_object,
        "help": 'the job\'s own arguments, such as {"source": "mesh:D003920"}',
    },
    "include": {"nargs": "+", "metavar": "FIELD"},
    "exclude": {"nargs": "+", "metavar": "FIELD"},
    "sort_field": {},
    "cursor": {
        "help": "* to get a cursor with every row, or that of a row to go on after it"
    },
    "lists": {
        "type": json_object,
        "help": 'long lists as text files, a value per line: {"pi_names": "names.txt"}',
    },
    "entity": {"help": "take the projects with an edge to this node"},
    "institute": {"help": "take the projects that this institute administers"},
    "restart": {"action": "store_true", "help": "do not resume a stopped run"},
    "force": {"action": "store_true", "help": "load all files again"},
    "replace": {
        "action": "store_true",
        "help": "let an overwritten archive replace its own rows",
    },
    "all_columns": {
        "action": "store_true",
        "help": "keep every column of the downloads, also on the graph's nodes",
    },
    "buckets": {
        "type": int,
        "help": "also store projects and abstracts in this many buckets, to pair them in place",
    },
    **{name: {"type": int} for name in ("offset", "limit", "pages", "run_year")},
}


def catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the recognized files in a download folder by kind."""
    return downloads.count_files(downloads.read_download_folder(spark, input_dir))


def missing(
    spark: SparkSession, input_dir: str, run_year: int | None = None
) -> DataFrame:
    """List the expected files that are missing from a download folder."""
    return downloads.find_missing_files(
        downloads.read_download_folder(spark, input_dir), run_year or date.today().year
    )


def validate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the data that loading would drop or repair in each downloaded file."""
    return validate_files(downloads.read_download_folder(spark, input_dir))


def load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    data_dir: str | None = None,
    buckets: int = 0,
) -> str:
    """Load downloads into a data folder, copy the vocabulary if one is given, and print the folder's path."""
    vocabulary = (
        {name: Warehouse(spark, data_dir)[name] for name in _VOCABULARY}
        if data_dir
        else {}
    )
    path = loads.load_data_folder(
        downloads.read_download_folder(spark, input_dir), output_dir, **vocabulary
    ).path
    if buckets:
        warehouse = Warehouse(spark, path)
        save_bucketed(
            warehouse.projects,
            warehouse.abstracts,
            f"{path}/{BUCKETED_RECORDS}",
            buckets,
        )
    return path


def load_new(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    kind: str,
    force: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Append the yearly archives that have arrived, or become complete, since the last run."""
    return (
        ingest_incremental(spark, input_dir, kind, output_dir, force, replace)
        .groupBy("file_year")
        .count()
    )


def load_responses(
    spark: SparkSession, input_dir: str, output_dir: str, endpoint: str
) -> DataFrame:
    """Flatten a folder of saved search responses into tables, and count failed calls by reason."""
    tables = loads.load_responses(
        read_response_folder(spark, input_dir, endpoint), output_dir
    )
    return tables["failed_calls"].groupBy("reason").count()


def stage_columns(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Stage a download folder as gzip TSV with all columns, including those not declared in the schema."""
    return stage_all_columns(spark, input_dir, output_dir).orderBy(
        "kind", "column_name"
    )


def annotate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    data_dir: str,
    all_columns: bool = False,
) -> DataFrame:
    """Stage 1: convert a download folder to staged tables and annotation lines."""
    lines = stages.annotate_exports(
        spark, input_dir, output_dir, Warehouse(spark, data_dir).lexicon, all_columns
    )
    n_mentions = "sum(size(title_annotations) + size(abstract_annotations))"
    return lines.selectExpr("count(*) AS n_records", f"{n_mentions} AS n_mentions")


def build_graph(
    spark: SparkSession, input_dir: str, output_dir: str, data_dir: str
) -> DataFrame:
    """Stage 2: build the seven graph files from staged data or a plain folder of tables and annotation lines."""
    stages.build_graph_files(
        spark, input_dir, output_dir, Warehouse(spark, data_dir)["curie_prefixes"]
    )
    return describe_graph(read_graph(spark, output_dir))


def load_graph(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Stage 3: load the graph files into a node table and an edge table."""
    return _count_nodes_by_label(stages.load_graph_files(spark, input_dir, output_dir))


def run_all(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    data_dir: str,
    restart: bool = False,
    all_columns: bool = False,
) -> DataFrame:
    """Run or resume all three stages."""
    warehouse = Warehouse(spark, data_dir)
    vocabulary = warehouse.lexicon, warehouse["curie_prefixes"]
    return _count_nodes_by_label(
        stages.exports_to_graph(
            spark, input_dir, output_dir, *vocabulary, not restart, all_columns
        )
    )


def export_subgraph(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    entity: str | None = None,
    institute: str | None = None,
) -> DataFrame:
    """Export the subgraph for one entity or institute from a loaded graph to separate graph files."""
    if (entity is None) == (institute is None):
        raise ValueError("Give either --entity or --institute")
    seeds = (
        subgraphs.projects_linked_to(entity)
        if entity
        else subgraphs.projects_of_institute(institute)
    )
    stages.export_subgraph(spark, input_dir, seeds, output_dir)
    return describe_graph(read_graph(spark, output_dir))


def show_import(spark: SparkSession, input_dir: str) -> str:
    """Print the arguments that load the graph files into a graph database."""
    return shlex.join(build_import_arguments(spark, input_dir))


def show_paths(spark: SparkSession, input_dir: str, limit: int = 25) -> DataFrame:
    """Show the first one-hop paths of a loaded graph."""
    return get_one_hop_paths(stages.read_loaded_graph(spark, input_dir), limit).orderBy(
        "position"
    )


def find_projects(
    spark: SparkSession,
    data_dir: str,
    criteria: dict | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    offset: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
    sort_field: str = "appl_id",
    cursor: str | None = None,
    lists: dict | None = None,
) -> DataFrame:
    """Show one page of a project search."""
    records = Warehouse(spark, data_dir)["project_records"]
    criteria = _load_criteria_lists(spark, criteria, lists)
    return search_projects(
        records, include, exclude, offset, limit, sort_field, cursor=cursor, **criteria
    )


def find_publications(
    spark: SparkSession,
    data_dir: str,
    criteria: dict | None = None,
    offset: int = 0,
    limit: int = DEFAULT_PAGE_SIZE,
    sort_field: str = "appl_id",
    cursor: str | None = None,
    lists: dict | None = None,
) -> DataFrame:
    """Show one page of a publication search."""
    records = Warehouse(spark, data_dir).publications
    criteria = _load_criteria_lists(spark, criteria, lists)
    return search_publications(
        records, offset, limit, sort_field, cursor=cursor, **criteria
    )


def extract_projects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    criteria: dict | None = None,
    include: Sequence[str] = extracts.PROJECT_FIELDS,
    exclude: Sequence[str] = (),
    pages: int = extracts.DEFAULT_PROJECT_PAGES,
) -> DataFrame:
    """Save the first pages of a project search as CSV."""
    records = Warehouse(spark, data_dir)["project_records"]
    return _count_rows_by_page(
        extracts.extract_projects(
            records, output_dir, include, exclude, pages, **criteria or {}
        )
    )


def extract_publications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    criteria: dict | None = None,
    pages: int = extracts.DEFAULT_PUBLICATION_PAGES,
) -> DataFrame:
    """Save the first pages of a publication search as CSV."""
    records = Warehouse(spark, data_dir).publications
    return _count_rows_by_page(
        extracts.extract_publications(records, output_dir, pages, **criteria or {})
    )


def run_job(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str | None = None,
    arguments: dict | None = None,
) -> DataFrame:
    """Run a predefined job, and publish its result if an output folder is given."""
    parameters = inspect.signature(JOBS[job]).parameters
    if unknown_args := sorted(set(arguments or ()) - set(parameters)):
        raise ValueError(f"Unknown argument of {job}: {', '.join(unknown_args)}")
    output_kwargs = {"output_dir": output_dir} if "output_dir" in parameters else {}
    result = JOBS[job](spark, data_dir, **output_kwargs, **arguments or {})
    return (
        publish_tables(spark, f"{output_dir}/result", {job: result})[job]
        if output_dir
        else result
    )


COMMANDS: tuple[Callable[..., DataFrame | str], ...] = (
    *(catalog, missing, validate, load, load_new, load_responses, stage_columns),
    *(
        annotate,
        build_graph,
        load_graph,
        run_all,
        export_subgraph,
        show_import,
        show_paths,
    ),
    *(
        find_projects,
        find_publications,
        extract_projects,
        extract_publications,
        run_job,
    ),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="grantgraph", description="Research-grant exports as a property graph."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list-jobs", help="Describe the ready-made jobs."
    ).set_defaults(command=None)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )

    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    n_rows = options.pop("show")
    is_local = options.pop("local")
    if command is None:
        print(
            "\n".join(
                f"{name:33}{inspect.getdoc(job).splitlines()[0]}"
                for name, job in JOBS.items()
            )
        )
        return
    spark = get_session("local[*]", LOCAL_SETTINGS) if is_local else get_session()
    try:
        with scratch_space(spark):
            result = command(spark, **options)
            if isinstance(result, DataFrame):
                result.show(n_rows, truncate=0 if "cursor" in result.columns else 80)
            else:
                print(result)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"grantgraph: {error}\n")


def _load_criteria_lists(
    spark: SparkSession, criteria: dict | None, lists: dict | None
) -> dict:
    return (criteria or {}) | {
        name: spark.read.text(path).filter("value != ''")
        for name, path in (lists or {}).items()
    }


def _count_nodes_by_label(loaded_graph: Graph) -> DataFrame:
    return loaded_graph.labels().groupBy("label").count().orderBy("label")


def _count_rows_by_page(extract: DataFrame) -> DataFrame:
    return extract.groupBy("page").count().orderBy("page")
