"""Stage downloads with all their source columns, including those outside the declared schemas."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantgraph.functions.parsing import null_if_missing
from grantgraph.ingest.current import conform_to_schema, with_load_order
from grantgraph.operators.lineage import store
from grantgraph.operators.skew import SizedTable
from grantgraph.schemas import SOURCE_COLUMNS
from grantgraph.session import run_concurrently
from grantgraph.sources.decoding import HEADER
from grantgraph.sources.downloads import (
    EXPORT_KINDS,
    classify_files,
    get_current_files,
    read_download_folder,
)
from grantgraph.sources.exports import (
    IS_VALID,
    get_rejected_lines,
    decode_and_materialize,
    version_column,
)
from grantgraph.sources.folders import VersionedOutput
from grantgraph.sources.text_blocks import read_split_tsv
from grantgraph.sources.text_files import read_tsv, write_tsv

STAGED_KINDS = ("project", "publink", "patent", "clinical_trial")
# Header names become schema fields. Exceeding this limit means that files are missing their header line.
MAX_COLUMNS = 10_000

_LINEAGE_COLS = ("file_path", "line_no")
_STRING_ARRAY_TYPE = "array<string>"


@dataclass(frozen=True)
class SourceTable:
    """The raw string records of one export kind, with their lowercased ``headers``.

    ``rows`` has the lineage columns ``file_path`` and ``line_no``, followed by ``c0``, ``c1`` and so on. Headers
    are used as column names only in the staged files, so no header name is reserved.
    """

    kind: str
    headers: list[str]
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, staging_dir: str, kind: str) -> "SourceTable":
        """Read a table that ``write`` staged in ``staging_dir``."""
        staged_headers, records = read_split_tsv(spark, f"{staging_dir}/{kind}")
        headers = staged_headers[len(_LINEAGE_COLS) :]
        df = records.drop("load_order").toDF(
            *_LINEAGE_COLS, *_get_positional_column_names(headers)
        )
        return cls(
            kind, headers, df.withColumn("line_no", F.col("line_no").cast("long"))
        )

    def write(self, staging_dir: str) -> "SourceTable":
        """Stage the table as gzip TSV and read it back. Lineage columns are underscore-prefixed to avoid collisions."""
        prefix = "_"
        while any(header.startswith(prefix) for header in self.headers):
            prefix += "_"
        renamed = self.rows.toDF(
            *(prefix + name for name in _LINEAGE_COLS), *self.headers
        )
        write_tsv(renamed, f"{staging_dir}/{self.kind}")
        staged = read_tsv(
            renamed.sparkSession, f"{staging_dir}/{self.kind}", renamed.schema
        )
        return SourceTable(self.kind, self.headers, staged.toDF(*self.rows.columns))

    def declared(self, schema: StructType) -> DataFrame:
        """Conform the records to ``schema``, adding the version column, ``load_order`` and ``source_columns``.

        ``source_columns`` holds every non-null raw value of the record, sorted by ascending ``column_name``.
        """
        non_null_cells = F.expr(
            "sort_array(filter(map_entries(cells), cell -> cell.value IS NOT NULL))"
        ).cast(SOURCE_COLUMNS)
        df = classify_files(self._with_cells(), self.kind).select(
            "*", version_column(self.kind)
        )
        passthrough_cols = (df.columns[-1], "load_order", "source_columns")
        df = with_load_order(df).withColumn("source_columns", non_null_cells)
        return conform_to_schema(
            with_declared_names(df, self.headers, self.kind), schema, *passthrough_cols
        )

    def fill(self) -> DataFrame:
        """Profile each column with its row, non-null, distinct value and character counts."""
        cells = self._with_cells().selectExpr(
            f"'{self.kind}' AS kind", "explode(cells) AS (column_name, value)"
        )
        return cells.groupBy("kind", "column_name").agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(value) AS n_filled"),
            F.expr("count(DISTINCT value) AS n_distinct"),
            F.expr("sum(length(value)) AS n_chars"),
        )

    def _with_cells(self) -> DataFrame:
        names = F.lit(self.headers)
        values = F.array(*_get_positional_column_names(self.headers))
        return self.rows.withColumn(
            "cells",
            F.map_from_arrays(
                names.cast(_STRING_ARRAY_TYPE), values.cast(_STRING_ARRAY_TYPE)
            ),
        )


def build_source_tables(lines: DataFrame) -> tuple[DataFrame, list[SourceTable]]:
    """Return per-column file coverage and one table per staged kind, from lines decoded with all source columns.

    Columns are matched by lowercased header. Empty headers are ignored, and duplicates use the first occurrence.
    """
    header_positions = _get_header_positions(
        lines.filter(F.col("kind").isin(*STAGED_KINDS))
    )
    column_coverage = store(
        header_positions.groupBy("kind", "column_name").agg(
            F.expr("count(*) AS n_files"),
            F.expr("min(version) AS first_version"),
            F.expr("max(version) AS last_version"),
            F.expr("min(place) AS place"),
        )
    )
    ordered_columns = column_coverage.orderBy("place", "column_name").take(
        MAX_COLUMNS + 1
    )
    if len(ordered_columns) > MAX_COLUMNS:
        raise ValueError(f"The files name more than {MAX_COLUMNS} columns")

    position_map = F.expr(
        "map_from_entries(collect_list(struct(column_name, place))) AS places"
    )
    records = SizedTable.of(
        header_positions.groupBy("file_path").agg(position_map)
    ).join_to(lines.filter(IS_VALID), "file_path", "left")

    def build_table(kind: str) -> SourceTable:
        headers = [
            column["column_name"]
            for column in ordered_columns
            if column["kind"] == kind
        ]
        values = (
            null_if_missing(F.get("fields", F.try_element_at("places", F.lit(name))))
            for name in headers
        )
        df = records.filter(F.col("kind") == kind).select(*_LINEAGE_COLS, *values)
        return SourceTable(
            kind,
            headers,
            df.toDF(*_LINEAGE_COLS, *_get_positional_column_names(headers)),
        )

    return column_coverage.drop("place"), [build_table(kind) for kind in STAGED_KINDS]


def stage_all_columns(
    spark: SparkSession, downloads: DataFrame | str, output_dir: str
) -> DataFrame:
    """Run ``build_source_tables`` on the current files in ``downloads`` and publish the tables as gzip TSV.

    ``downloads`` is a download directory or a DataFrame of files. Unreadable files and skipped records are written
    to ``rejected``. Returns file coverage and completeness statistics per kind and column for the tables as written.
    """
    files = (
        read_download_folder(spark, downloads)
        if isinstance(downloads, str)
        else downloads
    )
    lines = decode_and_materialize(get_current_files(files, *STAGED_KINDS), headers={})
    column_coverage, tables = build_source_tables(lines)
    with VersionedOutput(spark, output_dir).publish() as version_dir:
        staged_tables = run_concurrently(
            spark, (partial(table.write, version_dir) for table in tables)
        )
        get_rejected_lines(lines).write.parquet(f"{version_dir}/rejected")
    column_stats = reduce(DataFrame.union, (table.fill() for table in staged_tables))
    return column_coverage.join(column_stats, ["kind", "column_name"], "left").fillna(0)


def with_declared_names(df: DataFrame, headers: list[str], kind: str) -> DataFrame:
    """Rename the columns ``c0``, ``c1``, ... whose ``headers`` match a declared column, ignoring case."""
    lowercase_headers = [header.lower() for header in headers]
    declared_headers = {
        column: EXPORT_KINDS[kind].header(column).lower()
        for column in EXPORT_KINDS[kind].columns.names
    }
    return df.withColumnsRenamed(
        {
            f"c{lowercase_headers.index(header)}": name
            for name, header in declared_headers.items()
            if header in lowercase_headers
        }
    )


def _get_header_positions(lines: DataFrame) -> DataFrame:
    """Return the first position (``place``) of each non-empty ``column_name`` in each readable file."""
    header_fields = lines.filter(f"status = '{HEADER}'").selectExpr(
        "*", "posexplode(fields) AS (place, name)"
    )
    grouped = header_fields.filter("name != ''").groupBy(
        "file_path", "kind", "version", F.lower("name").alias("column_name")
    )
    return grouped.agg(F.min("place").alias("place"))


def _get_positional_column_names(headers: list[str]) -> list[str]:
    return [f"c{i}" for i in range(len(headers))]
