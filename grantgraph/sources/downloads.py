"""List and classify the files in a download folder, select those to load, and detect missing ones.

Files are represented as rows of ``file_path, modified_at, content``, whether read from a folder or from a table.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantgraph import schemas
from grantgraph.sources.folders import input_file_table

FIRST_EXPORT_YEAR = 1985


@dataclass(frozen=True)
class ExportKind:
    """A kind of export file: either a yearly ZIP archive or a full snapshot with a timestamp in its name."""

    file_prefix: str
    yearly: bool
    columns: StructType
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def extension(self) -> str:
        return "zip" if self.yearly else "csv"

    @property
    def pattern(self) -> str:
        """A regular expression matching file paths of this kind."""
        return rf"(\A|/){self.file_prefix}[0-9]{{1,18}}\.{self.extension}\z"

    def header(self, column: str) -> str:
        """Return the source header for a column. Headers are matched case-insensitively."""
        return self.headers.get(column, column)

    def file_name(self, version: int) -> str:
        """Return the file name for a year or an epoch timestamp."""
        return f"{self.file_prefix}{version}.{self.extension}"


# File naming conventions of the export service. The first column of each kind is its ID. Headers match
# column names case-insensitively unless overridden here.
EXPORT_KINDS = {
    "project": ExportKind("RePORTER_PRJ_C_FY", True, schemas.PROJECT_SCHEMA),
    "abstract": ExportKind("RePORTER_PRJABS_C_FY", True, schemas.ABSTRACT_SCHEMA),
    "publink": ExportKind("RePORTER_PUBLINK_C_", True, schemas.PUBLINK_SCHEMA),
    "patent": ExportKind("Patents_", False, schemas.PATENT_SCHEMA),
    "clinical_trial": ExportKind(
        "ClinicalStudies_",
        False,
        schemas.TRIAL_SCHEMA,
        {
            "nct_id": "ClinicalTrials.gov ID",
            "core_project_number": "Core Project Number",
            "study_status": "Study Status",
        },
    ),
}
YEARLY_KINDS = tuple(name for name, kind in EXPORT_KINDS.items() if kind.yearly)
SNAPSHOT_KINDS = tuple(name for name, kind in EXPORT_KINDS.items() if not kind.yearly)

_DECODED_PATH_EXPR = "url_decode(replace({}, '+', '%2B')) AS file_path"


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder recursively, including their ``length`` in bytes.

    Content is read only when the query needs it. Paths come from the scan metadata, so path filters prune files
    before they are opened. Files larger than ``spark.sql.sources.binaryFile.maxLength`` have null content and are
    streamed during decoding.
    """
    scan = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    path_expr = _DECODED_PATH_EXPR.format("_metadata.file_path")
    files = scan.selectExpr(
        path_expr, "modificationTime AS modified_at", "length", "content"
    )
    # The scan skips the zero-byte files left by failed downloads, so recover them from its file listing.
    listing_path_expr = _DECODED_PATH_EXPR.format(
        "regexp_replace(uri, '^([^:/]+):///', '$1:/')"
    )
    listing = input_file_table(scan).selectExpr(
        listing_path_expr, "0L AS length", "X'' AS content"
    )
    is_oversized = F.col("length") > _max_binary_file_length(spark)
    parts = (
        files.filter(~is_oversized),
        files.drop("content").filter(is_oversized),
        listing.join(files, "file_path", "left_anti"),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def find_oversized_files(files: DataFrame) -> dict[str, list[str]]:
    """Return the paths of classified files that exceed the binary file size limit, grouped by kind."""
    if "length" not in files.columns:
        return {}
    # Safe to collect: Spark already holds the full listing, and only the few largest files match.
    oversized_files = files.filter(
        F.col("length") > _max_binary_file_length(files.sparkSession)
    )
    return dict(
        oversized_files.groupBy("kind").agg(F.collect_list("file_path")).collect()
    )


def read_text_file_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read and classify text files, returning one ``text`` row per LF-delimited line.

    Line order within a file is given by ``block`` (the input split offset), then ``place``. Lines with invalid
    UTF-8 have null text.
    """
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    lines = spark.read.text(escaped_paths, lineSep="\n").selectExpr(
        _DECODED_PATH_EXPR.format("_metadata.file_path"),
        "try_validate_utf8(value) AS text",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    return classify_files(lines)


def classify_files(files: DataFrame, *kinds: str) -> DataFrame:
    """Keep files whose full name matches one of ``kinds`` (default: all), adding ``kind`` and ``version``."""
    cases = " ".join(
        f"WHEN file_path RLIKE r'{EXPORT_KINDS[name].pattern}' THEN '{name}'"
        for name in kinds or EXPORT_KINDS
    )
    version_expr = (
        r"try_cast(regexp_extract(file_path, r'([0-9]+)\.[a-z]+\z') AS BIGINT)"
    )
    return files.selectExpr(
        "*", f"CASE {cases} END AS kind", f"{version_expr} AS version"
    ).filter("kind IS NOT NULL")


def catalog_files(files: DataFrame, *kinds: str) -> DataFrame:
    """Classify files and add ``kind_files`` (the file count per kind) and ``is_current``.

    All yearly archives are current. A snapshot is current only if it has the latest version of its kind.
    """
    classified = classify_files(files, *kinds)
    kind_stats = classified.groupBy("kind").agg(
        F.expr("max(version) AS newest"), F.expr("count(*) AS kind_files")
    )
    is_current = F.col("kind").isin(*YEARLY_KINDS) | F.expr("version = newest")
    catalog = classified.join(F.broadcast(kind_stats), "kind")
    return catalog.select(
        *classified.columns, is_current.alias("is_current"), "kind_files"
    )


def get_current_files(files: DataFrame, *kinds: str) -> DataFrame:
    """Return the classified files to load: all yearly archives and the latest snapshots."""
    if kinds and set(kinds) <= set(YEARLY_KINDS):
        return classify_files(files, *kinds)
    return (
        catalog_files(files, *kinds)
        .filter("is_current")
        .drop("is_current", "kind_files")
    )


def count_files(files: DataFrame) -> DataFrame:
    """Return the total file count, current file count and version range for each kind."""
    return (
        catalog_files(files)
        .groupBy("kind")
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("count_if(is_current) AS n_current"),
            F.expr("min(version) AS first_version"),
            F.expr("max(version) AS last_version"),
        )
    )


def find_missing_files(
    files: DataFrame, run_year: int, first_year: int = FIRST_EXPORT_YEAR
) -> DataFrame:
    """Return the files expected for ``run_year`` that are not present in any folder.

    A complete download has archives for every completed year and snapshots dated January 1 (UTC) of ``run_year``.
    """
    year_start_epoch = int(datetime(run_year, 1, 1, tzinfo=UTC).timestamp())
    expected_rows = [
        {"kind": name, "version": version, "file_name": kind.file_name(version)}
        for name, kind in EXPORT_KINDS.items()
        for version in (
            range(first_year, run_year) if kind.yearly else [year_start_epoch]
        )
    ]
    existing_versions = classify_files(files).select("kind", "version").distinct()
    expected_files = files.sparkSession.createDataFrame(
        pa.Table.from_pylist(expected_rows)
    )
    return expected_files.join(existing_versions, ["kind", "version"], "left_anti")


def _max_binary_file_length(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
