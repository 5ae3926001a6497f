"""Incremental ingestion of yearly archives as they land in a download folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grantgraph.schemas import INT, LONG, STRING, build_struct
from grantgraph.session import run_concurrently
from grantgraph.sources.batch_tables import AppendOnlyTable
from grantgraph.sources.downloads import EXPORT_KINDS, YEARLY_KINDS, classify_files
from grantgraph.sources.exports import (
    REJECTED_LINES_SCHEMA,
    get_valid_records,
    get_rejected_lines,
    decode_and_materialize,
)
from grantgraph.sources.folders import VersionedOutput
from grantgraph.streaming.editions import ArchiveEditions
from grantgraph.streaming.jobs import StreamJob


class ArchiveIngest(StreamJob):
    """Appends the valid records of one yearly export ``kind`` to ``records``, and unreadable input to ``rejected``.

    The stream must deliver each file exactly once and fully written. With ``force``, the job restarts in a new folder
    and therefore reprocesses every file.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str, force: bool = False):
        if kind not in YEARLY_KINDS:
            raise ValueError(
                f"Only yearly archives can be appended: {', '.join(YEARLY_KINDS)}"
            )
        super().__init__(spark, _resolve_load_folder(spark, f"{root}/{kind}", force))
        self.kind = kind
        schema = build_struct(
            build_struct(file_path=STRING, line_no=LONG, file_year=INT),
            EXPORT_KINDS[kind].columns,
        )
        self.records = AppendOnlyTable(spark, f"{self.root}/records", schema)
        self.rejected = AppendOnlyTable(
            spark, f"{self.root}/rejected", REJECTED_LINES_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = decode_and_materialize(classify_files(batch, self.kind))
        writes = [
            (self.records, get_valid_records(lines, self.kind)),
            (self.rejected, get_rejected_lines(lines)),
        ]
        run_concurrently(
            self.spark, (partial(table.add, df, batch_id) for table, df in writes)
        )

    def result(self) -> DataFrame:
        return self.records.read()


def get_incremental_state(
    spark: SparkSession, kind: str, output_dir: str, force: bool = False
) -> ArchiveEditions:
    """Return the ``ingest_incremental`` state for one export kind, including its ledger and quarantined input."""
    return ArchiveEditions(
        spark, _resolve_load_folder(spark, f"{output_dir}/{kind}", force), [kind]
    )


def ingest_incremental(
    spark: SparkSession,
    folder: str,
    kind: str,
    output_dir: str,
    force: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Load the archives of ``kind`` added to ``folder`` since the last run, and return the full table.

    An archive that is empty or partially written when first seen is quarantined, then loaded once it is complete. With
    ``replace``, an archive overwritten after loading replaces its earlier rows. ``force`` triggers a full reload.
    """
    state = get_incremental_state(spark, kind, output_dir, force)
    state.poll(folder, replace)
    return state.table(kind).drop("edition")


def _resolve_load_folder(spark: SparkSession, root: str, full_reload: bool) -> str:
    versions = VersionedOutput(spark, root)
    return versions.mark() if full_reload else versions.latest() or versions.mark()
