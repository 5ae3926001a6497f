"""Parse export files into typed tables and track every rejected file and record."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grantgraph.functions.parsing import null_if_missing, parse_as
from grantgraph.operators.lineage import store, store_with_metrics
from grantgraph.operators.skew import SizedTable, lookup_join, ensure_parallelism
from grantgraph.sources import decoding
from grantgraph.sources.decoding import (
    BROKEN_TEXT,
    COMPLETE,
    HEADER,
    PADDED,
    SKIPPED,
    WITHDRAWN,
)
from grantgraph.sources.downloads import (
    EXPORT_KINDS,
    classify_files,
    find_oversized_files,
    read_text_file_lines,
)
from grantgraph.sources.text_blocks import with_running_quote_state
from grantgraph.sources.zipped_csv import read_zipped_csv

REJECTED_LINES_SCHEMA = (
    "file_path STRING, kind STRING, line_no BIGINT, reason STRING, fields ARRAY<STRING>"
)
_LINES_SCHEMA = "file_path STRING, kind STRING, version BIGINT, line_no BIGINT, status STRING, fields ARRAY<STRING>"
IS_VALID = f"status IN ('{COMPLETE}', '{PADDED}')"

DECLARED_HEADERS = {
    name: [kind.header(column) for column in kind.columns.names]
    for name, kind in EXPORT_KINDS.items()
}


def decode_files(
    files: DataFrame, headers: Mapping[str, Sequence[str]] = DECLARED_HEADERS
) -> DataFrame:
    """Decode classified files into one line per record, plus a line 0 per file. See ``sources.decoding``.

    The ``fields`` of a valid record follow the ``headers`` for its kind, matched to the file's header by name. Kinds
    not in ``headers`` keep the file's original fields. Files read from a folder can be of any size.
    """
    contents = ensure_parallelism(
        files.select("file_path", "kind", "version", "content"), "file_path"
    )
    lines = contents.where("content IS NOT NULL").mapInArrow(
        partial(decoding.decode_batches, headers=headers), _LINES_SCHEMA
    )
    for kind, paths in find_oversized_files(files).items():
        if EXPORT_KINDS[kind].yearly:
            streamed_lines = classify_files(
                read_zipped_csv(files.sparkSession, paths, headers.get(kind)), kind
            )
        else:
            streamed_lines = _decode_oversized_files(
                read_text_file_lines(files.sparkSession, paths), headers
            )
        lines = lines.unionByName(streamed_lines)
    return lines


def decode_and_materialize(
    files: DataFrame, headers: Mapping[str, Sequence[str]] = DECLARED_HEADERS
) -> DataFrame:
    """Decode classified files and store the result with ``materialize_lines``."""
    return materialize_lines(decode_files(files, headers))


def materialize_lines(lines: DataFrame) -> DataFrame:
    """Materialize decoded lines, partitioned by kind and status so readers can prune partitions.

    A large file may turn out to be corrupt after some of its records have been written. In that case only its
    line 0, which holds the rejection reason, is returned.
    """
    lines, metrics = store_with_metrics(
        lines, "kind", "status", n_withdrawn=f"count_if(status = '{WITHDRAWN}')"
    )
    if not metrics["n_withdrawn"]:
        return lines
    corrupt_files = lines.where(f"status = '{WITHDRAWN}'").selectExpr(
        "file_path", "true AS is_damaged"
    )
    flagged_lines = lookup_join(
        lines.where(f"status != '{WITHDRAWN}'"), corrupt_files, "file_path", "left"
    )
    return flagged_lines.where("line_no = 0 OR is_damaged IS NULL").drop("is_damaged")


def get_valid_records(lines: DataFrame, kind: str, *extra_columns: str) -> DataFrame:
    """Return one kind's valid records as typed columns, with ``file_path``, ``line_no`` and the ``version_column``."""
    columns = [
        _parse_column(kind, index) for index in range(len(EXPORT_KINDS[kind].columns))
    ]
    valid_lines = lines.where(f"kind = '{kind}' AND {IS_VALID}")
    return valid_lines.select(
        "file_path", "line_no", version_column(kind), *columns, *extra_columns
    )


def version_column(kind: str) -> Column:
    """Return ``version`` as ``file_year`` for yearly kinds or ``snapshot_epoch`` for snapshots."""
    return F.expr(
        "try_cast(version AS INT) AS file_year"
        if EXPORT_KINDS[kind].yearly
        else "version AS snapshot_epoch"
    )


def get_rejected_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return unreadable files (line 0) and records with too many fields, each with a rejection ``reason``."""
    rejected_lines = lines.where(f"NOT {IS_VALID} AND status != '{HEADER}'")
    return rejected_lines.selectExpr(
        "file_path", "kind", "line_no", "status AS reason", "fields", *extra_columns
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Report whether each recognized file, current or not, is readable, and count the records to drop or repair."""
    is_missing_id = F.coalesce(
        *(
            F.when(F.expr(f"kind = '{kind}'"), F.isnull(_parse_column(kind, 0)))
            for kind in EXPORT_KINDS
        )
    )
    conditions = {
        "n_records": F.expr("line_no > 0"),
        "n_skipped": F.col("status") == SKIPPED,
        "n_padded": F.col("status") == PADDED,
        "n_without_id": F.expr(IS_VALID) & is_missing_id,
    }
    is_readable = F.bool_or(F.col("status") == HEADER)
    counts = (
        F.when(is_readable, F.count_if(cond)).otherwise(0).alias(name)
        for name, cond in conditions.items()
    )
    lines = decode_files(
        classify_files(files),
        {kind: headers[:1] for kind, headers in DECLARED_HEADERS.items()},
    )
    return lines.groupBy("file_path", "kind").agg(
        is_readable.alias("readable"), *counts
    )


def _decode_oversized_files(
    lines: DataFrame, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Decode ``read_text_file_lines`` output in chunks, each holding the records that start in one input block."""
    # Materialize so that every pass sees the same block offsets and row IDs.
    lines = store(lines)
    file_columns = ["file_path", "kind", "version"]
    corrupt_files = SizedTable.of(
        lines.where("text IS NULL").select(*file_columns).distinct()
    )
    lines = corrupt_files.join_to(lines, "file_path", "left_anti")
    boundaries = SizedTable.of(_find_record_boundaries(lines))
    lines = boundaries.join_to(lines, ["file_path", "block"])
    lines = lines.withColumn(
        "first_no", F.expr("if(place >= first_place, own_no, earlier_no)")
    )

    def decode_chunks(
        chunks: DataFrame, file_headers: Mapping[str, list[str]]
    ) -> DataFrame:
        chunks = chunks.repartition(max(boundaries.n_rows, 1), "file_path", "first_no")
        sorted_lines = chunks.sortWithinPartitions(
            "file_path", "first_no", "block", "place"
        ).select(*file_columns, "first_no", "text")
        return sorted_lines.mapInArrow(
            partial(decoding.decode_pieces, headers=headers, file_headers=file_headers),
            _LINES_SCHEMA,
        )

    header_lines = store(decode_chunks(lines.where("first_no = 0"), {}))
    records = decode_chunks(
        lines, dict(header_lines.select("file_path", "fields").collect())
    )
    return records.union(header_lines).union(
        corrupt_files.rows.selectExpr(
            *file_columns, "0L", f"'{BROKEN_TEXT}'", "array()"
        )
    )


def _find_record_boundaries(lines: DataFrame) -> DataFrame:
    """Return each block's chunk start (``first_place``, if any) and the first line numbers of it and the prior chunk."""
    keys = ["file_path", "block"]
    file_window = Window.partitionBy("file_path").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.select(*keys, "place", "text")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "place")
    )
    summaries = blocks.mapInArrow(
        decoding.outline_blocks, from_arrow_schema(decoding.BLOCKS)
    )
    transitions = summaries.selectExpr(
        "*", "outside.in_quotes AS from_outside", "inside.in_quotes AS from_inside"
    )

    parse_result = F.when(
        F.lag("from_outside").over(file_window), F.col("inside")
    ).otherwise(F.col("outside"))
    resolved = (
        with_running_quote_state(transitions, file_window)
        .select(*keys, parse_result.alias("reading"))
        .select(*keys, "reading.*")
    )
    record_offset = F.coalesce(F.sum("n_records").over(preceding_window), F.lit(0))
    numbered = resolved.withColumn("own_no", record_offset + F.col("n_before_first"))
    prev_chunk_start = F.max(F.expr("if(first_place IS NULL, NULL, own_no)")).over(
        preceding_window
    )
    return numbered.select(
        *keys,
        "first_place",
        "own_no",
        F.coalesce(prev_chunk_start, F.lit(0)).alias("earlier_no"),
    )


def _parse_column(kind: str, index: int) -> Column:
    field = EXPORT_KINDS[kind].columns[index]
    return parse_as(null_if_missing(F.get("fields", index)), field.dataType).alias(
        field.name
    )
