"""Tests that streamed and in-memory archive reads return the same rows. Any corrupt input is synthetic."""

import io
import zipfile

import pyarrow as pa
import pytest
from grantgraph.sources.downloads import classify_files, read_download_folder
from grantgraph.sources.exports import decode_files, validate_files
from tests.compare import assert_rows, explain_plan


def make_stored_archive(n_lines: int) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "links.csv", "PMID\n" + "".join(f"{n}\n" for n in range(n_lines)) + "sound"
        )
    return buffer.getvalue()


def test_streamed_read_of_oversized_archives_matches_in_memory_read(
    spark, download_dir, configure
):
    def read_lines():
        return decode_files(
            classify_files(
                read_download_folder(spark, download_dir), "project", "abstract"
            )
        )

    in_memory_rows = read_lines().toArrow()
    configure({"spark.sql.sources.binaryFile.maxLength": 10})
    streamed_df = read_lines()
    assert "zipped_csv" in explain_plan(streamed_df)
    assert_rows(streamed_df, in_memory_rows)
