"""Tests that TSV files from other tools are read once and parsed in parallel. All irregular input is synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException

from grantgraph.sources.text_blocks import read_split_tsv
from tests.compare import collect_sorted_rows

# Maps each raw TSV field to its parsed value.
FIELDS = {
    "": None,
    '""': "",
    " é🧬 ": " é🧬 ",
    '5" disk': '5" disk',
    '"a\tb"': "a\tb",
    '"""\n"""': '"\n"',
    '"\r\n\n"': "\r\n\n",
    '"\t""\n\t"': '\t"\n\t',
    '"closed" and more"': 'closed and more"',
    '"' + "long\n" * 25 + '"': "long\n" * 25,
}


def collect_in_load_order(df) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("load_order").drop("load_order").collect()]


@pytest.mark.parametrize(
    ("name", "line_end"), [("one.tsv.gz", "\n"), ("split.tsv", "\r\n")]
)
def test_parses_fields_spanning_lines_and_blocks(
    spark, tmp_path, configure, name, line_end
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 2000 if name == "split.tsv" else 2**27}
    )
    rng = random.Random(1)
    rows = [rng.choices(list(FIELDS), k=3) for _ in range(50)]
    text = line_end.join(
        ["", 'load_order\t"two\nlines"\t', *map("\t".join, rows), "", ""]
    )
    content = b"\xef\xbb\xbf" + text.encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )

    header, records_df = read_split_tsv(spark, str(tmp_path / name), block_lines=20)
    actual_rows = collect_in_load_order(records_df)
    assert actual_rows == [tuple(map(FIELDS.get, row)) for row in rows]
    stdlib_rows = [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter="\t") if row
    ]
    assert [
        header,
        *([value or "" for value in row] for row in actual_rows),
    ] == stdlib_rows


def test_gzip_file_is_read_once_and_parsed_in_parallel(spark, tmp_path):
    (tmp_path / "a.tsv.gz").write_bytes(
        gzip.compress("\n".join(["n", *map(str, range(4000))]).encode())
    )
    _, records_df = read_split_tsv(spark, str(tmp_path / "a.tsv.gz"), block_lines=500)
    assert all(path.endswith(".parquet") for path in records_df.inputFiles())
    partition_ids = set(
        collect_sorted_rows(records_df.selectExpr("spark_partition_id()"))
    )
    assert len(partition_ids) >= min(4, spark.sparkContext.defaultParallelism)
    assert collect_in_load_order(records_df) == [(str(n),) for n in range(4000)]


def test_reads_part_files_in_numeric_order_and_allows_empty_parts(spark, tmp_path):
    for part_index, text in (
        (10, "n\nlast\n"),
        (9, "n\r\nfirst\r\n"),
        (8, "n\n"),
        (7, ""),
    ):
        (tmp_path / f"part-{part_index}.tsv.gz").write_bytes(
            gzip.compress(text.encode())
        )
    header, records_df = read_split_tsv(spark, str(tmp_path))
    assert (header, collect_in_load_order(records_df)) == (
        ["n"],
        [("first",), ("last",)],
    )


@pytest.mark.parametrize(
    ("parts", "message"),
    [
        (["a\n1\n", "b\n1\n"], "differ"),
        (["a\tb\n1\n"], "2 fields"),
        (['a\n"open\n1\n'], "never closed"),
    ],
)
def test_rejects_malformed_files(spark, tmp_path, parts, message):
    for part_index, text in enumerate(parts):
        (tmp_path / f"{part_index}.tsv").write_text(text)
    with pytest.raises((ValueError, PySparkException), match=message):
        read_split_tsv(spark, str(tmp_path))[1].collect()
