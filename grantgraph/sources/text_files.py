"""Read and write tables as gzip TSV, CSV and JSON Lines. Each write creates a new folder of part files."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from grantgraph.schemas import ANNOTATION, STRING, build_struct

# Use RFC 4180 quoting. By default, Spark escapes with a backslash, trims whitespace on write, and auto-detects
# line endings, which alters CRLF inside fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit part file size because gzip is not splittable and each file is read by a single task.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 2_000_000,
}
# The reader maps unquoted empty fields to this sentinel and then to null, so "" remains an empty string.
_SENTINEL = uuid.uuid4().hex


def write_tsv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write gzip TSV with headers. Nulls are written as empty fields and empty strings as ``""``.

    Rows are sorted by the ``order_by`` columns, which are dropped from the output.
    """
    if order_by:
        df = df.orderBy(*order_by).drop(*order_by)
    df.write.options(**_CSV_OPTIONS, **_GZIP_OPTIONS, sep="\t", extension="tsv").csv(
        path
    )


def read_tsv(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = True
) -> DataFrame:
    """Read ``write_tsv`` output, with one task per part file. A header mismatch or malformed line fails the job.

    Use ``text_blocks.read_split_tsv`` for files from other tools, which can be arbitrarily large.
    """
    return _read_delimited(
        spark, path, schema, sep="\t", nullValue=_SENTINEL if keep_empty_text else ""
    )


def with_line_order(df: DataFrame) -> DataFrame:
    """Add ``load_order`` (part file, then row position) to a DataFrame returned directly by ``read_tsv``.

    Multiline files are never split, so a task reads each file's lines in order, even on a retry.
    """
    order_expr = "struct(length(_metadata.file_name) AS digits, _metadata.file_name, monotonically_increasing_id() AS line)"
    return df.withColumn("load_order", F.expr(order_expr))


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers, serializing structs and arrays as JSON strings."""
    nested_columns = {
        field.name: F.to_json(field.name, {"ignoreNullFields": False})
        for field in df.schema
        if _is_nested(field)
    }
    df.withColumns(nested_columns).write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Empty strings become null."""
    flat_schema = build_struct(
        **{
            field.name: STRING if _is_nested(field) else field.dataType
            for field in schema
        }
    )
    nested_columns = {
        field.name: F.from_json(field.name, field.dataType)
        for field in schema
        if _is_nested(field)
    }
    return _read_delimited(spark, path, flat_schema).withColumns(nested_columns)


def write_annotations(annotations: DataFrame, path: str) -> None:
    """Write annotations as UTF-8 JSON Lines, preserving empty arrays."""
    annotations.select(*ANNOTATION.names).write.json(path, ignoreNullFields=False)


def read_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Read annotations from JSON Lines. Fields not in the schema are ignored, and missing fields are null."""
    return spark.read.json(path, ANNOTATION, mode="FAILFAST")


def _read_delimited(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    reader = spark.read.options(
        **_CSV_OPTIONS, **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema, columnNameOfCorruptRecord=_SENTINEL)


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | StructType)
