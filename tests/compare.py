"""Helpers for comparing results as multisets of rows, with a tolerance for floats."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from grantgraph.plans.sql import build_sql
from grantgraph.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(build_sql(query_name)).to_arrow_table()


def table(spark: SparkSession, column_names: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from ``rows`` and the comma-separated ``column_names``."""
    columns = zip(*rows, strict=True)
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(", "), map(list, columns), strict=True)))
    )


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, selecting only ``columns`` if any are given."""
    if columns:
        table = table.select(list(columns))
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return tuple(
            (type(v).__name__, repr(v) if isinstance(v, list | dict | None) else v)
            for v in floats_last
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[tuple],
    rel: float = 1e-9,
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else sort_rows(expected)
    )

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=rel, abs_tol=rel * 1e-4)
            if both_floats
            else a == b
        )

    for row, other in zip(actual_rows, expected_rows, strict=False):
        assert row == other or (
            len(row) == len(other) and all(map(values_match, row, other))
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, data_dir: str, query_name: str
) -> None:
    expected = run_reference_sql(data_dir, query_name)
    assert actual.schema.names == expected.schema.names
    assert_rows(actual, expected)
