"""Tests for concurrent split-table writes in a single Spark session."""

import time
from functools import partial
from threading import Event
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from grantgraph.session import run_concurrently
from grantgraph.sources.tables import write_split_tables

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_split_write_keeps_config_when_concurrent_write_finishes(spark, tmp_path):
    df = spark.range(10).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') AS table_name")
    original_setting = spark.conf.get(MAX_WRITERS_SETTING)
    observed_settings = []
    original_write = DataFrameWriter.parquet
    write_started, write_finished = Event(), Event()

    def slow_write(writer: DataFrameWriter, path: str, **options: str) -> None:
        if write_started.is_set():
            write_finished.wait(60)
        else:
            write_started.set()
            time.sleep(0.5)
        observed_settings.append(spark.conf.get(MAX_WRITERS_SETTING))
        original_write(writer, path, **options)

    def run_split_write(name: str) -> None:
        if name == "second":
            write_started.wait(60)
        write_split_tables(df, str(tmp_path / name), ["even", "odd"])
        write_finished.set()

    with patch.object(DataFrameWriter, "parquet", slow_write):
        run_concurrently(
            spark,
            [partial(run_split_write, "first"), partial(run_split_write, "second")],
        )
    assert (
        observed_settings == ["3", "3"]
        and spark.conf.get(MAX_WRITERS_SETTING) == original_setting
    )
    assert spark.read.parquet(str(tmp_path / "second" / "odd")).count() == 5
