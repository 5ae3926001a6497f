"""Read Parquet tables from a data folder, and write and publish job output."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantgraph.schemas import TABLE_SCHEMAS
from grantgraph.session import run_concurrently
from grantgraph.sources.folders import VersionedOutput, exists, rename

# By default, a file stream ignores files more than a week older than the newest file it has seen.
FOREVER = "36500d"
# Spark sorts each task's rows by target table unless the concurrent writer limit exceeds the number of open files.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# The setting is shared across threads, and a write planned without a sort fails if another thread restores it.
_MAX_WRITERS_LOCK = Lock()


@dataclass(frozen=True)
class DataFolder:
    """A folder storing each table in ``schemas.TABLE_SCHEMAS`` as ``<name>.parquet`` (a file or a folder of parts)."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, f"{self.path}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each part file once."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream rejects a direct path to a single file, but accepts a glob that matches it.
        return reader.option("maxFileAge", FOREVER).parquet(
            f"{self.path}/{{{name}.parquet}}"
        )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def write_split_tables(df: DataFrame, folder: str, table_names: Sequence[str]) -> None:
    """Write new tables under ``folder`` in a single pass, routing each row by its ``table_name`` column."""
    conf = df.sparkSession.conf
    with _MAX_WRITERS_LOCK:
        previous_max_writers = conf.get(_MAX_WRITERS_SETTING, None)
        conf.set(_MAX_WRITERS_SETTING, len(table_names) + 1)
        try:
            df.write.parquet(f"{folder}/_split", partitionBy="table_name")
        finally:
            if previous_max_writers is None:
                conf.unset(_MAX_WRITERS_SETTING)
            else:
                conf.set(_MAX_WRITERS_SETTING, previous_max_writers)
    for name in table_names:
        partition_path = f"{folder}/_split/table_name={name}"
        if exists(df.sparkSession, partition_path):
            rename(df.sparkSession, partition_path, f"{folder}/{name}")
        else:
            df.drop("table_name").limit(0).write.parquet(f"{folder}/{name}")


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write new Parquet tables concurrently and return DataFrames that read them back."""
    written_dfs = run_concurrently(
        spark,
        (partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()),
    )
    return dict(zip(tables, written_dfs, strict=True))


def publish_tables(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically publish a new version of the tables under ``root`` and return DataFrames that read them back."""
    with VersionedOutput(spark, root).publish() as folder:
        return write_tables(spark, folder, tables)


def read_published(
    spark: SparkSession, root: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a table from the latest committed version under ``root``."""
    return spark.read.schema(schema).parquet(
        f"{VersionedOutput(spark, root).current()}/{name}"
    )
