"""Parquet tables bucketed by a key, so joins and window functions on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog. Reads and writes register an external table temporarily and then
drop it, which leaves the data files intact. A bucketed table is therefore just a folder and needs no persistent
metastore.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Bucketing:
    """A bucket spec that hashes ``key`` into ``n_buckets``. A table must be read with the spec it was written with."""

    key: str
    n_buckets: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new table with one file per bucket."""
        writer = df.repartition(self.n_buckets, self.key).write.bucketBy(
            self.n_buckets, self.key
        )
        with _temp_catalog_table(df.sparkSession) as name:
            writer.saveAsTable(name, "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the table, with one partition per bucket when the query plan can use a bucketed scan."""
        layout = (
            f"USING parquet CLUSTERED BY ({self.key}) INTO {self.n_buckets} BUCKETS"
        )
        with _temp_catalog_table(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) {layout} LOCATION :path",
                {"path": path},
            )
            return spark.table(name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"grantgraph_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
