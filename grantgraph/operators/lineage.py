"""Materialize and cache DataFrames for reuse, in ways that tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantgraph.sources.folders import new_scratch_folder
from grantgraph.sources.tables import write_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, *partition_by: str) -> DataFrame:
    """Eagerly materialize ``df`` as a Parquet table in the shared scratch folder, truncating its lineage.

    Unlike a checkpoint, the table is computed only once, and downstream plans get column pruning and its actual size.
    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    return write_table(df, new_scratch_folder(df.sparkSession, "step"), *partition_by)


def store_with_metrics(
    df: DataFrame, *partition_by: str, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` like ``store``, and evaluate SQL ``aggregates`` over all rows in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    return store(observed_df, *partition_by), observation.get


def store_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` like ``store``, and count the rows in the same pass."""
    stored_df, metrics = store_with_metrics(df, n_rows="count(*)")
    return stored_df, metrics["n_rows"]


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each step's shuffle files as soon as the step is materialized.

    Peak shuffle disk usage is then that of the largest step rather than the total of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
