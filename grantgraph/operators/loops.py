"""Run iterative algorithms in a separately configured Spark session."""

import uuid
from contextlib import suppress
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from grantgraph.sources.folders import SCRATCH_SETTING, new_scratch_folder

_MIN_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 10_000_000


def create_non_adaptive_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Create a session on the same cluster, tuned for many uniform, unskewed iterations over about ``n_rows`` rows.

    Adaptive query execution only adds overhead for this workload, so the shuffle partition count is fixed. The
    caller's session is not modified.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level settings cannot be set at runtime, and already apply to the new session.
        with suppress(AnalysisException):
            session.conf.set(key, value)

    parallelism = min(
        spark.sparkContext.defaultParallelism, ceil(n_rows / _MIN_TASK_ROWS)
    )
    settings = {
        SCRATCH_SETTING: new_scratch_folder(spark, "loop"),
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": max(
            parallelism, ceil(n_rows / _MAX_TASK_ROWS), 1
        ),
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.analyzer.maxIterations": 1000,
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to ``session``, so that it is planned and executed with that session's settings."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
