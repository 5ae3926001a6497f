"""Manage scratch space and versioned output on the cluster's shared file system.

Output is written once to a new folder and committed with a marker file. An interrupted job therefore leaves the
previous version current, a rerun never reads partial output, and no output is ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SCRATCH_SETTING = "grantgraph.scratch.dir"
_COMMIT_MARKER = "_FINISHED"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions can fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="grantgraph-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    root = (
        spark.conf.get(SCRATCH_SETTING, "") or f"{get_shared_folder(spark)}/grantgraph"
    )
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Place all scratch folders created in this context under one new folder, and delete it on exit.

    DataFrames may read from scratch folders, so they must be written or collected before the context exits.
    """
    previous_root = spark.conf.get(SCRATCH_SETTING, "")
    folder = new_scratch_folder(spark, "run")
    spark.conf.set(SCRATCH_SETTING, folder)
    try:
        yield
    finally:
        spark.conf.set(SCRATCH_SETTING, previous_root)
        path, file_system = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the input file URIs of ``df`` in one JVM call; ``df.inputFiles()`` makes one call per file."""
    return df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", df._jdf.inputFiles()
    ).splitlines()


def input_file_table(df: DataFrame) -> DataFrame:
    """Return one ``uri`` row per input file of ``df``, reusing Spark's file listing without leaving the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    listing = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("uri")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    path, file_system = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` fully qualified, with its scheme and absolute path."""
    path, file_system = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    path, file_system = _resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a newly written folder to its final location, which must not already exist."""
    path, file_system = _resolve_hadoop_path(spark, location)
    if exists(spark, new_location) or not file_system.rename(
        path, _resolve_hadoop_path(spark, new_location)[0]
    ):
        raise OSError(f"Cannot rename {location} to {new_location}")


@dataclass(frozen=True)
class VersionedOutput:
    """An output with numbered versions, each stored in its own folder under ``root``."""

    spark: SparkSession
    root: str

    def finished(self, versions: Iterable[int] | None = None) -> dict[int, str]:
        """Map committed versions to their folders, in ascending order. If given, only ``versions`` are scanned."""
        version_glob = (
            "*"
            if versions is None
            else "{" + ",".join(f"{version:06d}" for version in versions) + "}"
        )
        pattern, file_system = _resolve_hadoop_path(
            self.spark, f"{self.root}/v{version_glob}_*/{_COMMIT_MARKER}"
        )
        folders = [
            status.getPath().getParent().getName()
            for status in file_system.globStatus(pattern) or ()
        ]
        return dict(
            sorted(
                (int(name[1:].split("_")[0]), f"{self.root}/{name}") for name in folders
            )
        )

    def latest(self) -> str | None:
        """Return the folder of the latest committed version, or ``None`` if there is none."""
        return next(reversed(self.finished().values()), None)

    def current(self) -> str:
        """Return the folder of the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        folder = self.latest()
        if folder is None:
            raise FileNotFoundError(f"No finished output in {self.root}")
        return folder

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it unless the block raises."""
        if version is None:
            version = max(self.finished(), default=0) + 1
        folder = f"{self.root}/v{version:06d}_{uuid.uuid4().hex[:8]}"
        yield folder
        create_marker(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def mark(self, version: int | None = None) -> str:
        """Publish an empty version and return its folder."""
        with self.publish(version) as folder:
            return folder


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``Path`` and ``FileSystem`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
