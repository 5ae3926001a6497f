"""Co-bucketed storage for projects and abstracts, so that downstream jobs can join them without a shuffle.

Both tables are bucketed by application. An application with too many abstracts for one task would skew its
bucket, so these hot keys are stored separately and joined with a skew join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from grantgraph.annotation.records import TEXTS_PER_TASK, Records
from grantgraph.annotation.tagger import Tagger
from grantgraph.operators.skew import SizedTable
from grantgraph.session import run_concurrently
from grantgraph.sources.buckets import Bucketing
from grantgraph.sources.folders import VersionedOutput, qualify_path

_BUCKET_KEY = "application_id"
_TABLES = ("projects", "abstracts")


@dataclass(frozen=True)
class BucketedRecords(Records):
    """Records split into ``parts`` with disjoint applications. Each part is joined separately to preserve bucketing."""

    parts: Sequence[Records] = ()

    def texts(self) -> DataFrame:
        return self._of_all_parts(Records.texts)

    def tagged(
        self, tagger: Tagger, fields: Sequence[str], *attributes: str
    ) -> DataFrame:
        return self._of_all_parts(lambda part: part.tagged(tagger, fields, *attributes))

    def digests(self) -> DataFrame:
        return self._of_all_parts(Records.digests)

    def _of_all_parts(self, transform: Callable[[Records], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(transform, self.parts))


def save_bucketed(
    projects: DataFrame,
    abstracts: DataFrame,
    output_dir: str,
    n_buckets: int | None = None,
    task_rows: int = TEXTS_PER_TASK,
) -> BucketedRecords:
    """Publish the current projects and all abstract rows as bucketed tables, by default one bucket per shuffle partition.

    Each table is shuffled once. Returns the published records, loaded with ``read_bucketed``.
    """
    spark = projects.sparkSession
    tables = dict(zip(_TABLES, (projects, abstracts), strict=True))
    bucketing = Bucketing(
        _BUCKET_KEY, n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_keys = SizedTable.of(
        abstracts.groupBy(_BUCKET_KEY)
        .count()
        .filter(f"count > {task_rows}")
        .select(_BUCKET_KEY)
    )
    layout = spark.range(1).selectExpr(
        f"{bucketing.n_buckets} AS n_buckets", f"{hot_keys.n_rows}L AS n_crowded"
    )

    def write_table(name: str, version_dir: str) -> None:
        df = tables[name].filter(f"{_BUCKET_KEY} IS NOT NULL")
        bucketing.write(
            hot_keys.join_to(df, _BUCKET_KEY, "left_anti"),
            qualify_path(spark, f"{version_dir}/{name}"),
        )
        hot_keys.join_to(df, _BUCKET_KEY, "left_semi").write.parquet(
            f"{version_dir}/crowded_{name}"
        )

    with VersionedOutput(spark, output_dir).publish() as version_dir:
        run_concurrently(
            spark, (partial(write_table, name, version_dir) for name in tables)
        )
        layout.coalesce(1).write.parquet(f"{version_dir}/layout")
    return read_bucketed(spark, output_dir, task_rows)


def read_bucketed(
    spark: SparkSession, input_dir: str, task_rows: int = TEXTS_PER_TASK
) -> BucketedRecords:
    """Read the records most recently published by ``save_bucketed``, in this session or another."""
    version_dir = qualify_path(spark, VersionedOutput(spark, input_dir).current())
    n_buckets, n_hot_keys = (
        spark.read.schema("n_buckets INT, n_crowded BIGINT")
        .parquet(f"{version_dir}/layout")
        .first()
    )
    skewed = {
        name: spark.read.parquet(f"{version_dir}/crowded_{name}") for name in _TABLES
    }
    bucketed = {
        name: Bucketing(_BUCKET_KEY, n_buckets).read(
            spark, f"{version_dir}/{name}", skewed[name].schema
        )
        for name in _TABLES
    }
    parts = [Records(**bucketed, is_bucketed=True)] + [
        Records(**skewed, task_rows=task_rows)
    ] * bool(n_hot_keys)
    return BucketedRecords(
        *(bucketed[name].union(skewed[name]) for name in _TABLES),
        task_rows,
        parts=parts,
    )
