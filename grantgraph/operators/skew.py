"""Join and repartitioning helpers for skewed data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store_with_metrics

# Maximum rows per group, or row pairs per join key, that a single task should process.
TASK_ROWS = 1_000_000
# Broadcast size limits. The library always measures a table before broadcasting it.
BROADCAST_BYTES = 256 * 1024 * 1024
BROADCAST_ROWS = 2_000_000

Keys = str | Sequence[str]

# Up to this many matches per row, input size is an adequate estimate of a join's cost.
_MODEST_FAN_OUT = 100
_SIZE_AGGREGATES = {
    "n_rows": "count(*)",
    "n_bytes": "sum(octet_length(to_json(struct(*))))",
}
_SCAN_NODE_TYPES = (
    "LogicalRelation",
    "DataSourceV2Relation",
    "HiveTableRelation",
    "LogicalRDD",
    "Range",
)


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A side that was just grouped by the join key violates the first
    condition, and a subsequent aggregation on that key violates the second. An extra join column derived from
    the key forces dedicated shuffles for the join. It holds a single bit because a full hash would not compress.
    A side that turns out to be small is still broadcast.
    """
    keys = _as_list(on)
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"The two sides disagree on the type of {key}")
    select_exprs = ("*", f"hash(`{'`, `'.join(keys)}`) & 1 AS _route")
    return (
        left.selectExpr(*select_exprs)
        .join(right.selectExpr(*select_exprs), [*keys, "_route"], how)
        .drop("_route")
    )


@dataclass(frozen=True)
class SizedTable:
    """A materialized table whose size was measured on write. ``is_small`` indicates whether it can be broadcast."""

    rows: DataFrame
    n_rows: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> "SizedTable":
        """Materialize and measure ``df``, estimating its size in bytes from its JSON length."""
        stored_df, metrics = store_with_metrics(df, **_SIZE_AGGREGATES)
        return cls(
            stored_df,
            metrics["n_rows"],
            _fits_broadcast_limits(
                metrics["n_rows"], metrics["n_bytes"], broadcast_rows
            ),
        )

    def join_to(self, left: DataFrame, on: Keys, how: str = "inner") -> DataFrame:
        """Join ``left`` to this table, using a broadcast join if the table is small and ``skew_join`` otherwise."""
        if self.is_small:
            return left.join(F.broadcast(self.rows), _as_list(on), how)
        return skew_join(left, self.rows, on, how)


def can_broadcast(df: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> bool:
    """Check ``df`` against the broadcast limits as ``SizedTable`` does, without materializing it."""
    return _fits_broadcast_limits(
        *df.selectExpr(*_SIZE_AGGREGATES.values()).first(), broadcast_rows
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join a wide ``df`` to a narrow lookup table of any size, broadcasting the lookup table if it is small enough."""
    return SizedTable.of(lookup_df, broadcast_rows).join_to(df, on, how)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Keys, tile_pairs: int = TASK_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, bounding the number of row pairs that one task produces per key.

    AQE detects skew by input size, so it misses a key with a few thousand rows on each side. The rows of such
    keys are salted into a grid of tiles, and each tile is joined independently.
    """
    return _with_hot_keys_tiled(
        _fixed_partition_join, left, right, _as_list(on), tile_pairs
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    tile_pairs: int = TASK_ROWS,
    most_right: int | None = None,
) -> DataFrame:
    """Perform an inner join where ``right`` usually has few rows per key and ``left`` may have any number.

    Keys that are hot on both sides are tiled as in ``tiled_join``, and all others use ``skew_join``. The left side is
    counted only if the right side has a hot key. That check is skipped if the row bound ``most_right`` rules one out.
    """
    has_low_fan_out = most_right is not None and most_right <= _MODEST_FAN_OUT
    if has_low_fan_out or not has_hot_key(
        right.dropna(subset=_as_list(on)), on, _MODEST_FAN_OUT
    ):
        return skew_join(left, right, on)
    return _with_hot_keys_tiled(skew_join, left, right, _as_list(on), tile_pairs)


def has_hot_key(df: DataFrame, keys: Keys, limit: int = TASK_ROWS) -> bool:
    """Return whether any key has more than ``limit`` rows. Only the key columns are read."""
    return not df.groupBy(*_as_list(keys)).count().filter(f"count > {limit}").isEmpty()


def ensure_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work. ``keys`` should be (nearly) unique.

    Input that already has a partition for most cores is returned unchanged, as are streams, whose size is unknown.
    """
    if has_enough_partitions(df):
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # Hash the keys, because Spark optimizes away a repartition on keys that an earlier, coalesced shuffle already used.
    return (
        df.repartition(n_cores, F.xxhash64(*keys)) if keys else df.repartition(n_cores)
    )


def has_enough_partitions(df: DataFrame) -> bool:
    """Return whether ``ensure_parallelism`` would skip repartitioning ``df``."""
    return (
        df.isStreaming
        or 2 * count_input_partitions(df)
        > df.sparkSession.sparkContext.defaultParallelism
    )


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for an uncoalesced shuffle: the session setting, but at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: str, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Repartition an estimated ``n_rows`` rows by ``keys`` so that each task gets at most about ``task_rows``.

    Use this before grouping by nearly unique keys. Otherwise Spark partially aggregates everything a task has read or
    joined, which does not reduce the data for such keys and uses memory that grows with the table.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, ceil(n_rows / task_rows)),
        *keys,
    )


def count_input_partitions(df: DataFrame) -> int:
    """Sum the partition counts of the scans and explicit repartitions that feed ``df``, without running a job."""
    jvm_session = df.sparkSession._jsparkSession
    dataset_class = df.sparkSession._jvm.org.apache.spark.sql.classic.Dataset
    total = 0
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name in _SCAN_NODE_TYPES:
            total += (
                dataset_class.ofRows(jvm_session, node)
                .queryExecution()
                .toRdd()
                .getNumPartitions()
            )
        elif name.startswith("Repartition"):
            total += node.numPartitions()
        else:
            children = node.children()
            stack += (children.apply(i) for i in range(children.size()))
    return total


def _with_hot_keys_tiled(
    default_join: Callable[..., DataFrame],
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    tile_pairs: int,
) -> DataFrame:
    tagged_keys = (
        left.selectExpr(*keys, "1 AS l", "0 AS r")
        .union(right.selectExpr(*keys, "0", "1"))
        .dropna()
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        F.expr("double(sum(l)) AS l"), F.expr("double(sum(r)) AS r")
    )
    hot_key_grids = SizedTable.of(
        key_counts.filter(f"l * r > {tile_pairs}")
        .withColumn(
            "_rows",
            F.expr(f"ceil(least(l / sqrt({tile_pairs}), l * r / {tile_pairs}))"),
        )
        .selectExpr(*keys, "_rows", f"ceil(l * r / {tile_pairs} / _rows) AS _columns")
    )
    if not hot_key_grids.n_rows:
        return default_join(left, right, keys)

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        """Assign rows to tiles by hash. Duplicate rows are counted and distributed round-robin over consecutive tiles."""
        row_counts = (
            hot_key_grids.join_to(df, keys)
            .groupBy(*df.columns, "_rows", "_columns")
            .agg(F.expr("count(*) AS _n"))
        )
        return row_counts.selectExpr(
            "*", f"explode(sequence(0L, least(_n, {salt_axis}s) - 1)) AS _share"
        ).select(
            *df.columns,
            F.pmod(F.hash(*df.columns) + F.col("_share"), f"{salt_axis}s").alias(
                salt_axis
            ),
            F.expr(
                f"(_n - _share + {salt_axis}s - 1) DIV {salt_axis}s AS {salt_axis}_copies"
            ),
            F.expr(f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}"),
        )

    untiled = default_join(
        hot_key_grids.join_to(left, keys, "left_anti"),
        hot_key_grids.join_to(right, keys, "left_anti"),
        keys,
    )
    tiled = _fixed_partition_join(
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
        [*keys, "_row", "_column"],
    )
    with_duplicates = tiled.selectExpr(
        "*", "explode(sequence(1L, _row_copies * _column_copies)) AS _copy"
    )
    return untiled.union(with_duplicates.select(*untiled.columns))


def _fixed_partition_join(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Sort-merge join without partition coalescing or broadcasting, for when input size is a poor estimate of cost."""
    n_partitions = get_shuffle_partition_count(left.sparkSession)
    return (
        left.repartition(n_partitions, *keys)
        .hint("merge")
        .join(right.repartition(n_partitions, *keys), keys)
    )


def _fits_broadcast_limits(
    n_rows: int, n_bytes: int | None, broadcast_rows: int
) -> bool:
    return n_rows <= broadcast_rows and (n_bytes or 0) <= BROADCAST_BYTES


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
