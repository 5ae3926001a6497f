"""Top-N selection and row numbering that avoid shuffling an entire group or table to a single task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store
from grantgraph.operators.skew import TASK_ROWS, count_input_partitions

Order = Sequence[Column | str]

# Spark's default window group limit threshold. Up to this many rows per group, rank filters apply before the shuffle.
_GROUP_LIMIT = 1000
# Largest global top-N that is computed with one bounded heap per task.
_TABLE_LIMIT = 20_000
# The bits of a monotonically increasing ID that hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_rows(df: DataFrame, keys: Sequence[str], order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows of each group, or of the table if ``keys`` is empty, with a one-based ``rank``.

    For a small ``n``, each task keeps only its local top rows per group, so a hot key is reduced before the
    shuffle. A larger ``n`` is ranked using range partitioning.
    """
    if n > (_GROUP_LIMIT if keys else _TABLE_LIMIT):
        ranked_df = with_position(df, order_by, keys, "rank").withColumn(
            "rank", F.expr("rank + 1")
        )
    else:
        candidates = df if keys else _global_top_rows(df, order_by, n)
        ranked_df = candidates.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    return ranked_df.filter(f"rank <= {n}")


def first_rows(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group, keeping all columns."""
    return top_rows(df, keys, order_by, 1).drop("rank")


def last_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group, keeping all columns."""
    return first_rows(df, keys, [F.desc(column) for column in order_by])


def with_preceding_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Order,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the running total of ``weight`` within each group, excluding the current row.

    The table is range-partitioned, which can split large groups. Each partition computes a local running total
    and adds the group's total from earlier partitions. The partitioned table is materialized because range
    boundaries are sampled, and both of its consumers must see the same ones.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    segmented_df = store(partitioned_df).withColumn("_piece", F.struct(*keys, "_range"))
    preceding_frame = (Window.unboundedPreceding, -1)

    offset_window = (
        Window.partitionBy(*(f"_piece.{key}" for key in keys))
        .orderBy("_piece._range")
        .rowsBetween(*preceding_frame)
    )
    segment_totals = segmented_df.groupBy("_piece").agg(F.sum(weight).alias("_total"))
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    offsets = segment_totals.select(
        "_piece", F.sum("_total").over(offset_window).alias("_carried")
    ).dropna(subset="_carried")

    local_total = F.sum(weight).over(
        Window.partitionBy("_piece").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    running_total = F.coalesce(local_total, F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return segmented_df.join(F.broadcast(offsets), "_piece", "left").select(
        *df.columns, running_total.alias(output_col)
    )


def with_position(
    df: DataFrame,
    order_by: Order,
    keys: Sequence[str] = (),
    output_col: str = "position",
) -> DataFrame:
    """Add a zero-based row number within each group, or over the whole table if ``keys`` is empty."""
    return with_preceding_total(df, output_col, F.lit(1), order_by, keys)


def _global_top_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Merge each partition's top ``n`` rows into a global top ``n``, in several rounds if too large for one task."""
    n_partitions = max(
        count_input_partitions(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    while n_partitions * n > TASK_ROWS:
        n_partitions = ceil(n_partitions * n / TASK_ROWS)
        local_top_rows = df.sortWithinPartitions(*order_by).filter(
            F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) < n
        )
        df = local_top_rows.repartition(n_partitions)
    return df.orderBy(*order_by).limit(n)
