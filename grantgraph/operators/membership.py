"""Flag the rows of a large table that match a smaller key set, without shuffling the whole table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.skew import BROADCAST_ROWS, SizedTable


def mark_members(
    df: DataFrame,
    keys: DataFrame,
    flags: Mapping[str, str],
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add ``flags`` (flag name to source column) marking membership in ``keys``, a single column of distinct values.

    The keys are counted, and broadcast if small enough. Otherwise rows are prefiltered with a Bloom filter of
    ``broadcast_rows`` words, and only the candidates are shuffled for an exact join. Null is never a member.
    """
    members = SizedTable.of(
        keys.toDF("_key").withColumn("_is_member", F.lit(True)), broadcast_rows
    )
    false_flags = dict.fromkeys(flags, F.lit(False))
    if not members.n_rows:
        return df.withColumns(false_flags)
    if members.is_small:
        return _add_membership_flags(df, members, flags)

    bloom_filter = (
        _with_bloom_filter_bits(members.rows, "_key", broadcast_rows)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_filter"))
    )
    probed_df = df.withColumn("_passes", F.lit(False))
    for column in flags.values():
        probed_df = _with_bloom_filter_bits(probed_df, column, broadcast_rows).join(
            F.broadcast(bloom_filter), "_word", "left"
        )
        probed_df = probed_df.selectExpr(
            *df.columns, "_passes OR (_filter & _bits) <=> _bits AS _passes"
        )
    unmatched_df = (
        probed_df.filter("NOT _passes").drop("_passes").withColumns(false_flags)
    )
    return unmatched_df.union(
        _add_membership_flags(
            probed_df.filter("_passes").drop("_passes"), members, flags
        )
    )


def _add_membership_flags(
    df: DataFrame, members: SizedTable, flags: Mapping[str, str]
) -> DataFrame:
    for flag, column in flags.items():
        joined_df = members.join_to(
            df.withColumn("_key", F.col(column)), "_key", "left"
        )
        df = joined_df.selectExpr(*df.columns, f"_is_member IS NOT NULL AS {flag}")
    return df


def _with_bloom_filter_bits(df: DataFrame, column: str, n_words: int) -> DataFrame:
    """Add each value's word index and three-bit mask for a blocked Bloom filter (Putze et al. 2007)."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    hashed_df = df.withColumn("_hash", F.xxhash64(column))
    return hashed_df.selectExpr(
        *df.columns,
        f"pmod(shiftright(_hash, 18), {n_words}) AS _word",
        f"{mask_sql} AS _bits",
    )
