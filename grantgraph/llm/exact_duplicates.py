"""Exact deduplication that handles heavy hitters separately to avoid skew.

A Misra-Gries sketch finds digests that may account for a large fraction of the rows, and an exact count confirms
them. The IDs to keep for those digests are broadcast, so their duplicates are resolved map-side. Only the remaining
digests are shuffled.

Texts are duplicates when their SHA-256 digests match. No normalization is applied, except that null is treated as
empty. Each duplicate group keeps the row with the largest ``doc_id``; null IDs rank lowest.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.columns import null_to_empty, unwrap_row, wrap_row
from grantgraph.operators.lineage import store, store_with_count
from grantgraph.operators.ranking import last_rows
from grantgraph.operators.skew import skew_join

HEAVY_HITTER_SHARE = 0.001

# Spark's sketch reports every item whose share of the rows exceeds roughly this value divided by the counter count.
_COUNTER_MARGIN = 6
# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def mark_exact_duplicates(
    docs: DataFrame, heavy_hitter_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Repeated rows each count toward ``group_size`` and, being the same document, get the same ``kept`` flag. The full
    text is hashed regardless of length, and only its digest is shuffled.
    """
    digests, heavy_hitters = _compute_digests_and_heavy_hitters(
        docs, heavy_hitter_share
    )
    long_tail = digests.join(heavy_hitters, "digest", "left_anti")
    marked = digests.join(heavy_hitters, "digest").unionByName(
        skew_join(long_tail, _aggregate_duplicate_groups(long_tail), "digest")
    )
    return marked.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_hitter_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Keep exactly one full row per distinct text. Ties on ``doc_id`` are broken by the other columns."""
    _, heavy_hitters = _compute_digests_and_heavy_hitters(docs, heavy_hitter_share)
    wrapped = wrap_row(docs, digest=_text_digest(), doc_id=F.col("doc_id"))
    candidates = wrapped.join(heavy_hitters, "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    candidates = candidates.withColumn(
        "others", F.to_json(F.col("row").dropFields("text"))
    )
    return unwrap_row(last_rows(candidates, ["digest"], ["doc_id", "others"]))


def find_heavy_hitters(
    digests: DataFrame, n_rows: int, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find each duplicated ``digest`` in at least ``min_share`` of ``n_rows``, with its ``keep_id`` and ``group_size``.

    ``approx_top_k`` is Spark's mergeable Misra-Gries sketch (Anderson et al. 2017). It keeps a fixed number of
    counters per task, which bounds the number of candidates. At most ``1 / min_share`` of them can be confirmed.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError("The share of a heavy hitter must be between 0.00001 and 1")
    n_counters = ceil(_COUNTER_MARGIN / min_share)
    sketches = (
        digests.withColumn("merger", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merger")
        .agg(F.expr(f"approx_top_k_accumulate(digest, {n_counters}) AS summary"))
    )
    # Group by a constant because the global aggregation fails on empty input.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {n_counters}) AS summary")
    )
    candidates = merged.selectExpr(
        f"explode(approx_top_k_estimate(summary, {n_counters}).item) AS digest"
    )
    exact_counts = _aggregate_duplicate_groups(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
    )
    return exact_counts.filter(F.col("group_size") >= max(2, min_share * n_rows))


def _compute_digests_and_heavy_hitters(
    docs: DataFrame, min_share: float
) -> tuple[DataFrame, DataFrame]:
    digests, n_rows = store_with_count(
        docs.select("doc_id", _text_digest().alias("digest"))
    )
    return digests, F.broadcast(store(find_heavy_hitters(digests, n_rows, min_share)))


def _aggregate_duplicate_groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _text_digest() -> Column:
    return F.sha2(null_to_empty("text"), 256)
