"""Exact set similarity self-join using Jaccard similarity.

Items are sorted by ascending frequency. Two sets that overlap in ``o`` items share ``k`` of them within the
first ``size - o + k`` items of each (prefix filtering; Xiao et al. 2008, Wang et al. 2012), so the ``k``-subsets
of those prefixes serve as join keys. With a fixed vocabulary, the number of sets per item grows with the table,
whereas subset keys keep the groups small. Larger sets use a smaller ``k`` to bound their number of subsets.
"""

from collections.abc import Callable
from fractions import Fraction
from itertools import count
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store
from grantgraph.operators.skew import (
    SizedTable,
    get_shuffle_partition_count,
    lookup_join,
    skew_join,
    tiled_join,
)

# Sets are bucketed by the first item of each subset. A bucket is hot if either join side has more sets than this.
HOT_BUCKET_SETS = 32

_MAX_SUBSET_SIZE = 3
_SUBSETS_PER_SET = 64


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, many_sets: int = 1000
) -> DataFrame:
    """Every pair of rows of ``id, items, owner`` whose similarity is at least ``threshold``, once.

    Returns ``id_a, id_b, n_shared, n_either``, without the pairs of one non-null owner. An owner of more than
    ``many_sets`` sets may hold near copies only, so the largest such owner's sets never even meet. ``sets`` is
    read several times, and equal sets are best merged beforehand.
    """
    return _verify_candidate_pairs(
        sets,
        tiled_join(
            *_prepare_join_sides(sets, threshold, many_sets)(_MAX_SUBSET_SIZE), "key"
        ),
        threshold,
    )


def find_similar_sets_and_hot_buckets(
    sets: DataFrame,
    threshold: Fraction,
    many_sets: int = 1000,
    crowd_sets: int = HOT_BUCKET_SETS,
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``find_similar_sets``, but return hot buckets separately so the pair count is linear in the number of sets.

    Hot buckets are returned as ``crowd, side, id`` rows, or None if there are none. Every similar pair missing from
    the result has its sets on opposite sides of some hot bucket. If any set is on both sides of a bucket, every set
    on that bucket's true side is also on its false side.

    Buckets are keyed by the first item of a subset, so a set's bucket count grows only with its item count and
    membership can be computed without enumerating subsets.
    """
    build_sides = _prepare_join_sides(sets, threshold, many_sets)
    smaller, larger = build_sides(1)
    members = smaller.selectExpr("lead", "true AS side", "id_a AS id").union(
        larger.selectExpr("lead", "false", "id_b")
    )
    bucket_sizes = members.groupBy("lead").agg(
        F.expr("greatest(count_if(side), count_if(NOT side)) AS n_sets")
    )
    hot_keys = SizedTable.of(
        bucket_sizes.filter(f"n_sets > {crowd_sets}").select("lead")
    )
    if not hot_keys.n_rows:
        return (
            _verify_candidate_pairs(
                sets, skew_join(*build_sides(_MAX_SUBSET_SIZE), "key"), threshold
            ),
            None,
        )
    filtered_sides = (
        hot_keys.join_to(side, "lead", "left_anti")
        for side in build_sides(_MAX_SUBSET_SIZE)
    )
    hot_buckets = hot_keys.join_to(members, "lead", "left_semi").withColumnRenamed(
        "lead", "crowd"
    )
    return (
        _verify_candidate_pairs(sets, skew_join(*filtered_sides, "key"), threshold),
        hot_buckets,
    )


def _prepare_join_sides(
    sets: DataFrame, threshold: Fraction, many_sets: int
) -> Callable[[int], tuple[DataFrame, DataFrame]]:
    """Return a function that builds both join sides from prefix subsets truncated to a given depth.

    Each set appears on both sides, as the smaller and as the larger set of a pair. Similar sets share the ``key`` of
    at least one untruncated subset. At depth 1, a set has one row per ``lead``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    # Minimum overlap of two similar sets, as a fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)
    sorted_sets = store(_sort_items_by_frequency(sets))

    # The smaller set of a pair determines k, so the larger side needs subsets for every k a smaller match could use.
    min_overlap = _ceil_product_sql("size", 2 * overlap_ratio)
    min_match_size = _ceil_product_sql("size", threshold)
    smaller_k = (
        f"least({min_overlap}, {_max_subset_size_sql('size', 2 * overlap_ratio)})"
    )
    min_k = (
        f"least({_ceil_product_sql(min_match_size, 2 * overlap_ratio)}, {smaller_k})"
    )
    max_k = f"least({min_overlap}, {_max_subset_size_sql(min_match_size, 2 * overlap_ratio)})"
    largest_owner = (
        sorted_sets.dropna()
        .groupBy("owner")
        .count()
        .orderBy(F.desc("count"), "owner")
        .first()
    )

    def build_sides(depth: int) -> tuple[DataFrame, DataFrame]:
        smaller = _generate_prefix_subsets(
            sorted_sets, f"array({smaller_k})", min_overlap, depth
        )
        smaller = smaller.toDF("key", "lead", "id_a", "owner_a", "size_a", "most_a")
        larger = _generate_prefix_subsets(
            sorted_sets,
            f"sequence({min_k}, {max_k if depth > 1 else min_k})",
            min_match_size,
            depth,
        )
        larger = larger.toDF("key", "lead", "id_b", "owner_b", "size_b", "most_b")
        if largest_owner and largest_owner["count"] > many_sets:
            owner_scoped_keys = {
                name: F.xxhash64(name, "of_largest") for name in ("key", "lead")
            }
            smaller = smaller.withColumn(
                "of_largest", F.col("owner_a").eqNullSafe(largest_owner["owner"])
            )
            allowed_flags = F.when(
                F.col("owner_b") == largest_owner["owner"], F.lit([False])
            ).otherwise(F.lit([False, True]))
            larger = larger.withColumn("of_largest", F.explode(allowed_flags))
            return smaller.withColumns(owner_scoped_keys), larger.withColumns(
                owner_scoped_keys
            )
        return smaller, larger

    return build_sides


def _verify_candidate_pairs(
    sets: DataFrame, joined: DataFrame, threshold: Fraction
) -> DataFrame:
    """Deduplicate the candidate pairs in ``joined`` and keep those that meet the Jaccard threshold."""
    overlap_ratio = threshold / (1 + threshold)
    candidates = (
        joined.filter(
            "(size_a < size_b OR size_a = size_b AND id_a < id_b) AND (owner_a = owner_b) IS NOT TRUE"
        )
        .filter(
            f"least(most_a, most_b) >= {_ceil_product_sql('size_a + size_b', overlap_ratio)}"
        )
        .select("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        candidates = skew_join(
            candidates,
            sets.selectExpr(f"id AS id_{side}", f"items AS items_{side}"),
            f"id_{side}",
        )
    return (
        candidates.selectExpr(
            "*", "size(array_intersect(items_a, items_b)) AS n_shared"
        )
        .selectExpr(
            "id_a",
            "id_b",
            "n_shared",
            "size(items_a) + size(items_b) - n_shared AS n_either",
        )
        .filter(f"n_shared >= {_ceil_product_sql('n_either', threshold)}")
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its item hashes as ``codes``, sorted by ascending item frequency."""
    set_items = sets.selectExpr("id", "owner", "explode(items) AS item")
    items_with_counts = lookup_join(
        set_items, set_items.groupBy("item").count(), "item"
    )
    codes_sql = (
        "sort_array(collect_list(struct(count, xxhash64(item) AS code))).code AS codes"
    )
    # Each set is later exploded into many subsets, so a small table must not be coalesced into one file.
    items_with_counts = items_with_counts.repartition(
        get_shuffle_partition_count(sets.sparkSession), "id"
    )
    return items_with_counts.groupBy("id", "owner").agg(
        F.expr("int(count(*)) AS size"), F.expr(codes_sql)
    )


def _generate_prefix_subsets(
    sorted_sets: DataFrame, subset_sizes: str, min_overlap: str, depth: int
) -> DataFrame:
    """Generate the hashed ``k``-subsets of each set's prefix, each with an upper bound on the overlap.

    The bound assumes that the subset holds the pair's first shared items. ``lead`` is the first item of a subset,
    and subsets are truncated to ``depth`` items.
    """
    slack_sql = f"int(size - greatest({min_overlap}, k)) AS slack"
    subsets = sorted_sets.selectExpr("*", f"explode({subset_sizes}) AS k").selectExpr(
        "*", slack_sql, "k AS key", "-1 AS last"
    )
    for position in range(depth):
        next_indices_sql = (
            f"if(k > {position}, sequence(last + 1, slack + {position}), array(last))"
        )
        subsets = subsets.withColumn("last", F.expr(f"explode({next_indices_sql})"))
        first_item = F.col("lead") if position else F.expr("codes[last]")
        subsets = subsets.withColumns(
            {"key": F.expr("xxhash64(key, codes[last])"), "lead": first_item}
        )
    return subsets.selectExpr(
        "key", "lead", "id", "owner", "size", "k + size - last - 1"
    )


def _max_subset_size_sql(size: str, overlap_ratio: Fraction) -> str:
    """Build SQL for the largest ``k`` that keeps a set of this size within ``_SUBSETS_PER_SET`` subsets."""
    cases = []
    for k in range(_MAX_SUBSET_SIZE, 1, -1):
        max_slack = next(
            slack for slack in count() if comb(slack + 1 + k, k) > _SUBSETS_PER_SET
        )
        cases.append(
            f"WHEN {size} - {_ceil_product_sql(size, overlap_ratio)} <= {max_slack} THEN {k}"
        )
    return f"CASE {' '.join(cases)} ELSE 1 END"


def _ceil_product_sql(value: str, factor: Fraction) -> str:
    """Build SQL for ``ceil(value * factor)`` using only integer arithmetic."""
    return f"((({value}) * {factor.numerator}L + {factor.denominator - 1}) DIV {factor.denominator})"
