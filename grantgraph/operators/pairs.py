"""Frequent pair mining (item co-occurrence within groups) and triangle counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import top_rows
from grantgraph.operators.skew import (
    has_hot_key,
    skew_join,
    ensure_parallelism,
    tiled_join,
)

# Maximum group size for enumerating pairs with a plain self-join.
MAX_SMALL_GROUP_SIZE = 256


def find_frequent_pairs(
    members: DataFrame,
    min_shared: int,
    max_small_group_size: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return the pairs ``a < b`` that share at least ``min_shared`` groups, given distinct ``group, item`` rows.

    ``n_shared`` counts the shared groups, and ``n_a`` and ``n_b`` count all groups of each item. The result is exact.
    Infrequent items are pruned first. Groups that are still large are handled with prefix filtering, see
    ``_count_with_large_groups``.
    """
    frequent_items = (
        members.groupBy("item")
        .agg(F.expr("count(*) AS n"))
        .filter(f"n >= {min_shared}")
    )
    members = store(
        ensure_parallelism(
            skew_join(members, frequent_items, "item"), "group", "item"
        ).select("group", "item", "n")
    )
    if has_hot_key(members, "group", max_small_group_size):
        pair_counts = _count_with_large_groups(
            members, min_shared, max_small_group_size
        )
    else:
        pair_counts = _count_pairs(
            members.toDF("group", "a", "n_a").join(
                members.toDF("group", "b", "n_b"), "group"
            )
        )
    return pair_counts.filter(f"n_shared >= {min_shared}")


def _count_pairs(joined_df: DataFrame) -> DataFrame:
    return (
        joined_df.filter("a < b")
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.expr("count(*) AS n_shared"))
    )


def _count_with_large_groups(
    members: DataFrame, min_shared: int, max_small_group_size: int
) -> DataFrame:
    """Count pairs with prefix filtering: exclude up to ``min_shared - 1`` of each item's largest groups from the join.

    The smallest group that a frequent pair shares ranks below at least that many others, so it is in both items'
    prefixes and the pair becomes a candidate. The excluded (suffix) groups are then checked for each candidate.
    """
    large_group_members = skew_join(
        members,
        members.groupBy("group").count().filter(f"count > {max_small_group_size}"),
        "group",
    )
    suffixes = store(
        top_rows(
            large_group_members, ["item"], [F.desc("count"), "group"], min_shared - 1
        ).select("group", "item")
    )
    prefixes = store(members.join(suffixes, ["group", "item"], "left_anti"))
    candidates = store(
        _count_pairs(
            tiled_join(
                prefixes.toDF("group", "a", "n_a"),
                prefixes.toDF("group", "b", "n_b"),
                "group",
            )
        )
    )

    def find_suffix_matches(item_col: str, other_col: str) -> DataFrame:
        candidate_groups = skew_join(
            candidates.select("a", "b"), suffixes.toDF("group", item_col), item_col
        )
        return skew_join(
            candidate_groups,
            members.toDF("group", other_col, "n"),
            ["group", other_col],
            "left_semi",
        )

    suffix_counts = (
        find_suffix_matches("a", "b")
        .unionByName(find_suffix_matches("b", "a"))
        .distinct()
        .groupBy("a", "b")
        .count()
    )
    return candidates.join(suffix_counts, ["a", "b"], "left").selectExpr(
        "a", "b", "n_a", "n_b", "n_shared + coalesce(count, 0) AS n_shared"
    )


def count_triangles(edges: DataFrame) -> DataFrame:
    """Count the triangles containing each edge as ``n_triangles``, given distinct edges ``a < b``. Omit zero counts.

    Each edge is oriented towards its higher-degree endpoint. This bounds the out-degree by ``sqrt(2 * n_edges)``,
    even for hubs, and each triangle is found exactly once by intersecting two adjacency lists.
    """
    degrees = edges.selectExpr("explode(array(a, b)) AS node").groupBy("node").count()
    with_degrees = skew_join(
        skew_join(edges, degrees.toDF("a", "n_a"), "a"), degrees.toDF("b", "n_b"), "b"
    )
    oriented_edges = store(
        with_degrees.selectExpr(
            "if(n_a <= n_b, a, b) AS low", "if(n_a <= n_b, b, a) AS high"
        )
    )
    adjacency = oriented_edges.groupBy("low").agg(F.collect_list("high"))
    with_neighbours = skew_join(
        skew_join(oriented_edges, adjacency.toDF("low", "of_low"), "low"),
        adjacency.toDF("high", "of_high"),
        "high",
    )
    triangle_edges = with_neighbours.selectExpr(
        "low", "high", "explode(array_intersect(of_low, of_high)) AS top"
    ).selectExpr("stack(3, low, high, low, top, high, top) AS (x, y)")
    return triangle_edges.groupBy(
        F.expr("least(x, y) AS a"), F.expr("greatest(x, y) AS b")
    ).agg(F.expr("count(*) n_triangles"))
