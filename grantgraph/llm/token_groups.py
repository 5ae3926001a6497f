"""An exact Jaccard self-join using a token-group matrix (based on Li, Yu and Koudas 2021).

1. Partition similar sets into groups, and split large groups into blocks of bounded size.
2. Materialize the union of each block's tokens. These unions are the columns of the matrix.
3. Use a set's overlap with the union as an upper bound on its overlap with any member of the block. The matrix
   is sparse, so this bound is only computed for groups that share a rare token.
4. Prune blocks whose bound cannot meet the threshold, and compare the members of the rest exactly.

A link is a pair of sets that meets the threshold. ``find_spanning_edges`` returns enough edges to preserve the
connected components. In a *verified* group every member links to the leader, so a cluster of near-duplicates costs
one comparison per member. ``link_counts`` finds every link, but aggregates per block instead of emitting the pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store, store_with_metrics
from grantgraph.operators.skew import fan_out_join, skew_join
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Approximate number of sets per side that a task compares at a time. Long sets count as several.
BLOCK_SETS = 256
_SET_TOKENS = 128
# Maximum rounds of leader selection for unmatched sets in large groups. Any that remain are compared in blocks.
_ELECTION_ROUNDS = 4


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity, held as a fraction for exact comparisons. Checks accept columns or arrays."""

    top: int
    bottom: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a float such as 0.85."""
        if not 0 < similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def surplus(self, overlap, total_size):
        """Return a non-negative value if sets with this overlap and summed size meet the threshold."""
        return overlap * (self.top + self.bottom) - total_size * self.top

    def within_reach(self, overlap, n):
        """Return whether a set of size ``n`` could meet the threshold with this overlap."""
        return overlap * self.bottom >= n * self.top


def find_spanning_edges(
    sets: DataFrame, threshold: Threshold, block_size: int = BLOCK_SETS
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the full similarity join.

    ``sets`` must be materialized and have the columns ``set_id`` (non-negative), ``n`` and ``tokens``. The edges are
    materialized too, so that a downstream Python step does not need a second worker in every task.
    """
    members = store(_assign_groups_and_blocks(sets, threshold, block_size))
    unverified_pairs = _find_candidate_group_pairs(members, threshold).where(
        "asking != group OR group < 0"
    )
    group_pairs = store(_with_leader_links(unverified_pairs, members, threshold))
    candidates = store(
        _find_candidate_blocks(group_pairs.where("NOT linked"), members, threshold)
    )
    tiles = _cogroup_tiles(candidates, members, "family", block_size)
    return store(
        members.selectExpr("set_id AS a", "family AS b")
        .union(group_pairs.where("linked").select("asking", "group"))
        .union(
            tiles.applyInArrow(
                lambda left, right: _find_tile_links(left, right, threshold),
                "a long, b long",
            )
        )
        .where("a != b")
    )


def link_counts(
    sets: DataFrame, threshold: Threshold, block_size: int = BLOCK_SETS
) -> DataFrame:
    """Return each linked ``set_id`` and ``n_links``, the sum of its neighbors' ``weight`` (an extra input column)."""
    members = store(
        _assign_groups_and_blocks(sets, threshold, block_size).join(
            sets.select("set_id", "weight"), "set_id"
        )
    )
    candidates = store(
        _find_candidate_blocks(
            store(_find_candidate_group_pairs(members, threshold)), members, threshold
        )
    )
    tiles = _cogroup_tiles(candidates, members, "weight", block_size)
    counts = tiles.applyInArrow(
        lambda left, right: _count_tile_links(left, right, threshold),
        "set_id long, n_links long",
    )
    return store(counts.groupBy("set_id").agg(F.sum("n_links").alias("n_links")))


def _assign_groups_and_blocks(
    sets: DataFrame, threshold: Threshold, block_size: int
) -> DataFrame:
    return _assign_blocks(
        _assign_groups(_filter_shared_tokens(sets, threshold), threshold, block_size),
        block_size,
    )


def _filter_shared_tokens(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Keep the ``tokens`` shared with another set, rarest first, and drop sets with too few to meet the threshold.

    A set's core is the tokens close to its median token frequency, which excludes its own edits and common phrases.
    The ``anchor`` is the smallest core token, and is usually the same for near-duplicates.
    """
    exploded = sets.selectExpr("set_id", "n", "explode(tokens) AS token")
    shared_tokens = exploded.groupBy("token").count().where("count > 1")
    ranked = skew_join(exploded, shared_tokens, "token").groupBy("set_id", "n")
    ranked = ranked.agg(
        F.expr("sort_array(collect_list(struct(count, token))) AS ranked")
    )
    median = "ranked[size(ranked) DIV 2].count"
    return store(
        ranked.where(threshold.within_reach(_array_size("ranked"), F.col("n")))
        .withColumn(
            "core",
            F.expr(
                f"filter(ranked, cell -> cell.count / {median} BETWEEN 0.5 AND 2).token"
            ),
        )
        .selectExpr(
            "set_id",
            "n",
            "ranked.token AS tokens",
            "array_min(core) anchor",
            "2 * size(core) - n centrality",
        )
    )


def _assign_groups(sets: DataFrame, threshold: Threshold, block_size: int) -> DataFrame:
    """Add each set's ``group`` and ``family``, the id of a set known to be in the same component.

    The most central set for each anchor becomes the leader. Sets that link to it form a verified group with the
    leader's id. The rest form a group with a negative id, and each uses its own id as ``family``.
    """
    verified, unmatched = [], sets
    for _ in range(_ELECTION_ROUNDS):
        unmatched = unmatched.select(*sets.columns)
        leaders = unmatched.groupBy("anchor").agg(
            F.expr("max(struct(centrality, set_id, n, tokens)) AS leader"),
            F.expr("count(*) AS n_voters"),
        )
        is_linked = _is_similar(
            threshold, "tokens", "leader.tokens", F.col("n") + F.col("leader.n")
        )
        group = F.when(is_linked, F.col("leader.set_id")).otherwise(
            -1 - F.col("leader.set_id")
        )
        assigned, metrics = store_with_metrics(
            skew_join(unmatched, leaders, "anchor").select(
                *sets.columns, "n_voters", group.alias("group")
            ),
            crowd="coalesce(max(if(group < 0, n_voters, 0)), 0)",
        )
        verified.append(assigned.where("group >= 0"))
        unmatched = assigned.where("group < 0")
        if metrics["crowd"] <= block_size:
            break
    assigned = reduce(DataFrame.union, verified, unmatched)
    return assigned.selectExpr(
        "set_id", "n", "tokens", "group", "if(group < 0, set_id, group) AS family"
    )


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Add each set's ``load`` and hash it to a ``block`` within its group."""
    members = members.withColumn(
        "load", F.greatest(F.size("tokens") / _SET_TOKENS, F.lit(1))
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("load") / block_size).alias("n_blocks")
    )
    return skew_join(members, block_counts, "group").withColumn(
        "block", F.expr("pmod(xxhash64(set_id), n_blocks)")
    )


def _find_candidate_group_pairs(members: DataFrame, threshold: Threshold) -> DataFrame:
    """Return group pairs where a set in the query group ``asking`` may link to an equal or smaller set in ``group``.

    Uses prefix filtering: the entire overlap of two linked sets lies in the suffix (of length ``ahead``) starting at
    their rarest common token. Only the first few tokens of each set are needed, and each is indexed once per group.
    """
    n, suffix_size = F.col("n"), F.col("ahead")
    exploded = members.selectExpr(
        "group",
        "n",
        "bigint(size(tokens)) AS n_shared",
        "posexplode(tokens) AS (i, token)",
    )
    exploded = exploded.withColumn("ahead", F.expr("n_shared - i")).withColumn(
        "surplus", threshold.surplus(suffix_size, n)
    )
    larger = exploded.where(threshold.within_reach(suffix_size, n)).groupBy(
        "token", F.col("group").alias("asking")
    )
    larger = larger.agg(
        F.expr("min(n) AS least"),
        F.expr("max(n) AS most"),
        F.expr("max(surplus) AS spare"),
    )
    smaller = exploded.where(threshold.surplus(suffix_size, 2 * n) >= 0).groupBy(
        "token", "group"
    )
    smaller = store(
        smaller.agg(F.expr("min(n) AS n"), F.expr("max(surplus) AS surplus"))
    )
    return (
        fan_out_join(larger, smaller, "token")
        .where("n <= most")
        .where(f"spare >= n * {threshold.top} AND surplus >= least * {threshold.top}")
        .select("asking", "group")
        .distinct()
    )


def _with_leader_links(
    group_pairs: DataFrame, members: DataFrame, threshold: Threshold
) -> DataFrame:
    """Add ``linked``: both groups are verified and their leaders link, making other links between them redundant."""
    leaders = members.where("set_id = group").selectExpr("group", "struct(n, tokens)")
    pairs = skew_join(group_pairs, leaders.toDF("asking", "a"), "asking", "left")
    pairs = skew_join(pairs, leaders.toDF("group", "b"), "group", "left")
    is_linked = _is_similar(
        threshold, "a.tokens", "b.tokens", F.col("a.n") + F.col("b.n")
    )
    return pairs.select(
        "asking", "group", F.coalesce(is_linked, F.lit(False)).alias("linked")
    )


def _find_candidate_blocks(
    group_pairs: DataFrame, members: DataFrame, threshold: Threshold
) -> DataFrame:
    """Pair each query set with the blocks whose token union it overlaps enough to possibly match a member."""
    target_members = skew_join(
        members, group_pairs.select("group").distinct(), "group", "left_semi"
    )
    matrix = store(
        target_members.groupBy("group", "block").agg(
            F.expr("array_distinct(flatten(collect_list(tokens))) AS token_union"),
            F.expr("min(n) AS least"),
        )
    )
    # Both joins are many-to-many, so tile them on ids only and join the tokens afterwards.
    target_blocks = store(
        fan_out_join(
            group_pairs.select("asking", "group"),
            matrix.select("group", "block"),
            "group",
        )
    )
    queries = fan_out_join(
        members.selectExpr("group AS asking", "set_id"), target_blocks, "asking"
    )
    queries = skew_join(
        queries, members.select("set_id", "n", "tokens", "load"), "set_id"
    )
    # The explode stops the optimizer from inlining the intersection into every expression that uses it.
    bound = F.explode(F.array(_array_size(F.array_intersect("token_union", "tokens"))))
    return (
        skew_join(queries, matrix, ["group", "block"])
        .where("least <= n")
        .select("group", "block", "set_id", "load", "n", "least", bound.alias("bound"))
        .where(
            threshold.surplus(F.col("bound"), F.col("n") + F.greatest("least", "bound"))
            >= 0
        )
        .select("group", "block", "set_id", "load")
    )


def _cogroup_tiles(
    candidates: DataFrame, members: DataFrame, extra_col: str, block_size: int
) -> PandasCogroupedOps:
    """Cogroup query sets and candidate block members into tiles, replicating hot blocks across tasks."""
    keys = ["group", "block"]
    set_cols = ["set_id", "n", "tokens", extra_col]
    replica_counts = candidates.groupBy(*keys).agg(
        F.ceil(F.sum("load") / block_size).alias("n_copies")
    )
    queries = skew_join(
        skew_join(candidates, replica_counts, keys), members.select(*set_cols), "set_id"
    )
    queries = queries.selectExpr(
        *keys, "pmod(xxhash64(set_id, block), n_copies) AS copy", *set_cols
    )
    replicas = skew_join(members, replica_counts, keys).selectExpr(
        *keys, "explode(sequence(0L, n_copies - 1)) copy", *set_cols
    )
    return queries.groupBy(*keys, "copy").cogroup(
        replicas.toDF(*replicas.columns).groupBy(*keys, "copy")
    )


def _compute_link_matrix(
    queries: pa.Table, members: pa.Table, threshold: Threshold
) -> np.ndarray:
    """Return a boolean matrix of query-member links, computing all overlaps in one matrix product."""
    union = pc.unique(pc.list_flatten(members["tokens"]))
    overlaps = (
        _build_incidence_matrix(queries["tokens"], union)
        @ _build_incidence_matrix(members["tokens"], union).T
    ).astype(np.int64)
    return threshold.surplus(overlaps, np.add.outer(queries["n"], members["n"])) >= 0


def _count_tile_links(
    queries: pa.Table, members: pa.Table, threshold: Threshold
) -> pa.Table:
    """Count each link for both endpoints, only in the tile where the query is the greater by (size, id)."""
    size_diff, id_diff = (
        np.subtract.outer(queries[name], members[name]) for name in ("n", "set_id")
    )
    is_linked = _compute_link_matrix(queries, members, threshold) & (
        np.where(size_diff, size_diff, id_diff) > 0
    )
    ids = np.concatenate([queries["set_id"], members["set_id"]])
    n_links = np.concatenate(
        [
            is_linked @ members["weight"].to_numpy(),
            queries["weight"].to_numpy() @ is_linked,
        ]
    )
    return pa.table({"set_id": ids, "n_links": n_links}).filter(n_links > 0)


def _find_tile_links(
    queries: pa.Table, members: pa.Table, threshold: Threshold
) -> pa.Table:
    """Find the links in a tile and reduce them to at most one edge per set."""
    query_idx, member_idx = np.nonzero(
        _compute_link_matrix(queries, members, threshold)
    )
    family_ids, nodes = np.unique(
        np.concatenate([queries["family"], members["family"]]), return_inverse=True
    )
    a = nodes[query_idx]
    b = nodes[len(queries) + member_idx]
    root = np.arange(len(family_ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
    is_non_root = family_ids != family_ids[root]
    return pa.table({"a": family_ids[is_non_root], "b": family_ids[root][is_non_root]})


def _build_incidence_matrix(sets: pa.ChunkedArray, tokens: pa.Array) -> np.ndarray:
    """Build a binary membership matrix with one row per set and one column per token in ``tokens``."""
    matrix = np.zeros((len(sets), len(tokens) + 1))
    columns = pc.index_in(pc.list_flatten(sets), tokens).fill_null(len(tokens))
    matrix[
        np.repeat(np.arange(len(sets)), pc.list_value_length(sets)), columns.to_numpy()
    ] = 1
    return matrix[:, :-1]


def _is_similar(
    threshold: Threshold, left_col: str, right_col: str, total_size: Column
) -> Column:
    return (
        threshold.surplus(
            _array_size(F.array_intersect(left_col, right_col)), total_size
        )
        >= 0
    )


def _array_size(array: Column | str) -> Column:
    return F.array_size(array).cast("long")
