"""Flatten reply trees into conversations, treating each root-to-leaf path as a branch.

Paths are enumerated by pointer jumping: each self-join doubles the distance covered, so a thread of a thousand
replies takes ten iterations. The joins use only ids, and message text is shuffled once, by ``conv_id``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.operators.lineage import short_lived_shuffles, store, store_with_metrics
from grantgraph.operators.ranking import first_rows, top_rows
from grantgraph.operators.skew import SizedTable, skew_join

_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_KEYS = ["conv_id", "leaf_id"]
# Maximum number of messages from one tree to send to a single task without pruning.
_MESSAGES_PER_TASK = 100_000


def select_best_branches(
    messages: DataFrame, per_tree: int = 1, prune_threshold: int = _MESSAGES_PER_TASK
) -> DataFrame:
    """Return the turns of each tree's top ``per_tree`` branches as ``conv_id, branch, score, turn, role, text``.

    ``messages`` has columns ``conv_id, message_id, parent_id, role, text, score``. Branches are ranked by the mean of
    their non-null scores, and branch 1 is the best. Unscored branches rank last. Ties are broken by longest branch,
    then by smallest leaf id.

    A message with a null or unknown parent is a root. Rows with a null ``conv_id`` or ``message_id`` are dropped, as
    are messages in a cycle and their descendants. Rows are deduplicated on ``conv_id, message_id``, keeping the first
    by parent, score, role and text. Trees with more than ``prune_threshold`` rows are pruned to their selected
    branches before their text is shuffled to a single partition.
    """
    messages = messages.select(
        *_MESSAGE_KEYS, "parent_id", "score", "role", "text"
    ).dropna(subset=_MESSAGE_KEYS)
    branch_steps = _choose_branches(
        first_rows(
            messages.drop("role", "text"), _MESSAGE_KEYS, ["parent_id", "score"]
        ),
        per_tree,
    )

    dedup_order = ["parent_id", "score", "role", "text"]
    large_trees = SizedTable.of(
        messages.groupBy("conv_id").count().filter(F.col("count") > prune_threshold)
    )
    if large_trees.n_rows:
        deduplicated = first_rows(
            large_trees.join_to(messages, "conv_id", "left_semi"),
            _MESSAGE_KEYS,
            dedup_order,
        )
        messages = large_trees.join_to(messages, "conv_id", "left_anti").union(
            deduplicated.join(branch_steps, _MESSAGE_KEYS, "left_semi")
        )

    return _attach_messages(
        _union_and_partition_by_tree(messages, branch_steps), dedup_order
    )


def build_linear_branches(turns: DataFrame) -> DataFrame:
    """Build one unscored branch per conversation from rows of ``conv_id, turn, role, text``.

    Each row is treated as a reply to the previous one. The output has the same columns as ``select_best_branches``.

    Every row with a non-null ``conv_id`` is kept, including duplicates. Rows are ordered by turn, role and text, with
    nulls last. Each conversation is numbered in a single task, since it will be aggregated into one row anyway.
    """
    turns = turns.select(
        "conv_id", F.col("turn").alias("place"), "role", "text"
    ).dropna(subset="conv_id")
    # A chain's structure depends only on its length, so text rows need no ids until they are partitioned by tree.
    ids = (
        turns.groupBy("conv_id")
        .count()
        .selectExpr("conv_id", "explode(sequence(1L, count)) AS message_id")
    )
    nodes = ids.selectExpr(
        *_MESSAGE_KEYS,
        "nullif(message_id - 1, 0) AS parent_id",
        "double(NULL) AS score",
    )
    order = [
        F.asc_nulls_first("branch"),
        *map(F.asc_nulls_last, ("place", "role", "text")),
    ]
    message_id = F.coalesce(
        "message_id", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    )
    return _attach_messages(
        _union_and_partition_by_tree(
            turns, _choose_branches(nodes, per_tree=1)
        ).withColumn("message_id", message_id)
    )


def root_to_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Return one ``conv_id, leaf_id, turn, message_id`` row per path step, with turn 0 at the root.

    ``nodes`` must be unique on ``conv_id, message_id``.
    """
    parent_lookup = nodes.selectExpr(
        "conv_id", "message_id AS parent_id", "true AS has_parent"
    )
    nodes = nodes.select(
        *_MESSAGE_KEYS, F.col("parent_id").cast(nodes.schema["message_id"].dataType)
    )
    non_leaves = nodes.selectExpr(
        "conv_id", "parent_id AS message_id", "true AS has_reply"
    ).distinct()
    nodes, metrics = store_with_metrics(
        skew_join(nodes, parent_lookup, ["conv_id", "parent_id"], "left").join(
            non_leaves, _MESSAGE_KEYS, "left"
        ),
        n_jumps="count(has_parent)",
    )

    # A hop links ``origin`` to its ancestor ``message_id``. Keep all hops for leaves, only the longest for other nodes.
    origin_exprs = ("conv_id", "message_id AS origin", "has_reply IS NULL AS from_leaf")
    leaf_self_hops = nodes.selectExpr(
        *origin_exprs, "message_id", "0L AS steps"
    ).filter("from_leaf")
    hops = nodes.filter("has_parent").selectExpr(
        *origin_exprs, "parent_id AS message_id", "1L AS steps"
    )
    leaf_hops = [hops.filter("from_leaf")]
    distance = 1
    n_jumps = metrics["n_jumps"]
    prev_n_jumps = None
    # Without cycles, the jump count drops whenever the distance doubles. An unchanged count means that all
    # remaining nodes are in a cycle or descend from one.
    while n_jumps not in (0, prev_n_jumps):
        longest_hops = hops.filter(f"steps = {distance}")
        hops_to_extend = reduce(
            DataFrame.union, leaf_hops, longest_hops.filter("NOT from_leaf")
        )
        jumps = longest_hops.selectExpr(
            "conv_id", "origin AS message_id", "message_id AS landing"
        )
        hops, metrics = store_with_metrics(
            skew_join(hops_to_extend, jumps, _MESSAGE_KEYS).selectExpr(
                "conv_id",
                "origin",
                "from_leaf",
                "landing AS message_id",
                f"steps + {distance} AS steps",
            ),
            n_jumps=f"count_if(steps = {2 * distance})",
        )
        leaf_hops.append(hops.filter("from_leaf"))
        distance, n_jumps, prev_n_jumps = 2 * distance, metrics["n_jumps"], n_jumps

    steps = reduce(DataFrame.union, leaf_hops, leaf_self_hops).withColumnRenamed(
        "origin", "leaf_id"
    )
    roots = nodes.filter("has_parent IS NULL").select(*_MESSAGE_KEYS)
    depths = skew_join(steps, roots, _MESSAGE_KEYS, "left_semi").selectExpr(
        *_BRANCH_KEYS, "steps AS depth"
    )
    return store(
        skew_join(steps, depths, _BRANCH_KEYS).selectExpr(
            *_BRANCH_KEYS, "depth - steps AS turn", "message_id"
        )
    )


def _choose_branches(nodes: DataFrame, per_tree: int) -> DataFrame:
    """Materialize one ``conv_id, message_id, branch, score, turn`` row per step of each tree's top branches."""
    with short_lived_shuffles(nodes.sparkSession):
        nodes = store(nodes)
        paths = root_to_leaf_paths(nodes)
        steps = skew_join(paths, nodes, _MESSAGE_KEYS)
        branch_scores = steps.groupBy(*_BRANCH_KEYS).agg(
            F.expr("avg(score) AS score"), F.expr("count(*) AS n")
        )
        top_branches = top_rows(
            branch_scores,
            ["conv_id"],
            [F.desc_nulls_last("score"), F.desc("n"), "leaf_id"],
            per_tree,
        )
        return store(
            skew_join(paths, top_branches, _BRANCH_KEYS).selectExpr(
                *_MESSAGE_KEYS, "rank AS branch", "score", "turn"
            )
        )


def _union_and_partition_by_tree(
    messages: DataFrame, branch_steps: DataFrame
) -> DataFrame:
    """Union messages with the selected branch steps and repartition by tree. Message rows have a null ``branch``."""
    return messages.unionByName(branch_steps, allowMissingColumns=True).repartition(
        "conv_id"
    )


def _attach_messages(df: DataFrame, dedup_order: Sequence[str] = ()) -> DataFrame:
    """Add the message's role and text to each branch step.

    Uses a window instead of a join to preserve the partitioning for downstream formatting.
    """
    message_window = Window.partitionBy(*_MESSAGE_KEYS).orderBy(
        F.asc_nulls_first("branch"), *dedup_order
    )
    content_cols = (
        F.first(name).over(message_window).alias(name) for name in ("role", "text")
    )
    return df.select("conv_id", "branch", "score", "turn", *content_cols).filter(
        "branch IS NOT NULL"
    )
