"""Modularity-based community detection with a synchronous Louvain method (Blondel et al. 2008).

In each sweep, every node sums its edge weight to each neighbouring community and picks the best one. Moving
all nodes at once would make neighbours oscillate, so a node always moves to a community of higher total
strength, and otherwise moves only at random. When the sweeps converge, the communities are aggregated into
the nodes of a smaller graph. The partition with the highest modularity is kept.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.components import label_components
from grantgraph.operators.lineage import store, store_with_metrics
from grantgraph.operators.loops import create_non_adaptive_session, bind_to_session
from grantgraph.operators.skew import TASK_ROWS, skew_join

_DOWNHILL_PERCENT = 50


def find_communities(edges: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each ``node``, its ``strength``, ``community`` and community ``size`` for distinct edges ``a, b, weight``.

    Each community is internally connected and labelled by its smallest node. The search stops when the
    relative modularity gain is at most ``min_gain``; the threshold is relative because the first moves in a
    dense graph have very small absolute gains. The resulting modularity is never negative.
    """
    spark = edges.sparkSession
    edges, metrics = store_with_metrics(
        edges, total="2 * sum(weight)", n_arcs="2 * count(*)"
    )
    if metrics["n_arcs"] <= TASK_ROWS:
        edges = bind_to_session(
            edges, create_non_adaptive_session(spark, metrics["n_arcs"])
        )
    arcs = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
    strengths = arcs.groupBy("node").agg(F.expr("sum(weight) AS strength"))

    assignments = strengths.selectExpr("node", "node AS community")
    modularity = -1.0
    graph = arcs
    while metrics["total"]:
        level_assignments, new_modularity = _run_local_moves(
            graph, metrics["total"], min_gain
        )
        assignments = store(_relabel(assignments, level_assignments, "community"))
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain <= min_gain * abs(modularity):
            break
        relabelled_arcs = _relabel(
            _relabel(graph, level_assignments, "node"), level_assignments, "neighbour"
        )
        graph = store(
            relabelled_arcs.groupBy("node", "neighbour").agg(
                F.expr("sum(weight) AS weight")
            )
        )

    # Splitting a community into connected components never lowers modularity, and whole components score at least 0.
    if modularity > 0:
        edges = skew_join(
            skew_join(edges, assignments.toDF("a", "of_a"), "a"),
            assignments.toDF("b", "of_b"),
            "b",
        )
        edges = edges.filter("of_a = of_b")
    communities = label_components(strengths.select("node"), edges.select("a", "b"))
    return bind_to_session(
        strengths.join(communities.withColumnRenamed("component", "community"), "node"),
        spark,
    )


def _run_local_moves(
    arcs: DataFrame, total_weight: float, min_gain: float
) -> tuple[DataFrame, float]:
    """Run sweeps from singleton communities and return the best ``node, community`` rows and their modularity."""
    state = (
        arcs.groupBy("node")
        .agg(F.expr("sum(weight) AS strength"))
        .withColumn("community", F.col("node"))
    )
    best_state, best_modularity = state, -1.0
    for sweep in count():
        moves, metrics = store_with_metrics(
            _find_best_moves(arcs, state, total_weight),
            quality="sum(quality)",
            hope="sum(gain)",
        )
        gain = metrics["quality"] - best_modularity
        if gain > 0:
            best_state = moves
            best_modularity = metrics["quality"]
        # Ignore min_gain on the first sweep: its moves reassign the nodes that the previous level left unmerged.
        if min(gain, metrics["hope"]) <= (
            min_gain * abs(best_modularity) if sweep else 0
        ):
            return best_state.select("node", "community"), best_modularity
        is_sampled = (
            f"{sweep} > 0 AND pmod(xxhash64(node, {sweep}), 100) < {_DOWNHILL_PERCENT}"
        )
        should_move = (
            f"(choice.mass, choice.target) > (home.mass, home.target) OR {is_sampled}"
        )
        state = moves.selectExpr(
            "node",
            "strength",
            f"if({should_move}, choice.target, community) AS community",
        )


def _find_best_moves(
    arcs: DataFrame, state: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's modularity contribution, current community (``home``), best ``choice`` and move ``gain``."""
    community_strengths = state.groupBy("community").agg(
        F.expr("sum(strength) AS mass")
    )
    neighbour_communities = skew_join(
        state, community_strengths, "community"
    ).selectExpr("node AS neighbour", "community AS target", "mass")
    # A zero-weight self-loop makes each node's current community a candidate.
    arcs_with_loops = arcs.unionByName(
        state.selectExpr("node", "node AS neighbour", "0 AS weight")
    )
    candidate_weights = (
        skew_join(arcs_with_loops, neighbour_communities, "neighbour")
        .groupBy("node", "target", "mass")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(if(node = neighbour, 0, weight)) AS outward"),
        )
    )
    score_expr = f"outward - strength / {total_weight} * (mass - if(is_home, strength, 0)) AS pull"
    return (
        skew_join(candidate_weights, state, "node")
        .selectExpr("*", "target = community AS is_home", score_expr)
        .groupBy("node", "strength", "community")
        .agg(
            F.expr(
                f"sum(if(is_home, weight - strength / {total_weight} * mass, 0)) / {total_weight} AS quality"
            ),
            F.expr("max(struct(pull, is_home, mass, target)) AS choice"),
            F.expr("max(struct(is_home, pull, mass, target)) AS home"),
        )
        .withColumn("gain", F.expr(f"2 * (choice.pull - home.pull) / {total_weight}"))
    )


def _relabel(df: DataFrame, communities: DataFrame, column: str) -> DataFrame:
    relabelled = skew_join(df, communities.toDF(column, "_label"), column)
    return relabelled.withColumn(column, F.col("_label")).select(*df.columns)
