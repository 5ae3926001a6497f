"""Breadth-first search."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store, store_with_count
from grantgraph.operators.skew import BROADCAST_ROWS, skew_join

# Completed levels are compacted into one table at this interval to keep the query plan small in deep traversals.
_OPEN_LEVELS = 32


def shortest_paths(
    edges: DataFrame, source: str, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return each ``node`` reachable from ``source`` with its distance (``hops``) and smallest predecessor (``via``).

    ``edges`` is a materialized table holding each undirected edge as ``node, neighbour`` in both directions. A level's
    neighbours can only be in the previous, current or next level, so older levels are never checked. The edges are
    shuffled only when a level is too large to broadcast.
    """

    def filter_by_nodes(
        df: DataFrame, nodes: DataFrame, n_nodes: int, join_key: str, how: str
    ) -> DataFrame:
        node_ids = nodes.selectExpr(f"node AS {join_key}")
        if n_nodes <= broadcast_rows:
            return df.join(F.broadcast(node_ids), join_key, how)
        return skew_join(df, node_ids, join_key, how)

    source_df = edges.sparkSession.range(0, 1, 1, 1).select(
        F.lit(source), F.lit(0), F.lit(None).cast("string")
    )
    frontier, frontier_size = store_with_count(source_df.toDF("node", "hops", "via"))
    levels = [frontier]
    recently_visited = frontier
    n_recently_visited = frontier_size
    hops = 0
    while frontier_size:
        hops += 1
        outgoing_edges = filter_by_nodes(
            edges, frontier, frontier_size, "node", "left_semi"
        )
        edges_to_unvisited = filter_by_nodes(
            outgoing_edges,
            recently_visited,
            n_recently_visited,
            "neighbour",
            "left_anti",
        )
        discovered = (
            edges_to_unvisited.groupBy("neighbour")
            .agg(F.lit(hops), F.min("node"))
            .toDF("node", "hops", "via")
        )
        next_frontier, next_frontier_size = store_with_count(discovered)
        recently_visited = frontier.union(next_frontier)
        n_recently_visited = frontier_size + next_frontier_size
        frontier = next_frontier
        frontier_size = next_frontier_size
        levels.append(frontier)
        if len(levels) > _OPEN_LEVELS:
            levels = [store(reduce(DataFrame.union, levels))]
    return reduce(DataFrame.union, levels)
