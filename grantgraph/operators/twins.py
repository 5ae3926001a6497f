"""Graph compression by merging structurally equivalent nodes, i.e. nodes with identical neighbours.

For example, all publications that credit only the same core project are equivalent. Equivalent nodes get the same
score, distance or vector from any algorithm, so iterating over one representative per class skips most edges.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store
from grantgraph.operators.skew import skew_join


@dataclass(frozen=True)
class MergedGraph:
    """A graph with one representative right node per equivalence class.

    ``edges`` point to the representatives, with the class size in ``copies``. ``members`` maps the remaining
    right nodes to their representatives.
    """

    edges: DataFrame
    members: DataFrame

    def expand(self, node_values: DataFrame) -> DataFrame:
        """Add a copy of each representative's row in ``node_values`` for every other ``node`` in its class."""
        member_values = skew_join(
            self.members, node_values.withColumnRenamed("node", "stand_in"), "stand_in"
        )
        return node_values.unionByName(member_values.drop("stand_in"))


def merge_equivalent_nodes(
    edges: DataFrame, excluded_node: str | None = None
) -> MergedGraph:
    """Merge each right node, except ``excluded_node``, into the smallest node with the same neighbours.

    ``edges`` must hold distinct ``left, right`` rows. Neighbour sets are compared by an aggregated 128-bit
    fingerprint, so they never need to be collected.
    """
    edges = store(edges)
    hash_aggs = (
        F.bit_xor(F.xxhash64(F.lit(seed), "left")).alias(f"half{seed}")
        for seed in (0, 1)
    )
    fingerprints = (
        edges.groupBy("right")
        .agg(*hash_aggs)
        .withColumn("is_apart", F.col("right").eqNullSafe(excluded_node))
    )
    class_keys = ["half0", "half1", "is_apart"]
    classes = fingerprints.groupBy(*class_keys).agg(
        F.expr("min(`right`) AS stand_in"), F.expr("count(*) AS copies")
    )
    node_mapping = store(
        skew_join(fingerprints, classes, class_keys).select(
            "right", "stand_in", "copies"
        )
    )
    merged_edges = skew_join(edges, node_mapping.filter("`right` = stand_in"), "right")
    members = node_mapping.selectExpr("`right` AS node", "stand_in").filter(
        "node != stand_in"
    )
    return MergedGraph(merged_edges.select("left", "right", "copies"), members)
