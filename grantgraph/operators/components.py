"""Connected components by randomised contraction (Boegeholz et al. 2020).

In each pass, every task finds the components of its own partition of the edges, and each node then takes the
label with the lowest random priority across all tasks. The labels are the nodes of the next pass. A pass removes
a constant fraction of the nodes in expectation, so chains of any length take logarithmically many passes.
The result is correct for any partitioning, so a hub's edges never have to be shuffled to a single task.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store, store_with_count
from grantgraph.operators.skew import TASK_ROWS, skew_join
from grantgraph.schemas import LONG, build_struct
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)


def connected_components(edges: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Return each ``node`` of the undirected edges ``a, b`` with its ``component``, labelled by a member node."""
    node_type = edges.schema["a"].dataType
    labels_by_pass = []
    for seed in count():
        hashed_edges = edges.selectExpr(
            "a", "b", f"xxhash64(a, {seed})", f"xxhash64(b, {seed})"
        ).toDF("a", "b", "x", "y")
        stars = store(
            hashed_edges.mapInArrow(
                lambda batches: _local_stars(batches, task_rows),
                build_struct(node=node_type, root=node_type, priority=LONG),
            )
        )
        labels = stars.groupBy("node").agg(
            F.expr("min(struct(priority, root)).root AS component")
        )
        labels_by_pass.append(labels)
        relabelled = skew_join(
            skew_join(stars, labels.toDF("node", "a"), "node"),
            labels.toDF("root", "b"),
            "root",
        )
        edges, n_edges = store_with_count(
            relabelled.filter("a != b")
            .selectExpr("least(a, b) a", "greatest(a, b) b")
            .distinct()
        )
        if n_edges == 0:
            break

    components = labels_by_pass.pop()
    for labels in reversed(labels_by_pass):
        merged = skew_join(
            labels, components.toDF("component", "merged"), "component", "left"
        )
        components = merged.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct ``node``, including isolated ones, with its component's smallest node and ``size``."""
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    members = labelled_nodes.selectExpr("node", "coalesce(component, node) AS root")
    component_stats = members.groupBy("root").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return skew_join(members, component_stats, "root").drop("root")


def _local_stars(
    batches: Iterator[pa.RecordBatch], task_rows: int
) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges, in chunks of bounded size, to one edge from each node to its local root."""
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), task_rows):
            buffer.append(batch.slice(start, task_rows))
            n_buffered += len(buffer[-1])
            if n_buffered >= task_rows:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer, n_buffered = [], 0
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges.columns[:2]).dictionary_encode()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[endpoints.indices.to_numpy()] = pa.concat_arrays(
        edges.columns[2:]
    ).to_numpy()
    order = np.argsort(priority)
    a, b = np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)

    root = np.arange(len(order))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(root), "priority": priority[order][root]}
    )
