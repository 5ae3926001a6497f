"""Block-partitioned adjacency arrays of a bipartite graph, for iterative algorithms.

A node's number is the cumulative degree of the preceding nodes on its side, so equal number ranges hold equal work. A
hub is split across several numbers, each with a subset of its edges. Edges are shuffled into their blocks once. Each
iteration then shuffles only node values, sending each once to every block that contains one of the node's neighbours.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store, store_with_metrics
from grantgraph.operators.ranking import with_preceding_total
from grantgraph.operators.skew import TASK_ROWS, skew_join
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Aggregates over the hash of each edge's ``other`` endpoint. Sorting by them co-locates nodes with common neighbours.
LOCALITY_AGGREGATES = ("min(other) AS lowest", "bit_xor(other) AS mixed")

_MIN_BLOCK_EDGES = 50_000
_NODES_PER_ROW = 4096
# The degree above which a right node's numbers are broadcast, and the maximum number of nodes to broadcast.
_BUSY_DEGREE, _BUSY_NODES = 1000, 200_000


@dataclass(frozen=True)
class AdjacencyLists:
    """A block's sorted ``nodes`` and ``neighbours``. ``places`` holds indices into ``neighbours``, grouped by node.

    ``routes`` is the routing table: for each destination block, the indices of the nodes with a neighbour there, split
    at the offsets in ``cuts``. Incoming values, concatenated in sender order, align with the receiver's ``neighbours``.
    """

    nodes: np.ndarray
    degrees: np.ndarray
    neighbours: np.ndarray
    places: np.ndarray
    routes: np.ndarray
    cuts: np.ndarray

    def routed(self, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Pair each destination block id with the node ``values`` that it needs."""
        return enumerate(
            values[indices] for indices in np.split(self.routes, self.cuts)
        )


@dataclass(frozen=True)
class Blocks:
    """A graph partitioned into blocks of ``width`` consecutive numbers.

    ``parts`` assigns a ``number`` to each part of a node, and ``edges`` connects those numbers as ``l, r``.
    """

    parts: DataFrame
    edges: DataFrame
    n_blocks: int
    width: int

    @classmethod
    def of(
        cls, edges: DataFrame, nodes: DataFrame, hub_degree: int, block_edges: int
    ) -> "Blocks":
        """Build the block layout by numbering the endpoints of the ``left, right`` edges.

        ``nodes`` has ``node, is_left, degree`` and the ``LOCALITY_AGGREGATES`` columns for both sides.
        """
        nodes, metrics = store_with_metrics(
            nodes, n_edges="coalesce(sum(degree) DIV 2, 0)"
        )
        nodes = with_preceding_total(
            nodes, "first", F.col("degree"), ["lowest", "mixed", "node"], ["is_left"]
        )
        nodes = store(
            nodes.selectExpr(
                "* EXCEPT (lowest, mixed)", f"ceil(degree / {hub_degree}) AS n_parts"
            )
        )
        n_edges = metrics["n_edges"]
        parallelism = edges.sparkSession.sparkContext.defaultParallelism

        def build_number_expr(neighbour_col: str) -> str:
            return f"first + pmod(xxhash64(first, `{neighbour_col}`), n_parts) * {hub_degree}"

        left_nodes = nodes.filter("is_left").selectExpr(
            "node AS `left`", "first", "n_parts"
        )
        right_nodes = nodes.filter("NOT is_left").selectExpr(
            "node AS `right`", "first", "n_parts", "degree"
        )
        hot_nodes = F.broadcast(
            right_nodes.filter(
                F.col("degree") > max(_BUSY_DEGREE, n_edges // _BUSY_NODES)
            )
        )
        edges = skew_join(
            edges.join(hot_nodes, "right", "left_anti"), right_nodes, "right"
        ).union(edges.join(hot_nodes, "right"))
        edges = skew_join(
            edges.selectExpr("`left`", f"{build_number_expr('left')} AS r"),
            left_nodes,
            "left",
        )
        edges = edges.selectExpr("r", f"{build_number_expr('r')} AS l")

        n_blocks = max(
            min(parallelism, ceil(n_edges / _MIN_BLOCK_EDGES)),
            ceil(n_edges / block_edges),
        )
        parts = nodes.selectExpr(
            "*", f"explode(sequence(first, first + degree - 1, {hub_degree})) AS number"
        )
        return cls(parts, store(edges), n_blocks, ceil(n_edges / max(n_blocks, 1)))

    def side(self, is_left: bool) -> RDD:
        """Build one side's adjacency arrays, as ``lists`` does, shuffling the edges in compressed chunks."""
        n_blocks, width = self.n_blocks, self.width

        def decode_block(rows: pa.Table) -> tuple[np.ndarray, ...]:
            src, dst = np.hstack(
                [
                    unpacked(deltas).cumsum(axis=1)
                    for deltas in rows["steps"].to_pylist()
                ]
            )
            return _build_adjacency_arrays(
                pa.table({"node": src, "neighbour": dst}), n_blocks, width
            )

        arcs = self.edges.select(*("lr" if is_left else "rl"))
        encoded_arcs = arcs.mapInArrow(
            lambda batches: _delta_encode_arcs(batches, width),
            "block long, steps binary",
        )
        return self.gathered(encoded_arcs, decode_block)

    def lists(self, arcs: DataFrame) -> RDD:
        """Build the ``AdjacencyLists`` fields per ``block`` from a ``node`` and a scalar or array ``neighbour``."""
        n_blocks, width = self.n_blocks, self.width
        return self.gathered(
            arcs, lambda rows: _build_adjacency_arrays(rows, n_blocks, width)
        )

    def gathered(
        self, df: DataFrame, to_arrays: Callable[[pa.Table], Sequence[np.ndarray]]
    ) -> RDD:
        """Apply ``to_arrays`` to each ``block`` and return ``(block, arrays)`` pairs, with one partition per block."""

        def pack_block(block_rows: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "block": block_rows["block"][:1],
                    "arrays": [list(map(packed, to_arrays(block_rows)))],
                }
            )

        grouped = df.repartition(2 * self.n_blocks, "block").groupBy("block")
        pairs = grouped.applyInArrow(
            pack_block, "block long, arrays array<binary>"
        ).rdd.map(tuple)
        return pairs.partitionBy(self.n_blocks).mapValues(
            lambda arrays: list(map(unpacked, arrays))
        )

    def named(self, left: RDD, right: RDD, element_type: str) -> DataFrame:
        """Return ``parts`` with a ``vector`` of ``element_type``, from each side's per-block ``(numbers, matrix)``.

        The parts are shuffled to the blocks to avoid shuffling the vectors.
        """

        def serialize_chunks(
            result: tuple[np.ndarray, np.ndarray], part_buffers: list[np.ndarray]
        ) -> Iterator[tuple[bytes]]:
            (numbers, matrix), parts = (
                result,
                pa.ipc.open_stream(pa.py_buffer(part_buffers[0])).read_all(),
            )
            indices = np.searchsorted(parts["number"].to_numpy(), numbers)
            for start in range(0, len(numbers), _NODES_PER_ROW):
                rows = slice(start, start + _NODES_PER_ROW)
                offsets = np.arange(0, matrix[rows].size + 1, matrix.shape[1], np.int32)
                vectors = pa.ListArray.from_arrays(offsets, matrix[rows].ravel())
                yield (
                    _serialize_rows(
                        parts.take(indices[rows]).append_column("vector", vectors)
                    ).tobytes(),
                )

        def join_parts(results: RDD, side_filter: str) -> RDD:
            side_parts = self.parts.filter(side_filter).selectExpr(
                "*", f"number DIV {self.width} AS block"
            )
            part_buffers = self.gathered(
                side_parts,
                lambda rows: [
                    _serialize_rows(rows.drop_columns("block").sort_by("number"))
                ],
            )
            return (
                results.join(part_buffers, self.n_blocks)
                .values()
                .flatMap(lambda pair: serialize_chunks(*pair))
            )

        def deserialize_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk for batch in batches for chunk in batch["piece"].to_pylist()
            ):
                yield from pa.ipc.open_stream(chunk)

        chunks = join_parts(left, "is_left").union(join_parts(right, "NOT is_left"))
        schema = self.parts.selectExpr(
            "*", f"CAST(NULL AS array<{element_type}>) AS vector"
        ).schema
        return self.edges.sparkSession.createDataFrame(
            chunks, "piece binary"
        ).mapInArrow(deserialize_chunks, schema)


def packed(array: np.ndarray) -> bytes:
    """Compress an array losslessly, split into byte planes because bytes at the same position tend to be similar."""
    planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
    return pickle.dumps(
        (
            array.dtype.str,
            array.shape,
            [pa.compress(row.tobytes(), "zstd", True) for row in planes],
        )
    )


def unpacked(content: bytes) -> np.ndarray:
    """Decompress an array serialized by ``packed``."""
    dtype, shape, planes = pickle.loads(content)
    size = int(np.prod(shape))
    planes = [
        np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8) for plane in planes
    ]
    return np.stack(planes, axis=1).view(dtype).reshape(shape)


def _serialize_rows(rows: pa.Table) -> np.ndarray:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as stream:
        stream.write_table(rows)
    return np.frombuffer(sink.getvalue(), np.uint8)


def _delta_encode_arcs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Sort arcs in chunks of bounded size, yielding each ``block`` with its compressed deltas in ``steps``."""
    for first_batch in batches:
        buffer, n_buffered = [first_batch], len(first_batch)
        while n_buffered < TASK_ROWS and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            n_buffered += len(batch)
        arcs = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(buffer).columns]
        )
        arcs = arcs[:, np.lexsort(arcs[::-1])]
        blocks, starts = np.unique(arcs[0] // width, return_index=True)
        deltas = [
            packed(np.diff(block_arcs, prepend=0))
            for block_arcs in np.split(arcs, starts, axis=1)[1:]
        ]
        yield pa.record_batch(
            [blocks, pa.array(deltas, pa.binary())], ["block", "steps"]
        )


def _build_adjacency_arrays(
    rows: pa.Table, n_blocks: int, width: int
) -> tuple[np.ndarray, ...]:
    src = rows["node"].to_numpy()
    dst = rows["neighbour"].combine_chunks()
    if pa.types.is_list(dst.type):
        src = src[dst.value_parent_indices()]
        dst = dst.flatten()
    nodes, src_indices, degrees = np.unique(
        src, return_inverse=True, return_counts=True
    )
    neighbours, dst_indices = np.unique(dst.to_numpy(), return_inverse=True)
    route_keys = np.sort(dst.to_numpy() // width * len(nodes) + src_indices)
    dst_blocks, routes = np.divmod(
        route_keys[np.diff(route_keys, prepend=-1) > 0], len(nodes)
    )
    dst_indices = np.sort(src_indices * len(neighbours) + dst_indices) % len(neighbours)
    route_offsets = np.searchsorted(dst_blocks, np.arange(1, n_blocks))
    return (
        nodes,
        degrees,
        neighbours,
        dst_indices.astype(np.int32),
        routes.astype(np.int32),
        route_offsets,
    )
