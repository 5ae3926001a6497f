"""Alternating least squares (ALS) for implicit feedback (Hu et al. 2008), on edges partitioned into blocks.

For a node with fewer neighbours than dimensions, the Woodbury identity reduces the system to the size of its degree.
Vectors are shuffled between blocks as float16. A node with many neighbours in a block receives pre-aggregated sums
instead, so that high-degree nodes do not replicate every vector to every block. A small right side is broadcast, and
the left vectors are then never shuffled: each block of right nodes recomputes those it needs from the adjacency lists.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.blocks import Blocks, AdjacencyLists, packed, unpacked
from grantgraph.operators.lineage import store
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Nodes of equal degree are solved in batches of about this many edges.
_EDGES_PER_BATCH = 4096
# Maximum number of nodes whose outer products are accumulated in float32.
_NODES_PER_BATCH = 4096
# Vectors are scaled to this magnitude before the cast to float16, so that small values keep their precision.
_FLOAT16_LIMIT = 2**14
# Selection rounds for pre-aggregation. Each selected neighbour leaves fewer to share the cost of sending a vector.
_CHOICES = 3


@dataclass(frozen=True)
class Solver:
    """ALS solver. ``alpha`` is the extra weight of an observed edge, and the L2 ``penalty`` scales with node degree."""

    dimensions: int
    passes: int
    alpha: float
    penalty: float
    seed: int = 0

    def start(self, n_nodes: int, block_id: int = 0) -> np.ndarray:
        """Return random unit vectors to use as initial factors."""
        vectors = np.random.default_rng(
            [self.seed % 2**64, block_id]
        ).standard_normal((n_nodes, self.dimensions), "f4")
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def solve(
        self,
        degrees: np.ndarray,
        indices: np.ndarray,
        fixed_factors: np.ndarray,
        gram: np.ndarray,
    ) -> np.ndarray:
        """Solve for each node's vector. ``indices`` locates the neighbours in ``fixed_factors``, grouped by node.

        ``gram`` is the Gram matrix of all vectors of the fixed side.
        """
        vectors = np.empty((len(degrees), self.dimensions), np.float32)
        offsets = np.cumsum(degrees) - degrees
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        eigenvalues = eigenvalues.clip(0).astype(np.float32)
        eigenvectors = eigenvectors.astype(np.float32)
        fixed_factors = fixed_factors @ eigenvectors
        degree_order = np.argsort(degrees, kind="stable")
        for degree_group in np.split(
            degree_order, np.flatnonzero(np.diff(degrees[degree_order])) + 1
        ):
            degree = int(degrees[degree_group[0]])
            diagonal = eigenvalues + self.penalty * degree
            batch_size = max(_EDGES_PER_BATCH // degree, 1)
            for batch in np.split(
                degree_group, range(batch_size, len(degree_group), batch_size)
            ):
                neighbour_vectors = fixed_factors[
                    indices[offsets[batch, None] + np.arange(degree)]
                ]
                if degree < self.dimensions:
                    scaled = neighbour_vectors / diagonal
                    weights = np.linalg.solve(
                        np.eye(degree) + self.alpha * (scaled @ neighbour_vectors.mT),
                        np.ones(degree),
                    )
                    solution = (weights.astype(np.float32)[:, None] @ scaled)[:, 0]
                else:
                    system = np.diag(diagonal) + self.alpha * (
                        neighbour_vectors.mT @ neighbour_vectors
                    )
                    solution = np.linalg.solve(
                        system,
                        neighbour_vectors.sum(axis=1, dtype=np.float64)[..., None],
                    )[..., 0]
                vectors[batch] = (1 + self.alpha) * solution @ eigenvectors.T
        return vectors

    def solve_summed(
        self, degrees: np.ndarray, sums: np.ndarray, gram: np.ndarray
    ) -> np.ndarray:
        """Like ``solve``, but use only the pre-aggregated ``sums`` from ``_compute_neighbour_sums``."""
        vectors = np.empty((len(degrees), self.dimensions), np.float32)
        upper_indices = np.triu_indices(self.dimensions)
        batch_size = max(_EDGES_PER_BATCH // self.dimensions, 1)
        for batch in np.split(
            np.arange(len(degrees)), range(batch_size, len(degrees), batch_size)
        ):
            products = np.empty((len(batch), *gram.shape))
            products[:, *upper_indices] = products.mT[:, *upper_indices] = sums[
                batch, self.dimensions :
            ]
            system = (
                gram
                + self.alpha * products
                + self.penalty * degrees[batch, None, None] * np.eye(self.dimensions)
            )
            vectors[batch] = (1 + self.alpha) * np.linalg.solve(
                system, sums[batch, : self.dimensions, None]
            )[..., 0]
        return vectors


@dataclass(frozen=True)
class _BlockMessage:
    """A message between blocks: ``sums`` for the receiver's ``summed`` nodes, and the vectors its other nodes need.

    ``is_sent`` is a mask of those vectors over the sender's route. Multiply ``halves`` by ``scale`` to dequantize them.
    """

    sender: int
    gram: np.ndarray
    scale: np.float32
    is_sent: bytes
    halves: bytes
    summed: np.ndarray
    sums: bytes


def exchanged_factors(blocks: Blocks, solver: Solver) -> DataFrame:
    """Run ALS by shuffling factors between blocks, and return ``blocks.parts`` with a ``vector`` column."""
    block_width = blocks.width

    def process_messages(
        block_records: Iterable[list], messages: Iterable[tuple]
    ) -> Iterator[tuple[AdjacencyLists, np.ndarray]]:
        for fields in block_records:
            adjacency, messages = AdjacencyLists(*fields), sorted(
                messages, key=lambda msg: msg[0]
            )
            yield adjacency, _solve_block(
                [_BlockMessage(*msg) for msg in messages],
                adjacency,
                block_width,
                solver,
            )

    def solve_side(side: RDD, fixed_side: RDD) -> RDD:
        messages = fixed_side.flatMap(
            lambda pair: _build_messages(pair[0], *pair[1], block_width)
        ).partitionBy(blocks.n_blocks)
        return side.cogroup(messages, blocks.n_blocks).flatMapValues(
            lambda cogrouped: process_messages(*cogrouped)
        )

    left_side = blocks.side(is_left=True)
    right_side = blocks.side(is_left=False)
    right_factors = _to_adjacency_lists(right_side).map(
        lambda pair: (pair[0], (pair[1], solver.start(len(pair[1].nodes), pair[0])))
    )
    for _ in range(solver.passes):
        right_factors = solve_side(right_side, solve_side(left_side, right_factors))
    factors = (
        side.mapValues(lambda pair: (pair[0].nodes, pair[1]))
        for side in (solve_side(left_side, right_factors), right_factors)
    )
    return blocks.named(*factors, "float")


def broadcast_factors(blocks: Blocks, solver: Solver) -> DataFrame:
    """Like ``exchanged_factors``, but broadcast the right factors. The caller must check that they are small enough."""
    sc = blocks.edges.sparkSession.sparkContext
    block_width = blocks.width
    edges_by_left = blocks.edges.repartition(blocks.n_blocks, "l").groupBy("l")
    adjacency_df = store(
        edges_by_left.agg(F.collect_list("r")).toDF("node", "neighbour")
    )
    left_block_sql = f"node DIV {block_width}"
    right_blocks_sql = (
        f"explode(array_distinct(transform(neighbour, r -> r DIV {block_width})))"
    )
    left_side = _to_adjacency_lists(
        blocks.lists(adjacency_df.selectExpr(f"{left_block_sql} AS block", "*"))
    )
    left_by_right_block = _to_adjacency_lists(
        blocks.lists(adjacency_df.selectExpr(f"{right_blocks_sql} AS block", "*"))
    )

    def solve_left(
        adjacency: AdjacencyLists,
        right_ids: np.ndarray,
        vectors: np.ndarray,
        gram: np.ndarray,
    ) -> np.ndarray:
        return solver.solve(
            adjacency.degrees,
            adjacency.places,
            vectors[np.searchsorted(right_ids, adjacency.neighbours)],
            gram,
        )

    def solve_right(
        block_id: int, adjacency: AdjacencyLists, model: tuple, gram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        local_edges = np.flatnonzero(
            (adjacency.neighbours // block_width == block_id)[adjacency.places]
        )
        left_indices = np.searchsorted(
            np.cumsum(adjacency.degrees), local_edges, "right"
        )[np.argsort(adjacency.places[local_edges], stable=True)]
        right_indices, degrees = np.unique(
            adjacency.places[local_edges], return_counts=True
        )
        return adjacency.neighbours[right_indices], solver.solve(
            degrees, left_indices, solve_left(adjacency, *model), gram
        )

    def run_iteration(right_ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        model = sc.broadcast((right_ids, vectors, _gram_matrix(vectors)))
        gram = (
            left_side.values()
            .map(lambda adjacency: _gram_matrix(solve_left(adjacency, *model.value)))
            .reduce(np.add)
        )
        vectors = np.zeros_like(vectors)
        for node_ids, block_vectors in left_by_right_block.map(
            lambda pair: solve_right(*pair, model.value, gram)
        ).collect():
            vectors[np.searchsorted(right_ids, node_ids)] = block_vectors
        model.unpersist()
        return vectors

    right_ids = np.sort(blocks.edges.select("r").distinct().toArrow()["r"].to_numpy())
    vectors = solver.start(len(right_ids))
    for _ in range(solver.passes):
        vectors = run_iteration(right_ids, vectors)
    final_model = sc.broadcast((right_ids, vectors, _gram_matrix(vectors)))

    def get_block_factors(block_id: int) -> tuple[int, tuple]:
        return block_id, tuple(
            values[final_model.value[0] // block_width == block_id]
            for values in final_model.value[:2]
        )

    left_factors = left_side.mapValues(
        lambda adjacency: (adjacency.nodes, solve_left(adjacency, *final_model.value))
    )
    right_factors = (
        sc.range(blocks.n_blocks, numSlices=1)
        .map(get_block_factors)
        .partitionBy(blocks.n_blocks)
    )
    return blocks.named(left_factors, right_factors, "float")


def _build_messages(
    block_id: int, adjacency: AdjacencyLists, vectors: np.ndarray, block_width: int
) -> Iterator[tuple[int, tuple]]:
    """Yield each block ID of the opposite side with the ``_BlockMessage`` fields built for it from ``vectors``."""
    scale = np.abs(vectors).max() / _FLOAT16_LIMIT or np.float32(1)
    quantized = (vectors / scale).astype(np.float16)
    dequantized = quantized * scale
    edge_nodes = np.repeat(np.arange(len(vectors)), adjacency.degrees)
    gram = _gram_matrix(dequantized)
    target_blocks = adjacency.neighbours // block_width
    is_summed = _should_preaggregate(
        adjacency, edge_nodes, target_blocks, vectors.shape[1]
    )

    degrees = np.bincount(adjacency.places)
    sources = np.sort(adjacency.places * np.int64(len(vectors)) + edge_nodes) % len(
        vectors
    )
    block_offsets = np.searchsorted(
        target_blocks, np.arange(1, len(adjacency.cuts) + 1)
    )
    sources = np.split(sources, np.append(0, np.cumsum(degrees))[block_offsets])
    neighbours_by_block = np.split(np.arange(len(target_blocks)), block_offsets)
    for target_block, route in adjacency.routed(np.arange(len(vectors))):
        neighbours = neighbours_by_block[target_block]
        block_sources = sources[target_block]
        summed_indices = neighbours[is_summed[neighbours]]
        is_summed_edge = np.repeat(is_summed[neighbours], degrees[neighbours])
        is_sent = np.isin(route, block_sources[~is_summed_edge], kind="table")
        packed_vectors = packed(quantized[route[is_sent]])
        packed_sums = packed(
            _compute_neighbour_sums(
                degrees[summed_indices], block_sources[is_summed_edge], dequantized
            )
        )
        yield target_block, (
            block_id,
            gram,
            scale,
            packed(is_sent),
            packed_vectors,
            adjacency.neighbours[summed_indices],
            packed_sums,
        )


def _should_preaggregate(
    adjacency: AdjacencyLists,
    edge_nodes: np.ndarray,
    target_blocks: np.ndarray,
    dimensions: int,
) -> np.ndarray:
    """Flag the neighbours that should receive sums. A vector's transfer cost is amortized over its edges to a block."""
    is_summed, n_blocks = np.zeros(len(target_blocks), bool), len(adjacency.cuts) + 1
    if n_blocks == 1:
        return is_summed
    # A node's sums take as many bytes as this many vectors.
    sums_cost = dimensions + 3
    is_new_transfer = (
        np.diff(edge_nodes * n_blocks + target_blocks[adjacency.places], prepend=-1) > 0
    )
    indices, transfer_ids, transfer_blocks = (
        adjacency.places,
        np.cumsum(is_new_transfer) - 1,
        target_blocks[adjacency.places[is_new_transfer]],
    )
    for _ in range(_CHOICES):
        is_summed |= (
            np.bincount(
                indices, 1 / np.bincount(transfer_ids)[transfer_ids], len(target_blocks)
            )
            > sums_cost
        )
        indices, transfer_ids = (
            values[~is_summed[indices]] for values in (indices, transfer_ids)
        )
    saved_transfers = np.bincount(
        np.delete(transfer_blocks, transfer_ids), minlength=n_blocks
    )
    return (
        is_summed
        & (
            saved_transfers
            > sums_cost * np.bincount(target_blocks[is_summed], minlength=n_blocks)
        )[target_blocks]
    )


def _solve_block(
    messages: list[_BlockMessage],
    adjacency: AdjacencyLists,
    block_width: int,
    solver: Solver,
) -> np.ndarray:
    """Solve for the vectors of a block's nodes. ``messages`` must cover all senders and be sorted by sender."""
    gram = sum(msg.gram for msg in messages)
    n_nodes = len(adjacency.nodes)
    fixed_factors = np.concatenate(
        [unpacked(msg.halves) * msg.scale for msg in messages]
    )
    indices = (
        np.cumsum(np.concatenate([unpacked(msg.is_sent) for msg in messages])) - 1
    )[adjacency.places]
    receivers = [np.searchsorted(adjacency.nodes, msg.summed) for msg in messages]
    summed_indices = np.unique(np.concatenate(receivers))
    is_unsummed = ~np.isin(np.arange(n_nodes), summed_indices)
    edge_nodes = np.repeat(np.arange(n_nodes), adjacency.degrees)

    # A node can receive pre-aggregated sums from some blocks and individual vectors from the others.
    summed_keys = np.concatenate(
        [
            msg.sender * n_nodes + nodes
            for msg, nodes in zip(messages, receivers, strict=True)
        ]
    )
    pending_edges = np.flatnonzero(~is_unsummed[edge_nodes])
    pending_edges = pending_edges[
        ~np.isin(
            adjacency.neighbours[adjacency.places[pending_edges]]
            // block_width
            * n_nodes
            + edge_nodes[pending_edges],
            summed_keys,
        )
    ]
    sums = _compute_neighbour_sums(
        np.bincount(edge_nodes[pending_edges], minlength=n_nodes)[summed_indices],
        indices[pending_edges],
        fixed_factors,
    )
    for msg, nodes in zip(messages, receivers, strict=True):
        sums[np.searchsorted(summed_indices, nodes)] += unpacked(msg.sums)

    vectors = np.empty((n_nodes, solver.dimensions), np.float32)
    vectors[summed_indices] = solver.solve_summed(
        adjacency.degrees[summed_indices], sums, gram
    )
    if is_unsummed.any():
        vectors[is_unsummed] = solver.solve(
            adjacency.degrees[is_unsummed],
            indices[is_unsummed[edge_nodes]],
            fixed_factors,
            gram,
        )
    return vectors


def _compute_neighbour_sums(
    degrees: np.ndarray, indices: np.ndarray, fixed_factors: np.ndarray
) -> np.ndarray:
    """Return, for each node, the sum of its neighbours' vectors followed by the upper triangle of their Gram matrix."""
    upper_indices = np.triu_indices(fixed_factors.shape[1])
    sums = np.zeros(
        (len(degrees), fixed_factors.shape[1] + len(upper_indices[0])), np.float32
    )
    end_offsets = np.cumsum(degrees)
    for node in np.flatnonzero(degrees):
        vectors = fixed_factors[
            indices[end_offsets[node] - degrees[node] : end_offsets[node]]
        ]
        sums[node] = np.concatenate(
            [
                vectors.sum(axis=0, dtype=np.float64),
                (vectors.T @ vectors)[upper_indices],
            ]
        )
    return sums


def _to_adjacency_lists(side: RDD) -> RDD:
    return side.mapValues(lambda fields: AdjacencyLists(*fields))


def _gram_matrix(vectors: np.ndarray) -> np.ndarray:
    batches = np.split(vectors, range(_NODES_PER_BATCH, len(vectors), _NODES_PER_BATCH))
    return sum((batch.T @ batch).astype(np.float64) for batch in batches)
