"""Packing examples into training sequences by vector bin packing.

Each sequence has three capacity limits: tokens, segments and loss tokens. The dot-product heuristic (Panigrahy et al.
2011) fills one sequence at a time, always choosing the piece whose demand vector best aligns with the remaining
capacity. Each task tokenizes and packs its own partition, so there is no shuffle.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.arrays import (
    iter_bounded_ranges,
    byte_lengths,
    split_bytes,
    lengths_to_offsets,
    one_heap,
    run_indices,
)
from grantgraph.llm.tokens import ID, Encoder, splits_at_spaces
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

POOL_PIECES = 2048

_PIECES_SCHEMA = "doc_id long, epoch long, start long, length long, loss_tokens long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    end_id: int = 0,
    pool_pieces: int = POOL_PIECES,
    epoch: str | None = None,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per piece with its ``sequence_id`` and ``offset``.

    An example consists of the token ids of the optional ``prompt`` column, those of ``text``, and ``end_id``;
    ``doc_tokens`` is the total count. Prompt tokens are excluded from the loss. An example is split only if it exceeds
    a limit on its own. Each piece holds ``length`` token ids beginning at ``start``, stored in ``ids`` as little-endian
    32-bit integers. The last ``loss_tokens`` of them contribute to the loss.

    Nulls are treated as empty strings, and an empty example is just ``end_id``. All rows are packed, including
    duplicates, and ``doc_id`` is only passed through. Pieces are packed from buffers of about ``pool_pieces``, with
    ties broken by the smaller id. Each partition is sorted first, so task retries produce the same sequences.
    Sequence ids are not contiguous.

    If an ``epoch`` column is given, it is kept in the output (null becomes 0) and each sequence holds a single epoch,
    so repeats of an example never share a sequence.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    by_word = splits_at_spaces(tokenizer_json)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer_json, by_word)
        packer = None
        with one_heap():
            for batch in batches:
                packer = packer or _Packer(
                    limits, pool_pieces, first_id=batch["task"][0].as_py() << 32
                )
                for row_range in iter_bounded_ranges(
                    byte_lengths(batch["prompt"]) + byte_lengths(batch["text"])
                ):
                    yield from packer.add(
                        _tokenize_and_split(batch[row_range], encoder, limits, end_id)
                    )
            if packer:
                yield from packer.flush()

    rows = examples.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.zeroifnull(examples[epoch] if epoch else F.lit(0))
        .cast("long")
        .alias("epoch"),
        (examples[prompt] if prompt else F.lit(None)).cast("string").alias("prompt"),
        F.col("text").cast("string").alias("text"),
    )
    rows = rows.sortWithinPartitions("epoch", "doc_id", "prompt", "text").withColumn(
        "task", F.spark_partition_id()
    )
    pieces = rows.mapInArrow(
        pack_partition, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )
    return pieces if epoch else pieces.drop("epoch")


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids`` and ``segments`` (``offset, doc_id, length, loss_tokens``).

    Sequences are padded to the token limit unless their length is a power of two, which can be batched as is.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.expr(
            "sort_array(collect_list(struct(struct(offset, doc_id, length, loss_tokens) AS segment, ids))) parts"
        ),
        F.expr("int(sum(length)) AS n_tokens"),
    )
    ids = F.expr("aggregate(parts.ids, X'', (joined, more) -> concat(joined, more))")
    n_bytes = F.expr(
        f"if(bit_count(n_tokens) = 1, n_tokens, {limits.tokens}) * {ID.itemsize}"
    )
    padded = F.rpad(ids, n_bytes, F.lit(np.array(pad_id, ID).tobytes()))
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("parts.segment").alias("segments"),
    )


def pack_bins_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return each item's zero-based bin index. ``demands`` has shape ``(n_dimensions, n_items)``."""
    bins = np.empty(demands.shape[1], np.int64)
    pending = np.arange(demands.shape[1])
    demands, n_bins = demands.astype(np.float64), 0
    while len(pending):
        free_capacity = capacity.astype(np.float64)
        unassigned = np.ones(len(pending), bool)
        fits = unassigned
        while fits.any():
            best = ((free_capacity / capacity**2) @ demands * fits).argmax()
            free_capacity -= demands[:, best]
            bins[pending[best]], unassigned[best] = n_bins, False
            fits = unassigned & (demands <= free_capacity[:, None]).all(axis=0)
        pending = pending[unassigned]
        demands = demands.compress(unassigned, axis=1)
        n_bins = n_bins + 1
    return bins


def _tokenize_and_split(
    batch: pa.RecordBatch, encoder: Encoder, limits: SequenceLimits, end_id: int
) -> pa.RecordBatch:
    """Tokenize examples and split those that exceed the sequence limits."""
    (prompt_ids, n_prompt), (text_ids, n_text) = encoder.encode(
        batch["prompt"]
    ), encoder.encode(batch["text"])
    n_tokens = n_prompt + n_text + 1
    offsets = lengths_to_offsets(n_tokens)
    ids = np.full(offsets[-1], end_id, ID)
    ids[run_indices(offsets[:-1], n_prompt)] = prompt_ids
    ids[run_indices(offsets[:-1] + n_prompt, n_text)] = text_ids

    stride = np.where(
        n_text + 1 > limits.loss_tokens,
        min(limits.tokens, limits.loss_tokens),
        limits.tokens,
    )
    n_pieces = -(-n_tokens // stride)
    example_idx = np.repeat(np.arange(len(batch)), n_pieces)
    start = run_indices(0, n_pieces) * stride[example_idx]
    length = np.minimum(stride[example_idx], n_tokens[example_idx] - start)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(example_idx),
            "epoch": batch["epoch"].take(example_idx),
            "start": start,
            "length": length,
            "loss_tokens": np.clip(start + length - n_prompt[example_idx], 0, length),
            "doc_tokens": n_tokens[example_idx],
            "ids": split_bytes(
                ids, lengths_to_offsets(length) * ID.itemsize, pa.large_binary()
            ).cast(pa.binary()),
        }
    )


class _Packer:
    """Per-task packer that buffers pieces until there are enough to pack efficiently."""

    def __init__(self, limits: SequenceLimits, pool_pieces: int, first_id: int) -> None:
        self._limits = limits
        self._pool_pieces = pool_pieces
        self._next_id = first_id
        self._pool: list[pa.RecordBatch] = []

    def add(self, pieces: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_full = pieces["length"].to_numpy() == self._limits.tokens
        if is_full.any():
            yield self._placed(pieces.filter(is_full), np.arange(is_full.sum()))
        if not is_full.all():
            self._pool.append(pieces.filter(~is_full))
        if sum(map(len, self._pool)) >= self._pool_pieces:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self._pool:
            return
        pool, self._pool = pa.concat_batches(self._pool), []
        for epoch in np.unique(pool["epoch"]):
            pieces = pool.filter(pool["epoch"].to_numpy() == epoch)
            demands = np.stack(
                [pieces["length"], np.ones(len(pieces)), pieces["loss_tokens"]]
            )
            capacity = np.array(
                [self._limits.tokens, self._limits.segments, self._limits.loss_tokens]
            )
            bins = pack_bins_by_dot_product(demands, capacity)
            order = np.argsort(bins, kind="stable")
            yield self._placed(pieces.take(order), bins[order])

    def _placed(self, pieces: pa.RecordBatch, bins: np.ndarray) -> pa.RecordBatch:
        """Add ``sequence_id`` and ``offset`` columns. ``pieces`` must be sorted by bin."""
        offsets = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
        pieces = pieces.append_column("sequence_id", pa.array(self._next_id + bins))
        self._next_id += int(bins[-1]) + 1
        return pieces.append_column(
            "offset", pa.array(offsets - offsets[np.searchsorted(bins, bins)])
        )
