"""Align the output of two tokenizers on the same text by byte span.

Distilling between models with different vocabularies, or transferring labels between tokenizations, requires a
mapping between their tokens. Tokens from both sides are sorted by start offset, and a running maximum of their end
offsets coalesces them into *groups*, which end at boundaries shared by both sides. A *link* is a pair of overlapping tokens.

Alignment runs map-side. Only id pair counts and one row of sums per document are shuffled.
"""

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.llm.arrays import (
    iter_bounded_ranges,
    byte_lengths,
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    one_heap,
)
from grantgraph.llm.columns import unwrap_row, wrap_row
from grantgraph.llm.tokens import WordwiseEncoder, encoder_factory
from grantgraph.operators.lineage import store
from grantgraph.operators.skew import lookup_join
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Optional output columns of ``align_tokens`` and their types.
DETAILS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "string",
    "links": "array<struct<a: int, b: int>>",
    "id_pairs": "array<struct<a_id: int, b_id: int, n_links: int>>",
}

_COUNT_COLS = ("n_a", "n_b", "n_groups", "n_links")
# Alignment uses about 100 times the input text size in memory.
_STEP_BYTES = 512 * 1024
# Prefix of an id in ``groups``: within a side, at the start of side B, at the start of a group, at the start of a text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame, a_file: str, b_file: str, details: Sequence[str] = tuple(DETAILS)
) -> DataFrame:
    """Return ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and ``details`` for each input row.

    Each file is a byte-level ``.json`` tokenizer definition or a SentencePiece model. Both sides encode the text with
    a leading space and no special tokens; special token strings are treated as plain text. The available details are:

    - ``a_ids``, ``b_ids``: the token ids of each side.
    - ``groups``: the token ids by group, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: the zero-based positions ``a`` and ``b`` of all pairs of overlapping tokens.
    - ``id_pairs``: the distinct linked ``a_id`` and ``b_id`` pairs, each with its ``n_links``.

    A text yields no tokens if it is null or empty, or if either side's tokens do not round-trip byte for byte. Texts
    are never truncated, and time and memory scale with their length. ``doc_id`` is only passed through, so it may
    be duplicated or null. Other columns are ignored.
    """
    if unknown := sorted(set(details) - set(DETAILS)):
        raise ValueError(f"Unknown detail: {', '.join(unknown)}")
    factories = (encoder_factory(a_file), encoder_factory(b_file))
    output_cols = [*_COUNT_COLS, *details]

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with one_heap():
            aligner = _Aligner([factory() for factory in factories])
            for batch in batches:
                for row_slice in iter_bounded_ranges(
                    byte_lengths(batch["text"]), _STEP_BYTES
                ):
                    aligned = aligner.align(batch["text"][row_slice])
                    columns = [
                        batch["doc_id"][row_slice],
                        *(getattr(aligned, name)() for name in output_cols),
                    ]
                    yield pa.record_batch(columns, ["doc_id", *output_cols])

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "if(text != '', concat(' ', text), '') AS text"
    )
    return texts.mapInArrow(
        align_partition,
        ", ".join(
            f"{name} {DETAILS.get(name, 'long')}" for name in ["doc_id", *output_cols]
        ),
    )


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Build a translation table from ``id_pairs``, counting the ``n_documents`` that link each ``a_id`` and ``b_id``.

    ``is_best`` flags the most frequent pairs for each ``a_id``, including ties. Each input row counts as a document.
    """
    counts = (
        aligned.select(F.inline("id_pairs"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("n_documents"))
    )
    # Each window partition is bounded by the size of the other vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", F.col("n_documents") == max_count)


def score_links(aligned: DataFrame) -> DataFrame:
    """Replace ``id_pairs`` with scores for how frequent a document's links are in the corpus, per ``count_id_pairs``.

    ``n_best`` counts the links whose pair is the most frequent for their A id, and ``count_sum`` sums the pair counts
    over all links. Both are 0 for documents without links. Duplicate rows count as separate documents.
    """
    rows = wrap_row(
        aligned, id_pairs=F.col("id_pairs"), row_id=F.monotonically_increasing_id()
    )
    rows = store(rows.withColumn("row", F.col("row").dropFields("id_pairs")))
    pairs = lookup_join(
        rows.select("row_id", F.inline("id_pairs")),
        count_id_pairs(rows),
        ["a_id", "b_id"],
    )
    sums = pairs.groupBy("row_id").agg(
        F.expr("sum(if(is_best, n_links, 0)) AS n_best"),
        F.expr("sum(n_documents * n_links) AS count_sum"),
    )
    scored = rows.select("row", "row_id").join(sums, "row_id", "left")
    return unwrap_row(
        scored, n_best=F.zeroifnull("n_best"), count_sum=F.zeroifnull("count_sum")
    )


@dataclass(frozen=True)
class CoalescedIntervals:
    """Per-side token indices: the start of each group followed by the token count, and the token in each link."""

    a_firsts: np.ndarray
    b_firsts: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def coalesce_intervals(
    a_offsets: np.ndarray, b_offsets: np.ndarray
) -> CoalescedIntervals:
    """Group and link two tokenizations of the same bytes, each given as zero-based offsets of non-empty tokens."""
    n_a, n_b = len(a_offsets) - 1, len(b_offsets) - 1
    starts = np.append(a_offsets[:-1], b_offsets[:-1])
    ends = np.append(a_offsets[1:], b_offsets[1:])
    order = np.lexsort((np.repeat([False, True], [n_a, n_b]), starts))
    is_group_start = (
        starts[order] >= np.append(0, np.maximum.accumulate(ends[order]))[:-1]
    )

    # Every token except a group's first starts inside the other side's latest token. These overlaps cover all links.
    latest_a = np.cumsum(order < n_a) - 1
    latest_b = np.arange(len(order)) - 1 - latest_a
    start_indices = np.flatnonzero(is_group_start)
    inner_indices = np.flatnonzero(~is_group_start)
    group_offsets = np.append(latest_a[start_indices], n_a), np.append(
        latest_b[start_indices] + 1, n_b
    )
    return CoalescedIntervals(
        *group_offsets, latest_a[inner_indices], latest_b[inner_indices]
    )


@dataclass(frozen=True)
class _TokenBatch:
    """One side's concatenated token ids for a batch of texts, with the start offset of each text."""

    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class _AlignedBatch:
    """A batch of aligned texts. Each method returns the output column of the same name."""

    a: _TokenBatch
    b: _TokenBatch
    found: CoalescedIntervals
    labels: pa.Array

    def n_a(self) -> np.ndarray:
        return np.diff(self.a.offsets)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b.offsets)

    def n_groups(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.found.a_firsts, self.a.offsets))

    def n_links(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.found.a_linked, self.a.offsets))

    def a_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.a.offsets, self.a.ids)

    def b_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.b.offsets, self.b.ids)

    def links(self) -> pa.Array:
        n_links = self.n_links()
        a = self.found.a_linked - np.repeat(self.a.offsets[:-1], n_links)
        b = self.found.b_linked - np.repeat(self.b.offsets[:-1], n_links)
        return _build_struct_list_array(lengths_to_offsets(n_links), a=a, b=b)

    def id_pairs(self) -> pa.Array:
        vocab_size = len(self.labels) // len(_SEPARATORS)
        n_texts = len(self.a.offsets) - 1
        text_indices = np.repeat(np.arange(n_texts), self.n_links())
        keys = (
            text_indices * vocab_size + self.a.ids[self.found.a_linked]
        ) * vocab_size + self.b.ids[self.found.b_linked]
        keys, n_links = np.unique(keys, return_counts=True)
        text_indices, a_id, b_id = np.unravel_index(
            keys, (n_texts, vocab_size, vocab_size)
        )
        return _build_struct_list_array(
            np.searchsorted(text_indices, np.arange(n_texts + 1)),
            a_id=a_id,
            b_id=b_id,
            n_links=n_links,
        )

    def groups(self) -> pa.Array:
        a_starts = self.found.a_firsts
        b_starts = self.found.b_firsts
        text_starts = self.a.offsets + self.b.offsets
        ids = np.empty(text_starts[-1], np.int32)
        separators = np.zeros(text_starts[-1] + 1, np.int32)
        ids[
            np.arange(len(self.a.ids)) + np.repeat(b_starts[:-1], np.diff(a_starts))
        ] = self.a.ids
        ids[np.arange(len(self.b.ids)) + np.repeat(a_starts[1:], np.diff(b_starts))] = (
            self.b.ids
        )
        for separator, positions in enumerate(
            (a_starts[1:] + b_starts[:-1], a_starts + b_starts, text_starts), 1
        ):
            separators[positions] = separator
        data, offsets = flatten_bytes(
            self.labels.take(ids * len(_SEPARATORS) + separators[:-1])
        )
        return split_bytes(data, offsets[text_starts]).cast(pa.string())


class _Aligner:
    """Holds a task's two encoders and the lookup tables derived from their vocabularies."""

    def __init__(self, encoders: Sequence[WordwiseEncoder]) -> None:
        self._encoders = encoders
        self._spellings = [encoder.spellings() for encoder in encoders]
        vocab_size = max(map(len, self._spellings))
        self._labels = pa.array(
            f"{separator}{token_id}"
            for token_id in range(vocab_size)
            for separator in _SEPARATORS
        )

    def align(self, texts: pa.Array) -> _AlignedBatch:
        """Align the texts as one concatenated sequence, which is safe because both sides share every text boundary."""
        encoded, is_lossless = [
            encoder.encode(texts) for encoder in self._encoders
        ], np.ones(len(texts), bool)
        for (ids, lengths), token_bytes in zip(encoded, self._spellings, strict=True):
            data, offsets = flatten_bytes(token_bytes.take(ids))
            decoded = split_bytes(
                data, offsets[lengths_to_offsets(lengths)], pa.large_binary()
            )
            is_lossless &= pc.equal(decoded, texts.cast(pa.large_binary())).to_numpy(
                zero_copy_only=False
            )

        a, b = (
            _TokenBatch(
                ids[is_lossless.repeat(n)].astype(np.int32),
                lengths_to_offsets(n * is_lossless),
            )
            for ids, n in encoded
        )
        a_sizes, b_sizes = map(byte_lengths, self._spellings)
        return _AlignedBatch(
            a,
            b,
            coalesce_intervals(
                lengths_to_offsets(a_sizes[a.ids]), lengths_to_offsets(b_sizes[b.ids])
            ),
            self._labels,
        )


def _build_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    values = pa.StructArray.from_arrays(
        [field.astype(np.int32) for field in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(offsets, values)
