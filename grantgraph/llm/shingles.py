"""Build word shingle sets, represented as sorted 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from grantgraph.llm.arrays import (
    iter_bounded_ranges,
    byte_lengths,
    flatten_words,
    lengths_to_offsets,
    one_heap,
    run_indices,
)
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

# An odd multiplier with well-mixed bits, from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def build_shingle_sets(
    docs: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Return one row per input row with ``doc_id``, the shingle set's size ``n`` and ``digest``, and its ``shingles``.

    The size and digest always describe the full set. ``shingles`` holds only the hashes in the lowest
    ``sample_fraction`` of the hash range, so a shingle is sampled either in every document that contains it or in none.
    """
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = hashed_shingles(batch["text"], width)
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        digests = pa.array(map(xxh3_128_digest, shingle_sets), pa.binary())
        sampled = pa.array(
            [hashes[hashes <= max_hash].view(np.int64) for hashes in shingle_sets],
            pa.list_(pa.int64()),
        )
        return pa.record_batch(
            dict(doc_id=batch["doc_id"], n=sizes, digest=digests, shingles=sampled)
        )

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with one_heap():
            for batch in batches:
                yield from (
                    shingle_batch(batch[row_range])
                    for row_range in iter_bounded_ranges(byte_lengths(batch["text"]))
                )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts.mapInArrow(
        shingle_partition, "doc_id long, n long, digest binary, shingles array<long>"
    )


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, after lowercasing ASCII letters.

    A text with fewer than ``width`` words yields a single shingle of all its words. A text with no words yields none.
    """
    words, text_ids = flatten_words(pc.ascii_lower(texts.fill_null("")))
    words = words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Pad each text with trailing zeros so that a short text still fills one window.
    padded = np.zeros(len(words) + width * len(texts), np.uint64)
    padded[np.arange(len(words)) + width * text_ids] = word_hashes[
        words.indices.to_numpy()
    ]
    window_hashes = np.zeros(len(padded), np.uint64)
    for shift in range(width):
        window_hashes[: len(padded) - shift] ^= padded[shift:]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(29)

    n_words = np.bincount(text_ids, minlength=len(texts))
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    window_hashes = window_hashes[
        run_indices(lengths_to_offsets(n_words + width)[:-1], n_windows)
    ]
    offsets = lengths_to_offsets(n_windows)
    return [
        _sorted_distinct(window_hashes[start:end])
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
