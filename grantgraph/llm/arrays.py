"""Executor-side helpers for processing the texts of an Arrow batch as flat NumPy arrays."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

SLICE_BYTES = 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.

    Each task holds several off-heap copies of a batch, and text batches reach Spark's default limit of 64 MB. Entry
    points call this; operators do not modify the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


@contextmanager
def one_heap() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy inside a task, and release unused memory on exit.

    Separate allocators each retain their peak allocation, and Python workers are reused by later stages.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()


def iter_bounded_ranges(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row ranges, each exceeding ``limit`` by at most the size of its last row."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def iter_bounded_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes to keep intermediate arrays small. Nulls become empty strings."""
    for row_slice in iter_bounded_ranges(byte_lengths(texts), limit):
        yield texts[row_slice].fill_null("")


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated code points of all texts."""
    return np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a zero-copy Arrow array of the values between consecutive byte ``offsets``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def flatten_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = byte_lengths(words) > 0
    return (
        words.filter(is_non_empty),
        word_lists.value_parent_indices().to_numpy()[is_non_empty],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, start + 1, ...`` of all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_max(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the maximum value of each group, or negative infinity for an empty group."""
    max_values = np.full(n_groups, -np.inf)
    np.maximum.at(max_values, groups, values.astype(np.float64, copy=False))
    return max_values
