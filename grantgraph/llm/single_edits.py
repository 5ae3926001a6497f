"""Find vocabulary words at edit distance 1: a single code point inserted, deleted or substituted.

Two words are one edit apart when their common prefix and suffix lengths sum to at least the longer length minus one.
This check is vectorized over tiles of words, using padded matrices of code points.

Words are only compared within a *block*: a group that matches everywhere outside one window of positions. The windows
for each length cover all positions, and oversized blocks are split by narrowing the window, so no pair is missed and
the work stays linear in the vocabulary size. A pair is counted only in the block whose window holds its first mismatch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.arrays import flatten_code_points, lengths_to_offsets
from grantgraph.operators.lineage import store_with_metrics
from grantgraph.operators.skew import skew_join
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

TILE_WORDS = 64

# Approximate number of code point comparisons per batch. Tiles of very long words hold fewer words to fit it.
_CELLS_PER_BATCH = 4_000_000
_WINDOWS_PER_SPLIT = 3
# Blocking key: the length of a pair's longer word, the window bounds, and a hash of the text outside the window.
_BLOCK_KEYS = ["width", "low", "high", "outside"]
# Neither sentinel is a valid code point, and they differ so that left and right padding never match.
_LEFT_PAD, _RIGHT_PAD = 0xFFFFFFFE, 0xFFFFFFFF
_MATCHES_SCHEMA = (
    "word string, n_near long, nearest struct<minus_n: long, word: string>"
)


def find_single_edit_neighbours(
    vocabulary: DataFrame, tile_words: int = TILE_WORDS
) -> DataFrame:
    """Return each ``word`` that has neighbours, their number ``n_near``, and the top ``near_word`` with its ``near_n``.

    ``vocabulary`` must have distinct, non-null ``word`` values, each with a count ``n``. The top neighbour is the most
    frequent one, with ties going to the first in code point order. Pairs are aggregated in the task that finds them
    and are never shuffled. ``tile_words`` does not affect the result.
    """
    if tile_words < 1:
        raise ValueError("A tile needs at least one word")
    capacity_expr = (
        f"greatest(1, least({tile_words}, int(sqrt({_CELLS_PER_BATCH} / width))))"
    )
    matches = _build_tiles(
        _build_candidate_blocks(vocabulary, capacity_expr), capacity_expr
    ).mapInArrow(_compare_tiles, _MATCHES_SCHEMA)
    totals = matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")
    )
    return totals.selectExpr(
        "word", "n_near", "nearest.word AS near_word", "-nearest.minus_n AS near_n"
    )


def _build_candidate_blocks(vocabulary: DataFrame, capacity_expr: str) -> DataFrame:
    """Return one row per word and block, with the block's ``size``, skipping blocks that cannot contain a pair.

    Each word is considered as both the longer and the shorter word of a pair. Each iteration splits the blocks that
    exceed the tile capacity.
    """
    widths = vocabulary.selectExpr(
        "word",
        "bigint(n) AS n",
        "explode(array(length(word), length(word) + 1)) AS width",
    )
    pending = widths.filter("width > 0")
    needs_split = f"size > {capacity_expr} AND high - low > 1"
    pending = pending.selectExpr("*", "0 AS low", "width AS high")
    finished = []
    while True:
        members = _split_windows(pending)
        block_sizes = members.groupBy(*_BLOCK_KEYS).agg(
            F.expr("count(*) AS size"), F.expr("any(length(word) = width) AS is_wide")
        )
        members = skew_join(
            members,
            block_sizes.filter("size > 1 AND is_wide").drop("is_wide"),
            _BLOCK_KEYS,
        )
        members, metrics = store_with_metrics(
            members, n_crowded=f"count_if({needs_split})"
        )
        finished.append(members.filter(f"NOT ({needs_split})"))
        if not metrics["n_crowded"]:
            return reduce(DataFrame.union, finished)
        pending = members.filter(needs_split)


def _split_windows(members: DataFrame) -> DataFrame:
    with_step = members.withColumn(
        "step", F.expr(f"int(ceil((high - low) / {_WINDOWS_PER_SPLIT}))")
    )
    windows = with_step.selectExpr(
        "*", "explode(sequence(low, high - 1, step)) AS start"
    )
    windows = windows.selectExpr(
        "word", "n", "width", "start AS low", "least(start + step, high) AS high"
    )
    return windows.withColumn(
        "outside", F.expr("xxhash64(left(word, low), right(word, width - high))")
    )


def _build_tiles(members: DataFrame, capacity_expr: str) -> DataFrame:
    """Return one row per tile with its ``left`` and ``right`` words, the latter sorted by descending frequency.

    Most blocks form a single tile that is compared with itself. With a large alphabet, a block can exceed the capacity
    even when its words differ in only one position. It is then hashed into buckets, with one tile per pair of buckets.
    """
    bucketed = members.withColumn("n_shares", F.expr(f"ceil(size / {capacity_expr})"))
    bucketed = bucketed.selectExpr(
        "*",
        "pmod(hash(word), n_shares) AS own",
        "explode(sequence(0L, n_shares - 1)) AS other",
    )
    tile_members = bucketed.selectExpr(
        "*",
        "explode(array_distinct(array(array(own, other), array(other, own)))) AS tile",
    )
    tiles = tile_members.groupBy(*_BLOCK_KEYS, "tile").agg(
        F.expr("collect_list(if(own = tile[0], word, NULL)) AS left"),
        F.expr(
            "sort_array(collect_list(if(own = tile[1], struct(-n AS minus_n, word), NULL))) AS right"
        ),
    )
    return tiles.drop("outside", "tile")


def _compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batch tiles of equal width and similar size, and yield each left word's neighbour count and top neighbour."""
    for tiles in batches:
        width, low, high = (
            tiles[name].to_numpy()[:, None, None] for name in ("width", "low", "high")
        )
        candidates = tiles["right"].flatten()
        left = _Side.of(tiles["left"].flatten(), tiles["left"], _LEFT_PAD)
        right = _Side.of(candidates.field("word"), tiles["right"], _RIGHT_PAD)
        for tile_ids in _batch_tiles_by_shape(
            width.ravel(), np.maximum(left.n_words, right.n_words)
        ):
            left_padded = left.padded(tile_ids, width[tile_ids[0]].item())
            right_padded = right.padded(tile_ids, width[tile_ids[0]].item())
            prefix_len = _common_prefix_lengths(left_padded.heads, right_padded.heads)
            suffix_len = _common_prefix_lengths(left_padded.tails, right_padded.tails)
            max_len = np.maximum(
                left_padded.lengths[:, :, None], right_padded.lengths[:, None]
            )
            is_neighbour = (
                (prefix_len + suffix_len >= max_len - 1)
                & (left_padded.words[:, :, None] >= 0)
                & (right_padded.words[:, None] >= 0)
            )
            is_neighbour &= (
                (max_len == width[tile_ids])
                & (low[tile_ids] <= prefix_len)
                & (prefix_len < high[tile_ids])
            )

            tile, row = np.nonzero(is_neighbour.any(axis=2))
            top_neighbours = right_padded.words[
                tile, is_neighbour[tile, row].argmax(axis=1)
            ]
            columns = [
                left.words.take(left_padded.words[tile, row]),
                is_neighbour[tile, row].sum(axis=1),
                candidates.take(top_neighbours),
            ]
            yield pa.record_batch(columns, ["word", "n_near", "nearest"])


def _batch_tiles_by_shape(
    widths: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tile indices in batches of about ``_CELLS_PER_BATCH`` comparisons, grouped by shape to limit padding."""
    rounded_sizes = 2 ** np.ceil(np.log2(sizes)).astype(np.int64)
    for width, size in np.unique(np.column_stack([widths, rounded_sizes]), axis=0):
        tile_ids = np.flatnonzero((widths == width) & (rounded_sizes == size))
        batch_size = max(1, _CELLS_PER_BATCH // (size * size * (width + 1)))
        yield from np.split(tile_ids, range(batch_size, len(tile_ids), batch_size))


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of the first mismatching column for every pair of left and right rows in each tile."""
    return (left[:, :, None] != right[:, None]).argmax(axis=3)


@dataclass(frozen=True)
class _PaddedWords:
    """Arrays indexed by tile and row: word index (-1 for padding), length, and forward and reversed code points."""

    words: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    tails: np.ndarray


@dataclass(frozen=True)
class _Side:
    """The left or right words of all tiles in a batch. The last element of ``points`` is the padding sentinel."""

    words: pa.Array
    points: np.ndarray
    offsets: np.ndarray
    n_words: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, words_by_tile: pa.ListArray, pad_value: int
    ) -> "_Side":
        n_words = words_by_tile.value_lengths().to_numpy()
        code_points = np.append(flatten_code_points(words), np.uint32(pad_value))
        return cls(
            words,
            code_points,
            lengths_to_offsets(pc.utf8_length(words).to_numpy()),
            n_words,
            lengths_to_offsets(n_words),
        )

    def padded(self, tile_ids: np.ndarray, width: int) -> _PaddedWords:
        """Build padded matrices with one extra column, so that every pair of left and right rows has a mismatch."""
        rows = np.arange(self.n_words[tile_ids].max(initial=1))
        columns = np.arange(width + 1)
        word_ids = np.where(
            rows < self.n_words[tile_ids, None],
            self.first_word[tile_ids, None] + rows,
            -1,
        )
        starts = self.offsets[word_ids, None]
        ends = self.offsets[word_ids + 1, None]
        in_bounds = columns < ends - starts
        heads = self.points[np.where(in_bounds, starts + columns, -1)]
        tails = self.points[np.where(in_bounds, ends - 1 - columns, -1)]
        return _PaddedWords(word_ids, in_bounds.sum(axis=2), heads, tails)
