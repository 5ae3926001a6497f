"""Top-n set similarity search within hot buckets, without materialising candidate pairs.

In a hot bucket of near-duplicates almost every pair is similar, so filtering does not help, yet only a few pairs are
needed. A bucket's queries and targets are hash-partitioned into tiles. Each tile computes intersection sizes by summing
rows of 0/1 bytes and returns only each query's top matches. The work is still one matrix cell per pair, but the pairs
are never expanded into rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.skew import SizedTable, get_shuffle_partition_count
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

TILE_SETS = 32_768

# A tile is processed in batches of about this many pairs to bound the size of its matrices.
_PAIRS_PER_BATCH = 1 << 20
# An item gets a dense indicator row if at least one in this many targets contains it.
_COMMON_ITEM_FACTOR = 64
# Use dense top-n selection if more than one in this many pairs is a candidate. Otherwise, list and sort the candidates.
_DENSITY_FACTOR = 8
_MATCHES_SCHEMA = "id long, target_id long, owner string, similarity double"


def find_nearest_in_hot_buckets(
    queries: DataFrame,
    targets: DataFrame,
    threshold: Fraction,
    n: int,
    per_owner: int,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return ``id, target_id, owner, similarity`` rows that include each query's top ``n`` matches per bucket.

    Both inputs have ``items`` and are unique on ``crowd, id``, where ``crowd`` is the bucket key. Targets also have a
    non-null ``owner``. Matches need a Jaccard similarity of at least ``threshold`` and are ranked by descending
    similarity, then by id, with at most ``per_owner`` per owner. A null item counts towards the size of its set but
    matches nothing. Each tile of about ``tile_sets`` targets returns its own top matches, so the caller must re-rank
    the rows. Both inputs are read twice.
    """
    rows = queries.selectExpr(
        "crowd", "id", "items", "string(NULL) AS owner", "true AS searches"
    )
    rows = rows.union(targets.selectExpr("crowd", "id", "items", "owner", "false"))
    shape = (
        f"ceil(count_if(searches) / {tile_sets}) n_rows",
        f"ceil(count_if(NOT searches) / {tile_sets}) n_columns",
    )
    grids = SizedTable.of(
        rows.groupBy("crowd")
        .agg(*map(F.expr, shape))
        .filter("n_rows > 0 AND n_columns > 0")
    )

    replicated = grids.join_to(rows, "crowd").selectExpr(
        *rows.columns,
        "pmod(xxhash64(id), if(searches, n_rows, n_columns)) AS own",
        "explode(sequence(0L, if(searches, n_columns, n_rows) - 1)) AS other",
    )
    replicated = replicated.selectExpr(
        *rows.columns, "if(searches, array(own, other), array(other, own)) AS tile"
    )
    # A tile's data size is a poor predictor of its compute cost, so partitions must not be coalesced.
    tiles = replicated.repartition(
        get_shuffle_partition_count(rows.sparkSession), "crowd", "tile"
    ).groupBy("crowd", "tile")
    return tiles.applyInArrow(
        lambda tile: _search_tile(tile, threshold, n, per_owner), _MATCHES_SCHEMA
    )


@dataclass(frozen=True)
class _Postings:
    """Inverted index of a tile's targets: ``holders[offsets[i]:offsets[i + 1]]`` indexes those containing ``items[i]``.

    A common item also has an indicator row in ``flags``, with one column per target. All other items map to the first
    row, which is all zeros.
    """

    items: pa.Array
    offsets: np.ndarray
    holders: np.ndarray
    flag_rows: np.ndarray
    flags: np.ndarray

    @classmethod
    def of(cls, sets: pa.ListArray) -> "_Postings":
        items = sets.flatten().drop_null().unique()
        set_indices, codes = _membership_indices(sets, items)
        counts = np.bincount(codes, minlength=len(items))
        is_common = counts * _COMMON_ITEM_FACTOR >= len(sets)
        flag_rows = np.cumsum(is_common) * is_common
        flags = np.zeros((is_common.sum() + 1, len(sets)), np.uint8)
        flags[flag_rows[codes], set_indices] = is_common[codes]
        return cls(
            items,
            np.append(0, np.cumsum(counts)),
            set_indices[np.argsort(codes)],
            flag_rows,
            flags,
        )

    def overlaps(
        self, rows: np.ndarray, codes: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the intersection size of each query set, encoded by ``_membership_indices``, with each target."""
        intersections = np.zeros(
            (len(sizes), self.flags.shape[1]), np.min_scalar_type(sizes.max())
        )
        is_common = self.flag_rows[codes] > 0
        positions = _offsets_within_runs(rows[is_common])
        flag_rows_by_position = np.zeros(
            (positions.max(initial=-1) + 1, len(sizes)), np.intp
        )
        flag_rows_by_position[positions, rows[is_common]] = self.flag_rows[
            codes[is_common]
        ]
        for flag_rows in flag_rows_by_position:
            intersections += self.flags[flag_rows]

        rows, codes = rows[~is_common], codes[~is_common]
        counts = self.offsets[codes + 1] - self.offsets[codes]
        posting_indices = np.arange(counts.sum()) + np.repeat(
            self.offsets[codes + 1] - np.cumsum(counts), counts
        )
        flat_indices = (
            np.repeat(rows * intersections.shape[1], counts)
            + self.holders[posting_indices]
        )
        np.add.at(intersections.reshape(-1), flat_indices, intersections.dtype.type(1))
        return intersections


def _search_tile(
    tile: pa.Table, threshold: Fraction, n: int, per_owner: int
) -> pa.Table:
    queries = tile.filter(tile["searches"])
    targets = tile.filter(pc.invert(tile["searches"])).sort_by("id")
    queries = queries.take(pc.sort_indices(pc.list_value_length(queries["items"])))
    query_sets = queries["items"].combine_chunks()
    target_sets = targets["items"].combine_chunks()
    query_sizes = query_sets.value_lengths().to_numpy()
    target_sizes = target_sets.value_lengths().to_numpy()
    owners = targets["owner"].combine_chunks().dictionary_encode().indices.to_numpy()
    postings, matches = _Postings.of(target_sets), []
    query_indices, codes = _membership_indices(query_sets, postings.items)
    batch_size = max(_PAIRS_PER_BATCH // max(len(target_sets), 1), 1)
    min_similarity = float(threshold)

    for start in range(0, len(query_sets), batch_size):
        sizes = query_sizes[start : start + batch_size]
        batch_slice = slice(
            *np.searchsorted(query_indices, [start, start + batch_size])
        )
        intersections = postings.overlaps(
            query_indices[batch_slice] - start, codes[batch_slice], sizes
        )
        # The overlap that the batch's smallest query needs with each target. Rounding errs low so no match is lost.
        min_overlap = np.ceil(
            (sizes[0] + target_sizes) * (min_similarity / (1 + min_similarity)) - 1e-6
        )
        is_candidate = intersections >= np.minimum(
            min_overlap, np.iinfo(intersections.dtype).max
        ).astype(intersections.dtype)
        if np.count_nonzero(is_candidate) > max(
            intersections.size // _DENSITY_FACTOR, n * len(sizes)
        ):
            union_sizes = np.maximum(sizes[:, None] + target_sizes, 1) - intersections
            top_matches = _select_top_n_dense(
                intersections / union_sizes, owners, min_similarity, n, per_owner
            )
        else:
            rows, columns = np.divmod(np.flatnonzero(is_candidate), len(target_sets))
            n_shared = intersections[rows, columns]
            scores = n_shared / (
                np.maximum(sizes[rows] + target_sizes[columns], 1) - n_shared
            )
            top_indices = _select_top_n_sparse(
                rows, owners[columns], scores, min_similarity, n, per_owner
            )
            top_matches = [
                (rows[top_indices], columns[top_indices], scores[top_indices])
            ]
        matches += [
            (rows + start, columns, scores) for rows, columns, scores in top_matches
        ]

    rows, columns, scores = map(
        np.concatenate,
        zip(*matches, (query_indices[:0], query_indices[:0], np.empty(0)), strict=True),
    )
    matched_targets = targets.select(["id", "owner"]).take(columns)
    return pa.table(
        [queries["id"].take(rows), *matched_targets.columns, scores],
        ["id", "target_id", "owner", "similarity"],
    )


def _select_top_n_dense(
    similarities: np.ndarray,
    owners: np.ndarray,
    min_similarity: float,
    n: int,
    per_owner: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, columns, scores)`` for each row's next best match, up to ``n`` times. Mutates ``similarities``."""
    rows = np.arange(len(similarities))
    owner_counts = np.zeros((len(similarities), owners.max(initial=0) + 1), np.int32)
    for _ in range(min(n, len(owners))):
        columns = similarities.argmax(axis=1)
        scores = similarities[rows, columns]
        if not (is_similar := scores >= min_similarity).any():
            return
        yield rows[is_similar], columns[is_similar], scores[is_similar]
        similarities[rows, columns] = -1
        owner_counts[rows, owners[columns]] += 1
        for row in np.flatnonzero(
            is_similar & (owner_counts[rows, owners[columns]] == per_owner)
        ):
            similarities[row, owners == owners[columns[row]]] = -1


def _select_top_n_sparse(
    rows: np.ndarray,
    owners: np.ndarray,
    scores: np.ndarray,
    min_similarity: float,
    n: int,
    per_owner: int,
) -> np.ndarray:
    """Return the indices of each row's top ``n`` matches among candidates listed in row-major order."""
    indices = np.flatnonzero(scores >= min_similarity)
    indices = indices[np.lexsort((-scores[indices], rows[indices]))]
    group_keys = rows[indices] << 32 | owners[indices]
    by_owner = np.argsort(group_keys, kind="stable")
    indices = indices[
        np.sort(by_owner[_offsets_within_runs(group_keys[by_owner]) < per_owner])
    ]
    return indices[_offsets_within_runs(rows[indices]) < n]


def _offsets_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _membership_indices(
    sets: pa.ListArray, items: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set indices (ascending) and item indices of all set elements that appear in ``items``."""
    codes = pc.index_in(sets.flatten(), items).fill_null(-1).to_numpy()
    return sets.value_parent_indices().to_numpy()[codes >= 0], codes[codes >= 0]
