"""Tests for exact similarity search in hot buckets of near-duplicates without materializing every pair."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

from grantgraph.operators.crowds import find_nearest_in_hot_buckets
from grantgraph.operators.similarity import find_similar_sets_and_hot_buckets
from tests.compare import assert_rows, collect_sorted_rows, table

COLUMNS = "crowd, id, items, owner"


def members() -> list[tuple]:
    """Build two hot buckets with ties, nulls and a skewed owner, plus a third with empty or multi-chunk sets."""
    rng, rows = random.Random(3), []
    for set_id in range(300):
        items = [f"e{n}" for n in rng.sample(range(10), rng.randint(1, 8))] + [
            None
        ] * rng.choice([0, 0, 1, 5])
        rows.append(
            (
                set_id % 2,
                set_id,
                items,
                rng.choice(["hot", "hot", "hot", "", str(set_id)]),
            )
        )
    return rows + [
        (2, 300 + size, [f"e{n}" for n in range(size)], "long")
        for size in (0, 240, 599, 600, 601)
    ]


def reference_candidates(rows: list[tuple], n: int, per_owner: int) -> list[tuple]:
    expected = []
    for bucket, set_id, items, _ in rows:
        scored = []
        owner_counts = Counter()
        candidates = []
        for _, other_id, other_items, owner in (
            row for row in rows if row[0] == bucket
        ):
            n_shared = len(set(items) & set(other_items) - {None})
            scored.append(
                (
                    -Fraction(
                        n_shared, max(len(items) + len(other_items) - n_shared, 1)
                    ),
                    other_id,
                    owner,
                )
            )
        for neg_similarity, other_id, owner in sorted(scored):
            owner_counts[owner] += 1
            if -neg_similarity >= Fraction(2, 5) and owner_counts[owner] <= per_owner:
                candidates.append((set_id, other_id, owner, float(-neg_similarity)))
        expected += candidates[:n]
    return expected


def test_single_tile_matches_reference_candidates(spark):
    sets_df = table(spark, COLUMNS, members())
    assert_rows(
        find_nearest_in_hot_buckets(sets_df, sets_df, Fraction(2, 5), n=6, per_owner=3),
        reference_candidates(members(), 6, 3),
    )


def test_small_tiles_return_all_candidates_without_duplicates(spark):
    rows = members()[-45:]
    sets_df = table(spark, COLUMNS, rows)
    actual = collect_sorted_rows(
        find_nearest_in_hot_buckets(
            sets_df, sets_df, Fraction(2, 5), n=2, per_owner=1, tile_sets=2
        )
    )
    assert len(actual) == len(set(actual)) and set(actual) >= set(
        reference_candidates(rows, 2, 1)
    )


def test_one_sided_bucket_returns_no_pairs(spark):
    sets_df = table(spark, COLUMNS, members())
    assert find_nearest_in_hot_buckets(
        sets_df.filter("crowd = 0"), sets_df.filter("crowd = 1"), Fraction(2, 5), 2, 1
    ).isEmpty()


def test_every_similar_pair_is_emitted_or_on_opposite_sides_of_a_hot_bucket(spark):
    rng = random.Random(4)
    sets = [
        set(rng.sample(range(12), rng.randint(8, 12)) + rng.sample(range(12, 200), 2))
        for _ in range(400)
    ]
    owners = ["hot" if set_id % 3 == 0 else str(set_id) for set_id in range(len(sets))]
    sets_df = table(
        spark,
        "id, items, owner",
        zip(range(len(sets)), map(sorted, sets), owners, strict=True),
    )
    pairs_df, hot_buckets_df = find_similar_sets_and_hot_buckets(
        sets_df, Fraction(1, 2), many_sets=50, crowd_sets=4
    )

    emitted_pairs = {
        tuple(sorted(pair)) for pair in collect_sorted_rows(pairs_df, "id_a", "id_b")
    }
    memberships = defaultdict(set)
    for bucket, side, set_id in collect_sorted_rows(hot_buckets_df):
        memberships[set_id].add((bucket, side))
    cross_owner_pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if owners[a] != owners[b]
    )
    similar_pairs = {
        (a, b)
        for a, b in cross_owner_pairs
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    assert (
        emitted_pairs <= similar_pairs and len(emitted_pairs) < len(similar_pairs) / 10
    )
    assert all(
        any((bucket, not side) in memberships[b] for bucket, side in memberships[a])
        for a, b in similar_pairs - emitted_pairs
    )


def test_fixed_vocabulary_yields_few_pairs_and_bounded_bucket_memberships(spark):
    rng = random.Random(5)
    sets_df = table(
        spark,
        "id, items, owner",
        [(set_id, rng.sample(range(40), 7), str(set_id)) for set_id in range(3000)],
    )
    pairs_df, hot_buckets_df = find_similar_sets_and_hot_buckets(
        sets_df, Fraction(2, 5)
    )
    assert pairs_df.count() < 3000
    memberships = collect_sorted_rows(hot_buckets_df)
    assert (
        len(memberships) == len(set(memberships))
        and max(Counter(set_id for *_, set_id in memberships).values()) <= 2 * 7
    )


def test_sparse_tile_with_rare_items_matches_reference_candidates(spark):
    rng, rows = random.Random(6), []
    for set_id in range(500):
        items = [f"common{n}" for n in rng.sample(range(6), 2)] + [
            f"{set_id % 50} {n}" for n in rng.sample(range(6), 4)
        ]
        rows.append(
            (
                0,
                set_id,
                items + [None] * rng.choice([0, 0, 1]),
                rng.choice(["hot", "hot", str(set_id)]),
            )
        )
    sets_df = table(spark, COLUMNS, rows)
    assert_rows(
        find_nearest_in_hot_buckets(sets_df, sets_df, Fraction(2, 5), n=3, per_owner=2),
        reference_candidates(rows, 3, 2),
    )
