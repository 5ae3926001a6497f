"""Test project similarity and nearest-neighbour search on data with many duplicates and near-duplicates."""

import random
from collections import defaultdict
from itertools import permutations

import pytest

from grantgraph.analytics.overlap import (
    approx_nearest_projects,
    find_nearest_projects,
    find_similar_projects,
)
from grantgraph.cli import JOBS
from tests.compare import assert_rows, collect_sorted_rows, run_reference_sql, table


@pytest.fixture
def applications() -> list[tuple]:
    """Generate applications, a third in one core project. Most share a small vocabulary; some have few neighbours."""
    rng, rows = random.Random(1), []
    for key in range(240):
        vocab_size = 8 if key % 4 else 22
        entities = sorted(
            f"e{n}" for n in rng.sample(range(vocab_size), rng.randint(4, 7))
        )
        rows.append(
            (
                key,
                "hot" if key % 3 == 0 else rng.choice([None, "", *map(str, range(40))]),
                entities,
            )
        )
    return rows


def pairwise_similarities(applications: list[tuple]) -> list[tuple]:
    eligible = [
        (key, core, set(items))
        for key, core, items in applications
        if core is not None and len(items) >= 5
    ]
    pairs = ((a, b) for a, b in permutations(eligible, 2) if a[1] != b[1])
    return [
        (a[0], b[0], len(a[2] & b[2]), len(a[2] & b[2]) / len(a[2] | b[2]))
        for a, b in pairs
    ]


def test_similar_projects(spark, applications):
    result = find_similar_projects(
        table(spark, "application_id, core_project_num, entities", applications)
    )
    assert_rows(
        result,
        [
            pair
            for pair in pairwise_similarities(applications)
            if pair[0] < pair[1] and pair[3] >= 0.7
        ],
    )


@pytest.mark.parametrize("crowd_sets", [3, 1000])
def test_tiered_search_finds_exact_nearest_projects(spark, applications, crowd_sets):
    pairs = pairwise_similarities(applications)
    expected = []
    for key, *_ in applications:
        nearest = sorted(
            (-score, other)
            for source, other, _, score in pairs
            if source == key and score >= 0.4
        )
        expected += [
            (key, other, -neg_score, rank)
            for rank, (neg_score, other) in enumerate(nearest[:5], 1)
        ]
    sets = table(spark, "application_id, core_project_num, entities", applications)
    assert_rows(
        find_nearest_projects(sets, many_profiles=0, crowd_sets=crowd_sets), expected
    )


def test_duplicates_within_core_project_are_not_paired(spark):
    """Enumerating all pairs of duplicates or near-duplicates would hang the test."""
    extra_entity = "if(id % 2 = 0, 'same', string(id))"
    entities = f"array_append(transform(sequence(1, 12), n -> concat('e', n)), {extra_entity}) AS entities"
    sets = spark.range(100_000).selectExpr(
        "id application_id", "if(id = 1, 'other', 'hot') core_project_num", entities
    )
    assert find_similar_projects(sets).count() == 99_999


def assert_neighbour_recall(result, pairs: list[tuple]) -> None:
    """Assert that every row is a true candidate, ranks follow similarity, and recall@5 is at least 85%."""
    candidates = defaultdict(dict)
    actual = defaultdict(list)
    for key, other, score in pairs:
        candidates[key][other] = score
    for key, rank, other, score in collect_sorted_rows(
        result, "application_id", "rank", "neighbor_id", "similarity"
    ):
        actual[key].append((-score, other))
        assert score == candidates[key][other] and rank == len(actual[key]) <= 5
    assert all(rows == sorted(set(rows)) for rows in actual.values())
    scores = [
        (key, -neg_score) for key, rows in actual.items() for neg_score, _ in rows
    ]
    hits = sum(
        sum(other_score > score for other_score in candidates[key].values()) < 5
        for key, score in scores
    )
    assert (
        hits
        >= 0.85 * sum(min(5, len(neighbours)) for neighbours in candidates.values())
        > 0
    )


def test_nearest_projects_recall_in_dense_cluster(spark, applications):
    result = approx_nearest_projects(
        table(spark, "application_id, core_project_num, entities", applications)
    )
    assert_neighbour_recall(
        result,
        [
            (a, b, score)
            for a, b, _, score in pairwise_similarities(applications)
            if score >= 0.4
        ],
    )


def test_nearest_projects_recall_against_reference_sql(spark, data_dir):
    pairs = [
        (a, b, n / n_union)
        for a, b, n, n_union in collect_sorted_rows(
            run_reference_sql(data_dir, "project_similarities")
        )
    ]
    assert_neighbour_recall(JOBS["approx_nearest_projects"](spark, data_dir), pairs)


def test_nearest_projects_are_exact_for_near_duplicates_of_varying_similarity(spark):
    rng = random.Random(2)
    rows = []
    candidates = defaultdict(list)
    for key in range(1200):
        core = str(key % 500)
        entity_ids = rng.sample(range(12), rng.randint(8, 12)) + rng.sample(
            range(12, 200), rng.randint(0, 3)
        )
        exclusive_entities = [
            f"only {core} {n}" for n in range(rng.choice([0, 0, 1, 2, 9]))
        ]
        rows.append(
            (key, core, sorted([f"e{n}" for n in entity_ids] + exclusive_entities))
        )
    for key, other, _, score in pairwise_similarities(rows):
        if score >= 0.4:
            candidates[key].append((-score, other))
    nearest = (
        (key, enumerate(sorted(neighbours)[:5], 1))
        for key, neighbours in candidates.items()
    )
    expected = [
        (key, other, -neg_score, rank)
        for key, ranked in nearest
        for rank, (neg_score, other) in ranked
    ]
    assert_rows(
        approx_nearest_projects(
            table(spark, "application_id, core_project_num, entities", rows)
        ),
        expected,
    )


def test_nearest_projects_avoid_all_pairs_for_near_duplicates_across_core_projects(
    spark,
):
    """Enumerating all pairs of near-duplicates would hang the test."""
    entities = "array_append(transform(sequence(1, 12), n -> concat('e', n)), string(id)) AS entities"
    sets = spark.range(50_000).selectExpr(
        "id AS application_id", "string(id) AS core_project_num", entities
    )
    is_correct = (
        "similarity = 12D / 14 AND neighbor_id = rank - int(rank <= application_id)"
    )
    counts = approx_nearest_projects(sets).selectExpr(
        "count(*)", f"count_if({is_correct})"
    )
    assert tuple(counts.first()) == (250_000, 250_000)
