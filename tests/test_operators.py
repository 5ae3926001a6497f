"""Check the general operators against brute force, with low thresholds so small inputs trigger skew handling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantgraph.operators import coreness
from grantgraph.operators.communities import find_communities
from grantgraph.operators.components import connected_components, label_components
from grantgraph.operators.coreness import compute_core_numbers
from grantgraph.operators.embeddings import node_vectors
from grantgraph.operators.pagerank import pagerank
from grantgraph.operators.pairs import find_frequent_pairs, count_triangles
from grantgraph.operators.ranking import top_rows, with_position, with_preceding_total
from grantgraph.operators.reach import count_reachable_items
from grantgraph.operators.similarity import find_similar_sets
from grantgraph.operators.skew import skew_join, tiled_join
from grantgraph.operators.traversal import shortest_paths
from grantgraph.operators.twins import merge_equivalent_nodes
from tests import brute_force
from tests.compare import assert_rows, explain_plan, collect_sorted_rows, table


@pytest.fixture
def many_tasks(configure):
    """Disable AQE coalescing so small shuffles span several partitions, as large ones do."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )


def random_edges(seed: int, n_nodes: int, n_edges: int) -> list[tuple[int, int]]:
    """Generate distinct edges with ``a < b``, about a third of them incident to one hub."""
    rng = random.Random(seed)
    pairs = (
        (0 if rng.random() < 0.33 else rng.randrange(n_nodes), rng.randrange(n_nodes))
        for _ in range(n_edges)
    )
    return sorted({(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]})


def test_skew_join_splits_hot_key_between_aggregations(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts = facts.groupBy("key").count()
    baseline, optimized = (
        joined.groupBy("key").max()
        for joined in (facts.join(counts, "key"), skew_join(facts, counts, "key"))
    )
    assert sorted(baseline.collect()) == sorted(optimized.collect())
    assert "skew=true" in explain_plan(optimized)
    assert "skew=true" not in explain_plan(baseline)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_tiled_join_distributes_hot_key_and_matches_plain_join(spark):
    left = table(
        spark, "key, x", [(0 if x < 90 else x % 5 or None, x // 2) for x in range(100)]
    )
    right = table(
        spark, "key, y", [(0 if y < 70 else y % 7 or None, y) for y in range(100)]
    )
    joined = tiled_join(left, right, "key", tile_pairs=50)
    assert_rows(joined, left.join(right, "key"))
    partition_sizes = [
        n
        for _, n in collect_sorted_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_running_totals_span_range_partitions(spark, many_tasks):
    rows = [
        (None if n % 5 == 0 else 1 if n % 5 < 4 else n, n, n % 7) for n in range(300)
    ]
    df = table(spark, "key, n, weight", rows)
    expected = [
        (key, n, weight, sum(w for k, m, w in rows if k == key and m > n))
        for key, n, weight in rows
    ]
    assert_rows(
        with_preceding_total(df, "total", F.col("weight"), [F.desc("n")], ["key"]),
        expected,
    )
    assert collect_sorted_rows(with_position(df, ["n"]), "n", "position") == [
        (n, n) for n in range(300)
    ]


@pytest.mark.parametrize(
    ("keys", "n"), [(["key"], 3), (["key"], 1200), ([], 3), ([], 21_000)]
)
def test_top_rows_for_small_and_large_n(spark, many_tasks, keys, n):
    top = top_rows(
        spark.range(22_000).selectExpr("id % 2 AS key", "id"), keys, ["id"], n
    )
    n_groups = 2 if keys else 1
    assert collect_sorted_rows(top, "id", "rank") == [
        (value, value // n_groups + 1) for value in range(n * n_groups)
    ]


def test_top_rows_applies_small_limit_before_shuffle(spark):
    plan = explain_plan(
        top_rows(spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 1)
    )
    assert "Partial" in plan[plan.index("Exchange") :]


def test_reachable_items_counts_shared_item_once(spark):
    rng = random.Random(2)
    links = [
        (rng.choice([None, *range(12)]), rng.choice([None, *range(90)]))
        for _ in range(150)
    ]
    owners = {
        (rng.choice([None, *range(6)]), rng.choice([None, *range(14)]))
        for _ in range(30)
    }
    reachable = {
        (owner, item)
        for owner, via in owners
        for other, item in links
        if via == other and None not in (via, item)
    }
    counts = count_reachable_items(
        table(spark, "owner, via", owners),
        table(spark, "via, item", links),
        "via",
        "item",
    )
    assert_rows(counts, Counter(owner for owner, _ in reachable).items())


@pytest.mark.parametrize(
    ("min_shared", "small_group"), [(2, 256), (1, 5), (2, 5), (4, 5)]
)
def test_frequent_pairs_are_exact_with_large_groups(spark, min_shared, small_group):
    rng = random.Random(3)
    groups = [
        sorted(rng.sample(range(40), size))
        for size in [40, 35, 35, 20, 12, *rng.choices(range(1, 6), k=70)]
    ]
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    members = table(
        spark,
        "group, item",
        [(index, item) for index, group in enumerate(groups) for item in group],
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    assert_rows(find_frequent_pairs(members, min_shared, small_group), expected)


def test_frequent_pairs_avoid_expanding_group_containing_all_items(spark):
    """Enumerating the large group's five billion pairs would hang the test."""
    members = spark.range(100_000).selectExpr(
        "explode(array(-1L, id DIV 2)) AS group", "id AS item"
    )
    assert (
        find_frequent_pairs(members, 2).filter("n_shared = 2 AND b = a + 1").count()
        == 50_000
    )


def test_counts_triangles_per_edge(spark):
    edges = random_edges(4, 40, 260)
    neighbours = brute_force.build_adjacency(edges)
    triangle_counts = [(a, b, len(neighbours[a] & neighbours[b])) for a, b in edges]
    assert_rows(
        count_triangles(table(spark, "a, b", edges)),
        [row for row in triangle_counts if row[2]],
    )


@pytest.mark.parametrize(
    ("threshold", "many_sets"), [(Fraction(2, 5), 1000), (Fraction(7, 10), 10)]
)
def test_similarity_join_finds_all_pairs_across_set_sizes(spark, threshold, many_sets):
    rng = random.Random(5)
    sets = []
    for size in [*range(1, 40), 50, 60, 70, 90]:
        base = rng.sample(range(150), size)
        for _ in range(5):
            subset = rng.sample(base, rng.randint((size + 1) // 2, size))
            sets.append({*subset, *rng.sample(range(150), rng.randint(0, size // 5))})
    owners = rng.choices([None, None, "large", "large", "small"], k=len(sets))
    eligible = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if owners[a] is None or owners[a] != owners[b]
    ]
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in eligible
    ]
    rows = [(key, sorted(items), owners[key]) for key, items in enumerate(sets)]
    result = find_similar_sets(
        table(spark, "id, items, owner", rows), threshold, many_sets
    )
    ordered = result.selectExpr(
        "least(id_a, id_b)", "greatest(id_a, id_b)", "n_shared", "n_either"
    )
    assert_rows(ordered, [pair for pair in pairs if Fraction(*pair[2:]) >= threshold])


def test_connected_components_with_long_chain_across_partitions(spark, many_tasks):
    chain = random.Random(6).sample(range(1000, 3000), 1500)
    edges = [*pairwise(chain), *random_edges(6, 300, 150), (5000, 5000)]
    random.Random(6).shuffle(edges)
    grouped = connected_components(table(spark, "a, b", edges), task_rows=200).groupBy(
        "component"
    )
    assert_rows(
        grouped.agg(F.sort_array(F.collect_list("node"))).drop("component"),
        [(sorted(nodes),) for nodes in brute_force.components(edges)],
    )


def test_label_components_includes_isolated_nodes(spark):
    result = label_components(
        table(spark, "node", "abcd"), table(spark, "a, b", ["db", "cd"])
    )
    assert collect_sorted_rows(result) == [
        ("a", "a", 1),
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
    ]


@pytest.mark.parametrize(
    "block_arcs", [100_000, 250], ids=["whole components", "cut components"]
)
def test_core_numbers_with_hubs_cliques_and_chains(spark, block_arcs):
    band = [(n, n + step) for n in range(200, 330) for step in (1, 2)]
    edges = [
        *random_edges(7, 60, 300),
        *combinations(range(100, 108), 2),
        *pairwise([1, *range(400, 600)]),
        *band,
    ]
    neighbours = brute_force.build_adjacency(edges)
    expected = [
        (node, len(neighbours[node]), core)
        for node, core in brute_force.core_numbers(edges).items()
    ]
    assert_rows(compute_core_numbers(table(spark, "a, b", edges), block_arcs), expected)


def test_core_numbers_converge_quickly_when_chain_spans_blocks(spark, monkeypatch):
    nodes = random.Random(8).sample(range(10_000), 500)
    edges = [*combinations(nodes[:100], 2), *pairwise(nodes[99:])]
    tighten_spy = Mock(wraps=coreness._tightened)
    monkeypatch.setattr(coreness, "_tightened", tighten_spy)
    result = compute_core_numbers(table(spark, "a, b", edges), block_arcs=1000)
    assert_rows(result.drop("degree"), brute_force.core_numbers(edges).items())
    assert tighten_spy.call_count <= 8


@pytest.mark.parametrize(("source", "hub_degree"), [(None, 4), ("left 3", 1000)])
def test_pagerank_with_merged_equivalent_nodes(spark, source, hub_degree):
    edges = [(f"left {a % 25}", f"right {b}") for a, b in random_edges(8, 120, 200)] + [
        ("left far", "right far")
    ]
    merged = merge_equivalent_nodes(table(spark, "left, right", set(edges)))
    assert merged.edges.count() < len(set(edges))
    scores = merged.expand(
        pagerank(merged.edges, source, hub_degree=hub_degree).drop("is_left")
    )
    assert dict(collect_sorted_rows(scores)) == pytest.approx(
        brute_force.pagerank(edges, source), rel=1e-6, abs=1e-9
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "shuffle"])
def test_shortest_paths_with_odd_cycles_and_pendant_path(spark, broadcast_rows):
    edges = [
        (str(a), str(b))
        for a, b in [*random_edges(9, 50, 70), *pairwise([0, 90, 91, 92, 93]), (98, 99)]
    ]
    arcs = table(spark, "node, neighbour", edges + [(b, a) for a, b in edges])
    assert_rows(
        shortest_paths(arcs, "91", broadcast_rows),
        brute_force.shortest_paths(edges, "91"),
    )


def test_split_hub_embedding_is_close_to_its_neighbours(spark):
    edges = [
        (f"p{n}", f"{kind}{n % 3}") for n in range(60) for kind in ("hub", "other")
    ]
    vectors = dict(
        collect_sorted_rows(
            node_vectors(
                table(spark, "left, right", edges),
                dimensions=3,
                passes=10,
                hub_degree=8,
            )
        )
    )
    nearest = [
        max(range(3), key=lambda hub: np.dot(vectors[f"p{n}"], vectors[f"hub{hub}"]))
        for n in range(60)
    ]
    assert nearest == [n % 3 for n in range(60)]


def test_finds_communities_in_ring_of_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 36, 1) for clique in cliques]
    result = find_communities(table(spark, "a, b, weight", edges))
    assert collect_sorted_rows(result, "node", "community", "size") == [
        (node, node - node % 6, 6) for node in range(36)
    ]


def test_finds_dense_communities_despite_small_modularity_gain_per_move(spark):
    edges = [
        (a, b, 1)
        for start in (0, 300)
        for a, b in combinations(range(start, start + 300), 2)
    ] + [(0, 300, 1)]
    result = find_communities(table(spark, "a, b, weight", edges))
    assert set(collect_sorted_rows(result, "community", "size")) == {
        (0, 300),
        (300, 300),
    }


@pytest.mark.parametrize(
    "pairs", [[(0, 1)], [(0, n) for n in range(1, 9)], list(combinations(range(7), 2))]
)
def test_modularity_is_non_negative_without_community_structure(spark, pairs):
    edges = [(a, b, 5) for a, b in pairs]
    community = dict(
        collect_sorted_rows(
            find_communities(table(spark, "a, b, weight", edges)), "node", "community"
        )
    )
    assert brute_force.modularity(edges, community) >= 0
