"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantgraph.llm.jobs import near_duplicates
from grantgraph.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from grantgraph.llm.shingles import hashed_shingles
from grantgraph.llm.sql import NEAR_DUPLICATES
from grantgraph.llm.token_groups import Threshold, find_spanning_edges
from grantgraph.operators import skew
from grantgraph.operators.lineage import store
from tests.brute_force import components
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    connect_sample_database,
    with_colliding_columns,
)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(
    rows: list[tuple], width: int, min_similarity: str
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    eligible_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    edges = [
        (a, b)
        for a, b in combinations(eligible_indices, 2)
        if len(shingle_sets[a] & shingle_sets[b])
        >= Fraction(min_similarity) * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = {
        i: min(rows[member][0] for member in component)
        for component in components(edges)
        for i in component
    }
    degrees = Counter(chain.from_iterable(edges))
    return [
        (doc_id, len(shingle_sets[i]), component_ids.get(i, doc_id), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with edit chains, clusters straddling the similarity threshold, a shared passage and edge cases."""
    rng = random.Random(3)

    def generate_words(n: int) -> list[str]:
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = generate_words(
                rng.randrange(1, 3)
            )
        return words

    shared_passage, texts = generate_words(30), []
    for length in (12, 40, 90, 300):
        base_words = generate_words(length)
        texts += [
            apply_random_edits(base_words, rng.randrange(2 + length // 25))
            for _ in range(45)
        ]
        texts.append(generate_words(length))
        for _ in range(25):
            texts.append(apply_random_edits(texts[-1], 1 + length // 60))
    texts += [shared_passage + generate_words(rng.randrange(14)) for _ in range(60)] + [
        generate_words(rng.randrange(9)) for _ in range(20)
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    texts += ["One Two", "one\ttwo", "É a", "é a", "a a a a a a a"]
    long_doc = generate_words(30_000)
    rows = list(zip(rng.sample(range(-50, 900), len(texts)), texts, strict=True))
    rows += [
        (1000, " ".join(long_doc)),
        (1001, " ".join(long_doc[:-900])),
        (1002, " ".join(long_doc[:9000] + generate_words(21_000))),
    ]
    return [*rows, rows[0], (None, texts[1]), (rows[2][0], texts[200])]


@given(
    st.lists(st.none() | st.text("abAB É\t\n\x0b\x1c\xa0", max_size=20), max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None, database=None)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in hashed_shingles(pa.array(["skipped", *texts])[1:], width)
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    assert [[len(a & b) for b in hashed_sets] for a in hashed_sets] == [
        [len(a & b) for b in shingle_sets] for a in shingle_sets
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "block_sets"), [(4, "0.85", 256), (2, "0.6", 4)]
)
def test_components_match_brute_force(spark, width, similarity, block_sets):
    rows = make_near_duplicate_corpus()
    result_df = near_duplicate_components(
        with_colliding_columns(make_documents(spark, rows)),
        width,
        float(similarity),
        block_sets,
    )
    assert_rows(
        result_df, [row[:3] for row in brute_force_clusters(rows, width, similarity)]
    )


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    result_df = near_duplicate_components(
        with_colliding_columns(make_documents(spark, rows)),
        3,
        0.7,
        block_sets=8,
        count_links=True,
    )
    assert_rows(result_df, brute_force_clusters(rows, 3, "0.7"))


def test_sample_corpus_matches_reference_sql(spark, small_dir):
    assert_rows(
        near_duplicates(spark, small_dir),
        connect_sample_database(small_dir).sql(NEAR_DUPLICATES).fetchall(),
    )


def test_keeps_one_document_per_component_and_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    retained_rows = [
        (1, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
        (5, None),
        (6, None),
        (None, make_text("a", 80)),
    ]
    docs_df = with_colliding_columns(
        make_documents(
            spark,
            [
                *retained_rows,
                retained_rows[0],
                (2, make_text("a", 100)),
                (2, make_text("a", 100)),
            ],
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), [*retained_rows, retained_rows[0]])


def test_dense_cluster_needs_few_spanning_edges(spark):
    """All 200 million pairs meet the similarity threshold."""
    tokens_expr = "transform(sequence(0L, 59L), t -> if(t = id % 60, xxhash64(id, 'own'), xxhash64(t))) AS tokens"
    sets_df = store(
        spark.range(20_000).selectExpr("id AS set_id", "60L AS n", tokens_expr)
    )
    edges = collect_sorted_rows(find_spanning_edges(sets_df, Threshold.of(0.85)))
    assert len(edges) < 21_000
    assert [len(component) for component in components(edges)] == [20_000]


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
    assert (
        near_duplicate_components(make_documents(spark, []), count_links=True).count()
        == 0
    )


def test_cluster_just_below_threshold_uses_tiled_join(spark, configure, monkeypatch):
    def tiled_join_spy(left, right, on):
        joined_df = skew.fan_out_join(left, right, on, tile_pairs=40)
        partition_counts[on] = len(
            set(collect_sorted_rows(joined_df.selectExpr("spark_partition_id()")))
        )
        return joined_df

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(skew, "_MODEST_FAN_OUT", 1)
    monkeypatch.setattr("grantgraph.llm.token_groups.fan_out_join", tiled_join_spy)
    rng, partition_counts = random.Random(5), {}
    rows = [
        (doc_id, " ".join(f"w{n}" for n in rng.sample(range(41), 35)))
        for doc_id in range(120)
    ]
    expected = [row[:3] for row in brute_force_clusters(rows, 1, "0.85")]
    assert 10 < len({component for *_, component in expected}) < len(rows)
    assert_rows(
        near_duplicate_components(make_documents(spark, rows), 1, 0.85, block_sets=4),
        expected,
    )
    assert partition_counts["asking"] >= 8
