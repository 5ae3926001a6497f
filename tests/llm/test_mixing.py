"""Tests for weighted mixing of data sources."""

from collections import Counter, defaultdict

from grantgraph.llm.jobs import mix_sources
from grantgraph.llm.mixing import document_sizes, plan_mix, assign_cyclic_weights
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_df,
    connect_sample_database,
    with_colliding_columns,
    split_words,
)

SIZES_SCHEMA = "doc_id long, source string, size long"
DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def water_filling(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            s: (sum(sizes.values()) - sum(capped.values())) * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_sample_corpus_mix_meets_targets(spark, small_dir):
    docs = (
        connect_sample_database(small_dir)
        .sql("SELECT doc_id, source, text FROM documents ORDER BY 1")
        .fetchall()
    )
    sizes = defaultdict(list)
    for _, source, text in docs:
        sizes[source].append(len(split_words(text)))
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    targets = water_filling(
        totals, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )

    mix_table = mix_sources(spark, small_dir).toArrow()
    expected = [
        (doc_id, len(split_words(text)), totals[source], targets[source])
        for doc_id, source, text in docs
    ]
    assert_rows(mix_table.select(["doc_id", "size", "source_size", "target"]), expected)
    sampled_words = Counter()
    for source, size, n_words in collect_sorted_rows(
        mix_table, "source", "size", "taken"
    ):
        assert n_words <= 3 * size
        sampled_words[source] += n_words
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source]) / 2
        for source in sizes
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    """With a budget of 1,000, "a" is capped first, "b" only after receiving excess from "a", and "z" has no weight."""
    counts = {"a": 10, "b": 100, "c": 440, None: 440, "z": 10}
    sizes_df = make_df(
        spark,
        SIZES_SCHEMA,
        [(i, source, 1) for source, n in counts.items() for i in range(n)],
    )
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 6), ("b", 1), ("b", 1), ("c", 1), (None, 1), ("absent", 9), ("z", None)],
    )

    def collect_mix(df, **options) -> list[tuple]:
        return collect_sorted_rows(
            plan_mix(df, weights_df, **options).with_repeats(df),
            "source",
            "doc_id",
            "target",
            "repeats",
        )

    def sum_repeats(rows: list[tuple]) -> dict:
        return {
            source: sum(row[3] for row in rows if row[0] == source) for source in counts
        }

    actual = collect_mix(sizes_df)
    assert (
        {row[0]: row[2] for row in actual}
        == sum_repeats(actual)
        == {"a": 30, "b": 300, "c": 335, None: 335, "z": 0}
    )
    assert (
        actual == collect_mix(sizes_df.repartition(5)) != collect_mix(sizes_df, seed=1)
    )
    assert sum_repeats(collect_mix(sizes_df, total=10**6, max_epochs=1.5)) == {
        "a": 15,
        "b": 150,
        "c": 660,
        None: 660,
        "z": 0,
    }


def test_edge_case_rows_and_colliding_columns(spark):
    rows = [
        (i, None, text) for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [
        (None, "a", "no id"),
        (7, "a", "twice"),
        (7, "a", "twice"),
        (8, "wordless", ""),
    ]
    docs_df = with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    sizes_df = document_sizes(docs_df)
    assert_rows(
        sizes_df,
        [(doc_id, source, len(split_words(text))) for doc_id, source, text in rows],
    )
    weights_df = assign_cyclic_weights(sizes_df, (5, 2))
    assert_rows(weights_df, [("a", 5.0), ("wordless", 2.0), (None, 5.0)])

    sample_df = plan_mix(sizes_df, weights_df, total=10**9, max_epochs=2).sample(
        docs_df
    )
    assert sample_df.columns == docs_df.columns
    expected = [
        (*row, epoch, "target")
        for row in rows
        if split_words(row[2])
        for epoch in (0, 1)
    ]
    assert_rows(
        sample_df.select("doc_id", "source", "text", "epoch", "target"), expected
    )


def test_empty_input(spark):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    sizes_df = document_sizes(docs_df)
    assert (
        plan_mix(sizes_df, assign_cyclic_weights(sizes_df, (1,)))
        .sample(docs_df)
        .count()
        == 0
    )
