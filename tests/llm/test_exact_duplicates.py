"""Tests for exact deduplication, covering both the heavy-hitter and regular code paths."""

from hashlib import sha256

import pytest

from grantgraph.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from grantgraph.llm.jobs import exact_duplicates
from grantgraph.llm.sql import EXACT_DUPLICATES
from tests.compare import assert_rows, explain_plan
from tests.llm.corpora import (
    make_documents,
    connect_sample_database,
    with_colliding_columns,
)

LONG_TEXT = "long " * 400_000
ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (4, "A"),
    (5, "a "),
    (6, "b"),
    (6, "b"),
    (None, "b"),
    (None, "c"),
    (7, LONG_TEXT),
]
ROWS += [
    (8, LONG_TEXT + "x"),
    *((doc_id, "hot") for doc_id in range(10, 20)),
    (19, "hot"),
]
EXPECTED_ID_BY_TEXT = {
    "": 2,
    "a": 3,
    "A": 4,
    "a ": 5,
    "b": 6,
    "c": None,
    LONG_TEXT: 7,
    LONG_TEXT + "x": 8,
    "hot": 19,
}


def test_sample_corpus_matches_reference_sql(spark, small_dir):
    assert_rows(
        exact_duplicates(spark, small_dir),
        connect_sample_database(small_dir).sql(EXACT_DUPLICATES).fetchall(),
    )


@pytest.mark.parametrize(
    "share", [0.001, 0.3, 1.0], ids=["all_heavy", "one_heavy", "none_heavy"]
)
def test_deduplicates_edge_case_rows_at_any_heavy_hitter_threshold(spark, share):
    docs_df = with_colliding_columns(make_documents(spark, ROWS))
    texts = [text or "" for _, text in ROWS]
    expected = [
        (
            doc_id,
            EXPECTED_ID_BY_TEXT[text],
            texts.count(text),
            doc_id == EXPECTED_ID_BY_TEXT[text],
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, _), text in zip(ROWS, texts, strict=True)
    ]
    assert_rows(mark_exact_duplicates(docs_df, share), expected)
    deduped_df = drop_exact_duplicates(docs_df, share)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("text", "doc_id", "digest"),
        [(*text_and_id, "digest") for text_and_id in EXPECTED_ID_BY_TEXT.items()],
    )


def test_finds_exact_heavy_hitters_with_few_counters(spark):
    digest_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 30 = 1 THEN 'enough' WHEN id % 60 = 2 THEN 'not quite' END"
    digests_df = spark.range(0, 60_000, 1, 7).selectExpr(
        "id AS doc_id", f"coalesce({digest_expr}, string(id)) AS digest"
    )
    assert_rows(
        find_heavy_hitters(digests_df, 60_000, 0.02),
        [("third", 59_997, 20_000), ("enough", 59_971, 2000)],
    )


def test_heavy_hitters_use_broadcast_join_without_python_udfs(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = explain_plan(drop_exact_duplicates(make_documents(spark, ROWS[-5:])))
    assert "BroadcastHashJoin" in plan and not any(
        operator in plan for operator in ("SortMergeJoin", "Python", "Arrow")
    )


def test_empty_input(spark):
    docs_df = make_documents(spark, [])
    assert (
        mark_exact_duplicates(docs_df).count()
        == drop_exact_duplicates(docs_df).count()
        == 0
    )
