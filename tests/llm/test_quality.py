"""Test text signals against a Python reference, and the label model against known accuracies and held-out labels."""

import random
from collections import Counter
from math import prod
from statistics import mean

import pytest

from grantgraph.llm import quality as quality_rules
from grantgraph.llm.jobs import quality_verdicts
from grantgraph.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    LabelingRule,
    fit_label_model,
    score_quality,
)
from grantgraph.llm.text_signals import compute_text_signals
from tests.compare import assert_rows, explain_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    connect_sample_database,
    with_colliding_columns,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\na\n a\n\n\nA\na",
        "ab c d e f g h i a bc d e f g h i",
        "<#> " * 50_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "|\t"], [8, 4, 2, 1], k=n))
        for n in range(0, 300, 7)
    ]
    rows = [*enumerate(texts), (0, None), (None, "no id")]
    signals = compute_text_signals(
        with_colliding_columns(make_documents(spark, rows)).repartition(2)
    )
    assert_rows(signals.select(*COUNT_COLUMNS), [counts(*row) for row in rows])
    assert "Python" not in explain_plan(signals)


def test_label_model_recovers_accuracies_without_labels():
    rng, pattern_counts = random.Random(2), Counter()
    accuracy_on_good = (0.98, 0.9, 0.7, 0.95, 0.85)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.4, 0.75)
    for _ in range(60_000):
        label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = (
            (
                ABSTAIN
                if rng.random() < 0.3
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        )
        pattern_counts[tuple(votes)] += 1
    model = fit_label_model(pattern_counts, 5)
    actual = (model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad)
    assert actual == pytest.approx((0.7, *accuracy_on_good, *accuracy_on_bad), abs=0.02)


def test_sample_corpus_verdicts_match_held_out_labels(spark, small_dir):
    database = connect_sample_database(small_dir)
    verdicts = quality_verdicts(spark, small_dir).toArrow()
    expected = [
        counts(*row)
        for row in database.sql("SELECT doc_id, text FROM documents").fetchall()
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in expected]
    assert_rows(verdicts.select([*COUNT_COLUMNS, "base_failed"]), expected)

    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = collect_sorted_rows(verdicts, "doc_id", "base_failed", "kept")
    assert not any(failed and kept for _, failed, kept in rows)
    assert (
        mean(
            kept == labels[doc_id]
            for doc_id, failed, kept in rows
            if doc_id in labels and not failed
        )
        >= 0.98
    )


def test_label_model_downweights_unreliable_rule(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    scored, model = score_quality(
        docs, [*RULES, LabelingRule("coin", bad="word_chars % 2 = 0", good="true")]
    )
    assert model.accuracy_on_good[-1] == pytest.approx(0.5, abs=0.1)
    assert (
        mean(
            quality >= 0.5
            for (quality,) in collect_sorted_rows(
                scored.filter(f"votes.coin = {BAD}"), "quality"
            )
        )
        > 0.75
    )


def test_posterior_matches_bayes_rule_and_em_has_converged(spark, small_dir):
    scored, model = score_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    rows = [
        (list(votes.values()), p_good)
        for votes, p_good in collect_sorted_rows(
            scored.filter("n_words > 0"), "votes", "quality"
        )
    ]

    def likelihood(votes: list[int], label: int, accuracies: tuple) -> float:
        active_votes = (
            (vote, accuracy)
            for vote, accuracy in zip(votes, accuracies, strict=True)
            if vote != ABSTAIN
        )
        return prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in active_votes
        )

    def smooth_accuracy(correct: float, total: float, prior: float) -> float:
        return (correct + prior * quality_rules._PRIOR_WEIGHT) / (
            total + quality_rules._PRIOR_WEIGHT
        )

    for votes, p_good in rows:
        joint_good = model.good_share * likelihood(votes, GOOD, model.accuracy_on_good)
        joint_bad = (1 - model.good_share) * likelihood(
            votes, BAD, model.accuracy_on_bad
        )
        assert p_good == pytest.approx(joint_good / (joint_good + joint_bad))
    for label, accuracies, prior in (
        (GOOD, model.accuracy_on_good, quality_rules._PRIOR_ON_GOOD),
        (BAD, model.accuracy_on_bad, quality_rules._PRIOR_ON_BAD),
    ):
        for i, accuracy in enumerate(accuracies):
            weighted_votes = [
                (votes[i], p_good if label == GOOD else 1 - p_good)
                for votes, p_good in rows
                if votes[i] != ABSTAIN
            ]
            correct, total = sum(
                weight for vote, weight in weighted_votes if vote == label
            ), sum(weight for _, weight in weighted_votes)
            assert accuracy == pytest.approx(
                smooth_accuracy(correct, total, prior), abs=1e-4
            )


def test_handles_texts_without_words_and_empty_input(spark):
    scored, _ = score_quality(
        with_colliding_columns(make_documents(spark, enumerate(EDGE_CASE_TEXTS)))
    )
    quality_scores = [
        quality for _, quality in collect_sorted_rows(scored, "doc_id", "quality")
    ]
    assert quality_scores[:3] == [0, 0, 0] and all(
        0 < quality < 1 for quality in quality_scores[3:]
    )
    assert score_quality(make_documents(spark, []))[0].count() == 0
