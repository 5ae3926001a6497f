"""Test the subsequence kernel and the toxicity scorer. The insults here are mild, synthetic test data."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from grantgraph.llm.jobs import toxicity_scores
from grantgraph.llm.sentence_parts import Words
from grantgraph.llm.subsequence_svm import SubsequenceKernel, fit_svm
from grantgraph.llm.toxicity import fit_sentences, score_toxicity, train_toxicity_model
from tests.brute_force import area_under_curve
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_prose,
    connect_sample_database,
    with_colliding_columns,
)

INSULTS = ("nincompoop", "blockhead", "dunderpate")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on document-level labels, where each toxic document contains a single toxic sentence."""
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    texts = [
        f"{generate_prose(rng, 40)} {rng.choice(INSULTS) * toxic} {generate_prose(rng, 30)}"
        for _, toxic in labels
    ]
    texts += [texts[0]] * 100 + EDGE_CASE_TEXTS
    labels += [(doc_id, 1) for doc_id in range(300, 400)] + [
        (doc_id, 0) for doc_id in range(400, len(texts))
    ]
    labels += [(None, 1), (1, None), (5, 0), (9999, 1)]
    docs = with_colliding_columns(
        make_documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    )
    return train_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))


def scores(spark, model, texts: list) -> list[float]:
    scored = score_toxicity(
        with_colliding_columns(make_documents(spark, enumerate(texts))), model
    )
    return [score for _, score in collect_sorted_rows(scored, "doc_id", "toxicity")]


def subsequence_features(
    string: str, kernel: SubsequenceKernel = SubsequenceKernel()
) -> Counter:
    """Compute the kernel's explicit feature map by brute force, using the same normalization."""
    features, sum_of_squares = Counter(), 0
    for indices in (
        indices
        for n in kernel.lengths
        for indices in combinations(range(len(string)), n)
    ):
        if (
            skipped := indices[-1] - indices[0] + 1 - len(indices)
        ) <= kernel.max_skipped:
            features["".join(string[i] for i in indices)] += kernel.decay**skipped
            sum_of_squares += kernel.decay ** (2 * skipped)
    return Counter(
        {key: value / max(sum_of_squares**0.5, 5) for key, value in features.items()}
    )


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel((2, 3), 10, 0.5)],
    ids=["usual", "any_gaps"],
)
def test_kernel_matches_explicit_feature_dot_products(kernel):
    words = ["blockhead", "blo-ckhead", "head", "a", "aaaaaa", "tête", ""]
    features = [subsequence_features(word, kernel) for word in words]
    expected = [
        [sum(value * b[key] for key, value in a.items()) for b in features]
        for a in features
    ]
    assert kernel(pa.array(words), pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_svm_fit_minimizes_loss_in_landmark_span():
    rng = random.Random(4)
    kernel = SubsequenceKernel()
    strings = pa.array(generate_prose(rng, 2) for _ in range(60))
    costs = np.array([rng.choice([-2, 1]) for _ in strings])
    landmarks = strings[:12]
    svm = fit_svm(kernel, strings, costs, landmarks, ridge=0.3)
    similarities = np.column_stack([kernel(strings, landmarks), np.ones(60)])
    hinge_losses = np.maximum(
        1 - np.sign(costs) * (similarities @ np.append(svm.coefficients, svm.bias)), 0
    )
    ridge_gradient = 0.3 * np.append(
        kernel(landmarks, landmarks) @ svm.coefficients, svm.bias
    )
    assert ridge_gradient == pytest.approx(
        (costs * hinge_losses) @ similarities, abs=1e-4
    )


def test_scores_match_explicit_kernel_sums_over_all_words_and_windows(model):
    def max_decision_value(svm, strings: list[str]) -> float:
        return max(
            svm.kernel(pa.array(strings), svm.landmarks) @ svm.coefficients + svm.bias
        )

    width, expected = model.window_chars, []
    texts = [
        "Karo mite.",
        "Luven bl ock he ad karo. Mite shaven",
        "Dunderpate!",
        generate_prose(random.Random(7), 40),
    ]
    for text in texts:
        sentences = [
            re.findall(r"\w+", sentence) for sentence in text.lower().split(". ")
        ]
        padded = [
            " " * (width // 2) + "".join(words) + " " * (width // 2)
            for words in sentences
        ]
        windows = [
            chars[start : start + width]
            for chars in padded
            for start in range(len(chars) - width)
        ]
        words = [f"^{word}$" for words in sentences for word in words]
        expected.append(
            1
            / (
                1
                + np.exp(
                    -4
                    * max(
                        max_decision_value(model.for_words, words),
                        max_decision_value(model.for_windows, windows),
                    )
                )
            )
        )
    assert model.scores(pa.array(texts)) == pytest.approx(expected, abs=1e-4)


def test_normalizes_words_and_joins_spaced_letters():
    words = Words.of(
        pa.array(["You D-O-L-T! A d o l t. So ?", "", "x", "y " + "z" * 30])
    )
    assert words.strings(words.entry) == [
        "you",
        "dolt",
        "adolt",
        "so",
        "x",
        "y",
        "z" * 30,
    ]
    assert words.text.tolist() == [0, 0, 0, 0, 2, 3, 3]
    assert words.sentence.tolist() == [0, 0, 1, 2, 3, 4, 4]


def test_detects_insults_obfuscated_with_gaps_and_padding(spark, model):
    obfuscations = [
        "BLOCKHEAD",
        "b.l.o.c.k.h.e.a.d",
        "b l o c k h e a d",
        "blockxhead",
        "nin7compoop",
        "dunnderpatte",
    ]
    obfuscations += ["block head", "nin com poop", "bl ock he ad", "bxlxoxcxkxhxexaxd"]
    obfuscations += [f"{'karomitelu' * n}blockhead{'shavenorid' * n}" for n in (2, 50)]
    assert (
        min(
            scores(
                spark, model, [f"Karo mite {insult} luven." for insult in obfuscations]
            )
        )
        >= 0.5
    )
    assert (
        max(
            scores(
                spark,
                model,
                [
                    generate_prose(random.Random(seed), 10 + seed**2)
                    for seed in range(60)
                ],
            )
        )
        < 0.5
    )


def test_learns_toxic_phrase_composed_of_benign_words():
    rng = random.Random(2)
    benign_sentences = [
        "A pig you are feeding.",
        "You are a friend.",
        "The pig is a pet.",
    ]

    def generate_texts(labels: np.ndarray) -> pa.Array:
        sentences = (
            "You are a pig." if toxic else rng.choice(benign_sentences)
            for toxic in labels
        )
        return pa.array(
            f"{generate_prose(rng, 20)}. {sentence} {generate_prose(rng, 20)}"
            for sentence in sentences
        )

    labels = np.arange(300) % 5 == 0
    flagged = (
        fit_sentences(
            generate_texts(labels), labels, SubsequenceKernel(), 18, 800, 0
        ).scores(generate_texts(labels))
        >= 0.5
    )
    assert flagged[labels].all() and flagged[~labels].mean() <= 0.02


def test_obfuscated_insult_score_is_independent_of_text_length(spark, model):
    # The misspellings are intentional test data.
    obfuscations = [
        "b.l.o.c.k.h.e.a.d",
        "b l o c k h e a d",
        "blockxhead",
        "nin7compoop",
        "dunnderpatte",
    ]
    filler = generate_prose(random.Random(6), 2500)
    sentences = [f"Karo mite {insult} luven." for insult in obfuscations]
    actual = scores(
        spark,
        model,
        sentences + [f"{filler}. {sentence} {filler}" for sentence in sentences],
    )
    assert actual[len(sentences) :] == pytest.approx(actual[: len(sentences)], abs=1e-5)
    assert min(actual) >= 0.5


def test_handles_edge_cases_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = generate_prose(random.Random(5), 300_000)
    actual = scores(
        spark,
        model,
        [*EDGE_CASE_TEXTS, "x" * 100_000, long_text, f"{long_text} nincompoop"],
    )
    assert actual[:3] == [0, 0, 0] and max(actual[:-1]) < 0.5 <= actual[-1] <= 1


def test_held_out_metrics_meet_thresholds_on_sample_corpus(spark, large_dir):
    labels = dict(
        connect_sample_database(large_dir)
        .sql("SELECT doc_id, toxic FROM labels")
        .fetchall()
    )
    rows = collect_sorted_rows(toxicity_scores(spark, large_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    assert all(predicted == (score >= 0.5) for *_, score, predicted in rows)
    cases = [
        (labels[doc_id] == 1, score)
        for doc_id, held_out, score, _ in rows
        if held_out and doc_id in labels
    ]
    assert area_under_curve(cases) >= 0.93
    assert mean(score >= 0.5 for toxic, score in cases if toxic) >= 0.9
    assert mean(score >= 0.5 for toxic, score in cases if not toxic) <= 0.02


@pytest.mark.parametrize("labels", [[], [(0, 1)]], ids=["none", "one_class"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    untrained_model = train_toxicity_model(
        make_documents(spark, [(0, "blockhead")]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert scores(spark, untrained_model, ["blockhead"])[0] < 0.5
    assert scores(spark, untrained_model, []) == []
