"""Tests for the byte-level CNN and the language identifier built on it."""

import random
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from grantgraph.llm.byte_cnn import (
    FILTER_WIDTHS,
    WINDOW_BYTES,
    ByteCnn,
    extract_windows,
    train_cnn,
)
from grantgraph.llm.jobs import document_languages
from grantgraph.llm.language import identify_languages, train_language_model
from tests.compare import assert_rows, explain_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_prose,
    connect_sample_database,
    with_colliding_columns,
)

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {"aa": "ka ro mi te", "bb": "ak or im et", "cc": "жу 試 lö ψα"}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (lang, generate_prose(rng, 40, SYLLABLES[lang]))
        for lang in ["aa"] * 100 + ["bb", "cc"] * 15
    ]
    return [*rows, rows[0], (None, "unlabelled"), ("dd", None), ("dd", "123")]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_language_model(
        with_colliding_columns(make_df(spark, LABELLED_SCHEMA, examples)), steps=150
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 2, 1])
    data = rng.integers(1, 256, 256, np.uint8)
    trained_cnn = train_cnn(
        data, np.arange(5) * 64, labels, filters_per_width=2, steps=2, seed=0
    )
    network = ByteCnn(
        *(weights.astype(np.float64) for weights in trained_cnn.weights())
    )
    windows = extract_windows(data, np.arange(4) * 64, np.full(4, 64))

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(4), labels]).mean()

    for weights, gradient in zip(
        network.weights(), network.gradients(windows, labels), strict=True
    ):
        base_loss = compute_loss()
        perturbation = rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    labels = dict(
        connect_sample_database(small_dir)
        .sql("SELECT doc_id, lang FROM documents")
        .fetchall()
    )
    predictions = collect_sorted_rows(document_languages(spark, small_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        mean(
            lang == labels[doc_id]
            for doc_id, held_out, lang, _ in predictions
            if held_out
        )
        >= 0.97
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    texts = [generate_prose(rng, 12, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        generate_prose(rng, 100_000, SYLLABLES["aa"])
        + " "
        + generate_prose(rng, 300_000, SYLLABLES["bb"])
    )
    predictions = collect_sorted_rows(
        identify_languages(make_documents(spark, enumerate(texts)), model),
        "doc_id",
        "lang_pred",
        "lang_score",
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [lang for _, lang, _ in predictions] == ["aa", "bb", "cc", "bb"]
    assert predictions[-1][2] == pytest.approx(0.75, abs=0.03)


def test_out_of_distribution_text_scores_low(spark, model):
    texts = [
        "שלום עולם זהו משפט ארוך בשפה אחרת " * 5,
        "Zm9vYmFyQkFaMTIzNDU2Nzg5K1hZWg==" * 9,
    ]
    assert max(
        collect_sorted_rows(
            identify_languages(make_documents(spark, enumerate(texts)), model),
            "lang_score",
        )
    ) < (0.3,)


def test_edge_case_rows_and_colliding_columns(spark, model):
    docs_df = with_colliding_columns(
        make_documents(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "x")])
    )
    result_df = identify_languages(docs_df, model)
    assert result_df.columns == [*map(str.lower, docs_df.columns), "lang_score"]
    for text, lang, score in collect_sorted_rows(
        result_df, "text", "lang_pred", "lang_score"
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SYLLABLES and 0 < score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert result_df.count() == docs_df.count()
    assert (
        explain_plan(result_df.filter("lang_score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_training_is_independent_of_row_order(spark, examples, model):
    retrained_model = train_language_model(
        make_df(spark, LABELLED_SCHEMA, reversed(examples)).repartition(3), steps=150
    )
    assert np.array_equal(retrained_model.network.filters, model.network.filters)


@pytest.mark.parametrize("filler", ["", "ak or im et"], ids=["empty_rows", "copies"])
def test_empty_or_duplicate_rows_do_not_displace_training_examples(
    spark, examples, filler
):
    base_df = make_df(spark, LABELLED_SCHEMA, [*examples, ("bb", filler)])
    filler_df = spark.range(500_000)
    skewed_df = base_df.union(filler_df.selectExpr("'bb'", f"'{filler}'"))
    models = [
        train_language_model(df, max_examples=30, steps=2, excerpt_chars=80)
        for df in (base_df, skewed_df)
    ]
    assert models[1].languages == ("aa", "bb", "cc")
    assert np.array_equal(*(model.network.filters for model in models))


def test_predictions_match_reference_forward_pass(model):
    network, rng = model.network, random.Random(3)

    def compute_probabilities(window: bytes) -> np.ndarray:
        embedded = [
            network.embedding[byte]
            for byte in window.ljust(WINDOW_BYTES + max(FILTER_WIDTHS), b"\0")
        ]
        patches = (
            np.concatenate(embedded[start : start + max(FILTER_WIDTHS)])
            for start in range(WINDOW_BYTES)
        )
        pooled = np.max([patch @ network.filters for patch in patches], axis=0).astype(
            np.float64
        )
        exp_logits = np.exp(
            np.maximum(pooled + network.filter_bias, 0) @ network.output
            + network.output_bias
        )
        return (exp_logits / exp_logits.sum())[:-1]

    texts = [
        generate_prose(rng, n_words, " ".join(SYLLABLES.values()))
        for n_words in (1, 3, 12, 40)
    ] + ["k" * WINDOW_BYTES]
    for text, prediction in zip(
        texts, model.predict(pa.array(texts)).to_pylist(), strict=True
    ):
        data = text.encode()
        window_ends = range(WINDOW_BYTES, len(data) + WINDOW_BYTES, WINDOW_BYTES)
        mean_probs = np.mean(
            [compute_probabilities(data[:end][-WINDOW_BYTES:]) for end in window_ends],
            axis=0,
        )
        assert prediction == {
            "lang": model.languages[mean_probs.argmax()],
            "score": pytest.approx(mean_probs.max(), abs=1e-4),
        }


def test_empty_input(spark, model):
    untrained_model = train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    assert_rows(
        identify_languages(make_documents(spark, [(1, "text")]), untrained_model),
        [(1, "text", "und", 0.0)],
    )
    assert identify_languages(make_documents(spark, []), model).count() == 0
