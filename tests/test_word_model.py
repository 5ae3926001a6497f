"""Tests that documents are scored without exploding their words into rows."""

import random

import pytest
from pyspark.sql import functions as F

from grantgraph.learning.word_model import WordModel
from tests.compare import assert_rows, explain_plan, table


@pytest.mark.parametrize("tile_words", [15, 10_000])
def test_scores_documents_with_label_weights_without_exploding_words(spark, tile_words):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(20)]
    weights = {
        (label, word): rng.randrange(10**7)
        for label in "ab"
        for word in rng.sample(vocabulary, 12)
    }
    weights_df = table(
        spark,
        "label, word, weight",
        [(*pair, weight) for pair, weight in weights.items()],
    )
    labels_df = table(
        spark, "label, n_documents, dilution", [("a", 3, -0.5), ("b", 3, -0.5)]
    )
    model = WordModel(
        weights_df.selectExpr(
            "xxhash64(label) AS label_code", "xxhash64(word) AS word_code", "weight"
        ),
        labels_df.withColumn("label_code", F.xxhash64("label")),
    )
    rows = [
        (key, label, rng.sample(vocabulary, key % 9))
        for key in range(30)
        for label in ("a", "b", "unknown")
    ]
    scored_df = model.weigh(table(spark, "key, label, words", rows), tile_words)

    def reference_score(label: str, words: list[str]) -> float:
        return float(
            sum(
                weights.get((label, word), 0) / 10**6 - 0.5
                for word in words
                if label != "unknown"
            )
        )

    assert "explode(words" not in explain_plan(scored_df)
    assert_rows(
        scored_df.select("key", "label", "evidence"),
        [(key, label, reference_score(label, words)) for key, label, words in rows],
    )
