"""Multi-label text classification of records into spending categories."""

from pyspark.sql import DataFrame

from grantgraph.learning.word_model import WordModel


def train_category_model(documents: DataFrame, model_dir: str) -> None:
    """Train the category model with ``words`` as features and ``spending_categories_desc`` as labels."""
    labels_expr = "array_distinct(array_compact(spending_categories_desc)) AS labels"
    WordModel.train(documents.selectExpr("words", labels_expr), model_dir)


def score_categories(documents: DataFrame, model_dir: str) -> DataFrame:
    """Return a ``score`` between 0 and 1 for each ``category`` and document (``appl_id``, ``words``).

    Words in a document are far from independent, so the evidence is scaled by the square root of the word count.
    """
    raw_scores = WordModel.load(documents.sparkSession, model_dir).weigh_all(
        documents.select("appl_id", "words")
    )
    return raw_scores.selectExpr(
        "appl_id",
        "label AS category",
        "1 / (1 + exp(-evidence / sqrt(n_words + 1))) AS score",
    )
