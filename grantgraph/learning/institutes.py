"""Predict an application's administering institute from its words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.learning.word_model import WordModel


def train_institute_model(documents: DataFrame, model_dir: str) -> None:
    """Train a classifier on rows of ``words`` labelled with ``administering_ic``."""
    WordModel.train(
        documents.selectExpr("words", "array(administering_ic) AS labels"), model_dir
    )


def route(documents: DataFrame, model_dir: str) -> DataFrame:
    """Return the most likely institute, ``predicted_ic``, for rows of ``application_id`` and ``words``."""
    scored = WordModel.load(documents.sparkSession, model_dir).weigh_all(
        documents.select("application_id", "words")
    )
    prediction_expr = (
        "max(struct(evidence + ln(n_documents), label)).label AS predicted_ic"
    )
    return scored.groupBy("application_id").agg(F.expr(prediction_expr))
