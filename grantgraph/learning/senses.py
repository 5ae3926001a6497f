"""Disambiguate acronyms in project text with a model trained on curated labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.annotation.lexicon import Lexicon
from grantgraph.annotation.records import RECORD_KEY, Records
from grantgraph.annotation.tagger import Tagger
from grantgraph.learning.word_model import WordModel
from grantgraph.operators.skew import skew_join


def train_sense_model(examples: DataFrame, model_dir: str) -> None:
    """Train on rows containing a ``surface_key``, its correct ``db`` and ``id``, and the project's ``words``."""
    WordModel.train(
        examples.select("words", F.array(_build_sense_label()).alias("labels")),
        model_dir,
    )


def get_candidate_senses(lexicon: Lexicon, surfaces: DataFrame) -> DataFrame:
    """Return the distinct ``db`` and ``id`` candidates per ``surface_key`` in ``surfaces``, with lexicon rank as ``place``."""
    terms = lexicon.matches().join(surfaces, "surface_key", "left_semi")
    ranked_terms = terms.selectExpr(
        "surface_key", "posexplode_outer(matches.term) AS (place, term)"
    )
    senses = ranked_terms.groupBy("surface_key", "term.db", "term.id").agg(
        F.min("place").alias("place")
    )
    return senses.withColumn("label", _build_sense_label())


def predict_senses(mentions: DataFrame, senses: DataFrame, model_dir: str) -> DataFrame:
    """Select ``predicted_db`` and ``predicted_id`` for each mention's ``surface_key`` from ``get_candidate_senses`` output.

    Each mention has the project's ``words`` and is identified by its other columns. Senses not seen in training
    rank last, in lexicon order. Keys without candidates produce no rows.
    """
    keys = mentions.drop("words").columns
    candidates = skew_join(
        mentions, senses.select("surface_key", "label"), "surface_key"
    ).drop("surface_key")
    scored = skew_join(
        WordModel.load(mentions.sparkSession, model_dir).weigh(candidates),
        senses,
        "label",
    )
    best_expr = "max(struct(if(n_documents > 0, evidence + ln(n_documents), NULL), -place, db, id)) AS best"
    return (
        scored.groupBy(*keys)
        .agg(F.expr(best_expr))
        .selectExpr(*keys, "best.db predicted_db", "best.id predicted_id")
    )


def find_records_mentioning(
    records: Records, surfaces: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return one row per record and mentioned ``surface_key``, limited to the keys in ``surfaces``."""
    tagged = records.tagged(Tagger(lexicon.keys()), ["surface_key"])
    mentions_expr = "explode(array_union(title_annotations.surface_key, abstract_annotations.surface_key)) AS surface_key"
    return skew_join(
        tagged.selectExpr(*RECORD_KEY, mentions_expr),
        surfaces,
        "surface_key",
        "left_semi",
    )


def _build_sense_label() -> Column:
    return F.to_json(F.array("surface_key", "db", "id"))
