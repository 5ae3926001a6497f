"""Jobs that train a model, save it, and apply the saved model. Predictions are made for held-out core projects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.annotation.records import RECORD_KEY
from grantgraph.functions.text import surface_key
from grantgraph.learning import (
    categories,
    context,
    institutes,
    patents,
    senses,
    suggestions,
    topics,
)
from grantgraph.learning.features import get_first_records, is_held_out, with_words
from grantgraph.operators.lineage import store, store_with_count
from grantgraph.operators.skew import skew_join
from grantgraph.plans.warehouse import Warehouse
from grantgraph.session import run_concurrently
from grantgraph.sources.folders import new_scratch_folder
from grantgraph.sources.tables import publish_tables
from grantgraph.sources.tables import publish_tables


def predict_institute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each held-out application's institute from its title and abstract, and include the true label."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = output_dir or new_scratch_folder(spark, "institutes")
    attributes = ["core_project_num", "administering_ic"]
    texts = get_first_records(
        warehouse.projects.dropna(subset=attributes), warehouse.abstracts, *attributes
    )
    documents = store(with_words(texts, "application_id"))
    institutes.train_institute_model(documents.filter(~is_held_out()), model_dir)
    held_out = documents.filter(is_held_out())
    predictions = institutes.route(held_out, model_dir)
    return held_out.select("application_id", "administering_ic").join(
        predictions, "application_id", "left"
    )


def predict_spending_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every category for held-out or unlabelled search records, with the true label in ``actual``."""
    model_dir = output_dir or new_scratch_folder(spark, "categories")
    columns = (
        "appl_id",
        "core_project_num",
        "spending_categories_desc",
        "project_title",
        "abstract_text",
    )
    records = store(
        with_words(
            Warehouse(spark, data_dir)["project_records"].select(*columns), "appl_id"
        )
    )
    is_training = F.expr(
        "spending_categories_desc IS NOT NULL"
    ) & is_held_out().eqNullSafe(False)
    categories.train_category_model(records.filter(is_training), model_dir)
    scores = categories.score_categories(records.filter(~is_training), model_dir)
    label_expr = (
        "array_contains(array_compact(spending_categories_desc), category) AS actual"
    )
    return scores.join(records, "appl_id").selectExpr(
        "appl_id", "category", label_expr, "score"
    )


def predict_patent_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each held-out core project leads to a patent, and include the true label."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = output_dir or new_scratch_folder(spark, "patents")
    features = store(
        patents.build_first_award_features(
            warehouse.projects, warehouse.abstracts, warehouse.patents
        )
    )
    patents.train_patent_model(features.filter(~is_held_out()), model_dir)
    predictions = patents.predict_patent_probabilities(
        features.filter(is_held_out()), model_dir
    )
    return predictions.select("core_project_num", "has_patent", "probability")


def disambiguate_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an acronym disambiguation model on curated labels, and return the prediction for each held-out label.

    The predicted senses for all records that mention a labelled acronym are published as the ``choices`` table.
    """
    warehouse = Warehouse(spark, data_dir)
    root_dir = output_dir or new_scratch_folder(spark, "senses")
    model_dir = f"{root_dir}/model"
    documents = store(
        with_words(warehouse.records.texts().drop("annotatable"), *RECORD_KEY)
    )
    labels = warehouse["sense_labels"].withColumn("surface_key", surface_key("surface"))
    first_records = documents.filter("record_no = 1").join(
        warehouse.projects, "application_id"
    )
    examples = skew_join(
        labels,
        first_records.select("application_id", "core_project_num", "words"),
        "application_id",
    )
    surface_keys = labels.select("surface_key").distinct()
    _, candidates, mentions = run_concurrently(
        spark,
        [
            lambda: senses.train_sense_model(
                examples.filter(~is_held_out()), model_dir
            ),
            lambda: store(senses.get_candidate_senses(warehouse.lexicon, surface_keys)),
            lambda: store(
                senses.find_records_mentioning(
                    warehouse.records, surface_keys, warehouse.lexicon
                )
            ),
        ],
    )
    predicted_senses = senses.predict_senses(
        documents.join(mentions, list(RECORD_KEY)), candidates, model_dir
    )
    publish_tables(spark, f"{root_dir}/senses", {"choices": predicted_senses})

    held_out = examples.filter(is_held_out())
    predictions = senses.predict_senses(
        held_out.select("label_id", "surface_key", "words"), candidates, model_dir
    )
    ground_truth = held_out.select("label_id", "application_id", "db", "id")
    return ground_truth.join(predictions.drop("surface_key"), "label_id", "left")


def score_matches_in_context(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each mention's candidates by spelling, lexicon entry status and surrounding text.

    If curated labels exist, top-1 accuracy is published as the ``accuracy`` table in the ``report`` folder. The labels
    are used only for evaluation and do not affect the scores.
    """
    warehouse = Warehouse(spark, data_dir)
    root_dir = output_dir or new_scratch_folder(spark, "contexts")
    statuses = warehouse["lexicon_status"] if "lexicon_status" in warehouse else None
    scores = store(
        context.score_matches(
            warehouse.records, warehouse.lexicon, f"{root_dir}/model", statuses
        )
    )
    if "sense_labels" in warehouse:
        publish_tables(
            spark,
            f"{root_dir}/report",
            {
                "accuracy": context.compute_ranking_accuracy(
                    scores, warehouse["sense_labels"]
                )
            },
        )
    return scores.select(
        *(
            "application_id",
            "record_no",
            "field",
            "start_pos",
            "db",
            "id",
            "entry_name",
            "weight",
        ),
        *("exact_spelling", "status", "score", "match_rank"),
    )


def suggest_project_entities(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = suggestions.DIMENSIONS,
    passes: int = suggestions.PASSES,
    annotations_dir: str | None = None,
) -> DataFrame:
    """Recommend ten entities for each project with a held-out entity, and flag the recommendation that matches it."""
    entity_sets = store(
        suggestions.hold_out_one_entity(
            Warehouse(spark, data_dir, annotations_dir).entity_sets()
        )
    )
    recommendations = suggestions.suggest_entities(
        entity_sets, entity_sets.filter("hidden IS NOT NULL"), 10, dimensions, passes
    )
    return recommendations.join(entity_sets, "application_id").selectExpr(
        *recommendations.columns, "entity_id = hidden AS is_hidden"
    )


def cluster_project_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a 20-topic model on titles and abstracts, and assign a topic to each application."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = output_dir or new_scratch_folder(spark, "topics")
    texts = get_first_records(
        warehouse.projects, warehouse.abstracts, "administering_ic"
    )
    documents, n_documents = store_with_count(with_words(texts, "application_id"))
    if n_documents == 0:
        return documents.selectExpr(
            "application_id", "administering_ic", "0 AS topic", "'' AS topic_words"
        )
    topics.train_topic_model(documents, warehouse["stopwords"], model_dir)
    return topics.assign_topics(documents, model_dir)
