"""Predict the probability that a core project leads to a patent, using only its first award."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.text import words
from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import first_rows
from grantgraph.operators.skew import lookup_join
from grantgraph.sources.folders import VersionedOutput

# Categorical features that are available at award time.
CATEGORICAL_FEATURES = {
    "activity": "activity",
    "institute": "administering_ic",
    "size": "floor(ln(total_cost))",
    "decade": "fy DIV 10",
}
REGULARIZATION = 0.002
# Each categorical feature is repeated this many times, giving it about the weight of all words in an abstract combined.
_CATEGORICAL_FEATURE_WEIGHT = 16
_NUM_FEATURES = 1 << 16


def build_first_award_features(
    projects: DataFrame, abstracts: DataFrame, patents: DataFrame
) -> DataFrame:
    """Return each core project's ``has_patent`` label and the categorical ``traits`` and ``words`` of its first application.

    ``words`` holds the distinct words of that application's title and all of its abstracts.
    """
    first_awards = first_rows(
        projects.dropna(subset="core_project_num"),
        ["core_project_num"],
        ["application_id"],
    )
    categorical_terms = F.array_compact(
        F.array(
            *(
                F.expr(f"concat('{name}=', {expr})")
                for name, expr in CATEGORICAL_FEATURES.items()
            )
        )
    )
    first_awards = store(
        first_awards.select(
            "core_project_num",
            "application_id",
            "project_title",
            categorical_terms.alias("traits"),
        )
    )

    award_abstracts = lookup_join(
        abstracts, first_awards.select("application_id"), "application_id", "left_semi"
    )
    texts = award_abstracts.select("application_id", "abstract_text").union(
        first_awards.select("application_id", "project_title")
    )
    exploded_words = texts.select(
        "application_id", F.explode(words("abstract_text")).alias("word")
    )
    word_sets = exploded_words.groupBy("application_id").agg(
        F.collect_set("word").alias("words")
    )

    patented = patents.filter("patent_id IS NOT NULL").selectExpr(
        "project_id AS core_project_num", "true AS has_patent"
    )
    return (
        first_awards.join(word_sets, "application_id", "left")
        .join(patented.distinct(), "core_project_num", "left")
        .selectExpr(
            "core_project_num",
            "nvl(has_patent, false) has_patent",
            "traits",
            "nvl(words, array()) words",
        )
    )


def train_patent_model(
    awards: DataFrame, model_dir: str, regularization: float = REGULARIZATION
) -> None:
    """Fit and publish a logistic regression on hashed features from materialized ``build_first_award_features`` output.

    One featureless example per class is added, so training succeeds even if a class is absent from the data.
    """
    prior = awards.sparkSession.range(2, numPartitions=1).selectExpr(
        "boolean(id)", "array()", "array()"
    )
    examples = _with_features(
        awards.select("has_patent", "traits", "words").union(prior)
    )
    regression = LogisticRegression(
        regParam=regularization * _CATEGORICAL_FEATURE_WEIGHT**2,
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(examples.withColumn("label", F.expr("double(has_patent)")))
    with VersionedOutput(awards.sparkSession, model_dir).publish() as version_dir:
        model.save(f"{version_dir}/model")


def predict_patent_probabilities(awards: DataFrame, model_dir: str) -> DataFrame:
    """Add the patent ``probability`` predicted by the published model."""
    model = LogisticRegressionModel.load(
        f"{VersionedOutput(awards.sparkSession, model_dir).current()}/model"
    )
    scored = model.transform(_with_features(awards))
    return scored.select(
        *awards.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_features(awards: DataFrame) -> DataFrame:
    terms = F.concat(
        F.flatten(F.array_repeat("traits", _CATEGORICAL_FEATURE_WEIGHT)), "words"
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(awards.withColumn("terms", terms))
