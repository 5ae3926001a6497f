"""Cluster projects into research topics with k-means over TF-IDF word vectors.

Uses cosine distance. With Euclidean distance, most sparse documents would be assigned to the most generic centroid.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store
from grantgraph.operators.ranking import top_rows
from grantgraph.operators.skew import skew_join
from grantgraph.sources.folders import VersionedOutput
from grantgraph.sources.tables import read_published

WORDS_PER_TOPIC = 5


def train_topic_model(
    documents: DataFrame,
    stopwords: DataFrame,
    model_dir: str,
    n_topics: int = 20,
    n_features: int = 1 << 16,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> None:
    """Train and publish a model with at most ``n_topics`` topics from materialized rows of distinct ``words``.

    The vocabulary is not truncated: all words are hashed into ``n_features`` features. K-means runs until no
    centroid moves by more than ``tolerance`` in cosine distance.
    """
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=n_features, binary=True
    )
    non_empty = documents.filter("size(words) > 0")
    hashed = hashing_tf.transform(
        _with_terms(documents if non_empty.isEmpty() else non_empty)
    )
    # Add an empty document so that a word occurring in every document still has a positive IDF.
    empty_doc = hashing_tf.transform(
        documents.sparkSession.range(1).selectExpr(
            "CAST(array() AS ARRAY<STRING>) AS terms"
        )
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        hashed.select("counts").union(empty_doc.select("counts"))
    )
    kmeans = KMeans(
        k=n_topics,
        distanceMeasure="cosine",
        initMode="random",
        seed=seed,
        predictionCol="topic",
    )
    kmeans_model = (
        kmeans.setTol(tolerance).setMaxIter(2**31 - 1).fit(idf_model.transform(hashed))
    )

    model = PipelineModel([hashing_tf, idf_model, kmeans_model])
    with VersionedOutput(documents.sparkSession, model_dir).publish() as version_dir:
        model.save(f"{version_dir}/model")
        _extract_topic_words(
            model.transform(_with_terms(documents)), stopwords
        ).write.parquet(f"{version_dir}/names")


def assign_topics(documents: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``words`` with the nearest ``topic`` in the published model and its distinctive ``topic_words``."""
    spark = documents.sparkSession
    model = PipelineModel.load(f"{VersionedOutput(spark, model_dir).current()}/model")
    topic_names = read_published(
        spark, model_dir, "names", "topic INT, topic_words STRING"
    )
    assigned = model.transform(_with_terms(documents)).join(
        F.broadcast(topic_names), "topic", "left"
    )
    return assigned.select(
        *documents.drop("words").columns, "topic", "topic_words"
    ).fillna("", "topic_words")


def _extract_topic_words(assigned: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each topic's top words, ranked by both frequency in the topic and exclusivity to it."""
    counts = store(
        assigned.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    total_counts = (
        counts.groupBy("word")
        .agg(F.sum("count").alias("overall"))
        .join(stopwords, "word", "left_anti")
    )
    relevance_order = [F.desc(F.expr("count / overall * count")), "word"]
    top_words = top_rows(
        skew_join(counts, total_counts, "word"),
        ["topic"],
        relevance_order,
        WORDS_PER_TOPIC,
    )
    return top_words.groupBy("topic").agg(
        F.expr(
            "concat_ws(' ', sort_array(collect_list(struct(rank, word))).word) AS topic_words"
        )
    )


def _with_terms(documents: DataFrame) -> DataFrame:
    """Add ``terms``, using an empty string for documents without words because cosine distance needs a nonzero vector."""
    return documents.withColumn(
        "terms", F.expr("if(size(words) > 0, words, array(''))")
    )
