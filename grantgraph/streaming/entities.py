"""Streaming entity annotation of abstracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.annotation.lexicon import Lexicon
from grantgraph.annotation.tagger import Tagger
from grantgraph.functions.text import annotatable
from grantgraph.sources.batch_tables import AppendOnlyTable, UpsertTable
from grantgraph.streaming.jobs import StreamJob

_ANNOTATIONS_SCHEMA = """row_no BIGINT, file_year INT, application_id BIGINT,
                  mentions ARRAY<STRUCT<text: STRING, start: INT, end: INT, entity_id: STRING>>"""
_COUNTS_SCHEMA = (
    "file_year INT, entity_id STRING, n_abstracts BIGINT, n_mentions BIGINT"
)


class EntityCounts(StreamJob):
    """Appends each abstract's mentions to ``annotations``, and maintains entity ``counts`` by file year."""

    def __init__(
        self, spark: SparkSession, root: str, lexicon: Lexicon, prefixes: DataFrame
    ):
        super().__init__(spark, root)
        self.tagger = Tagger(lexicon.entities(prefixes))
        self.annotations = AppendOnlyTable(
            spark, f"{root}/annotations", _ANNOTATIONS_SCHEMA
        )
        self.counts = UpsertTable(
            spark, f"{root}/counts", _COUNTS_SCHEMA, _sum_entity_counts
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        eligible = batch.filter(annotatable(F.col("abstract_text")))
        texts = eligible.selectExpr(
            "row_no", "file_year", "application_id", "abstract_text AS mentions"
        )
        tagged = self.tagger.tag(
            texts, ["mentions"], ["text", "start", "end", "entity_id"]
        )
        entity_ids = self.annotations.add(tagged, batch_id).selectExpr(
            "file_year", "mentions.entity_id AS found"
        )
        stack_expr = "stack(2, array_distinct(found), 1L, 0L, found, 0L, 1L) AS (entities, n_abstracts, n_mentions)"
        increments = entity_ids.selectExpr("file_year", stack_expr).withColumn(
            "entity_id", F.explode("entities")
        )
        self.counts.add(increments.filter("entity_id IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def _sum_entity_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_year", "entity_id").agg(
        F.expr("sum(n_abstracts) AS n_abstracts"),
        F.expr("sum(n_mentions) AS n_mentions"),
    )
