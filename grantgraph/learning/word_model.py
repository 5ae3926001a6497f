"""Naive Bayes over word sets, stored as two tables.

Training uses aggregations and scoring uses joins, so the model has no limit on words or labels and never
has to fit in one process. That matters when every sense of every acronym is a separate label.

Each label's word frequencies are smoothed towards the corpus frequencies (Zhai and Lafferty 2001). The
*evidence* for a label is the log-likelihood ratio of a document under that label versus the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store
from grantgraph.operators.skew import (
    TASK_ROWS,
    SizedTable,
    get_shuffle_partition_count,
    lookup_join,
    skew_join,
)
from grantgraph.session import ship_module_with_tasks
from grantgraph.sources.tables import publish_tables, read_published

ship_module_with_tasks(__name__)

# Dirichlet smoothing: each label gets this many pseudo-counts, distributed by corpus word frequency.
SMOOTHING_WORDS = 2000
# Approximate number of document words scored against a label's weights per tile.
TILE_WORDS = 2 * TASK_ROWS

# Weights are fixed-point integers (millionths), so sums are order-independent and identical texts score the same.
_WEIGHT_SCALE = 1_000_000
_EVIDENCE_EXPR = (
    f"weight / {_WEIGHT_SCALE} + n_words * coalesce(dilution, 0) AS evidence"
)
_WORD_SCHEMA = "label_code BIGINT, word_code BIGINT, weight BIGINT"
_LABEL_SCHEMA = "label_code BIGINT, label STRING, n_documents BIGINT, dilution DOUBLE"


@dataclass(frozen=True)
class WordModel:
    """``words`` holds a weight per observed label-word pair; ``labels`` holds ``n_documents`` and ``dilution`` per label.

    Words and labels are keyed by 64-bit hashes, which are several times faster to join and group on than strings.
    """

    words: DataFrame
    labels: DataFrame

    @staticmethod
    def train(
        documents: DataFrame, model_dir: str, smoothing: float = SMOOTHING_WORDS
    ) -> None:
        """Train on materialized rows of distinct ``words`` and any number of ``labels``, and publish the model."""
        # The null label represents the whole corpus.
        labelled = documents.selectExpr(
            "words", "explode_outer(array_append(labels, NULL)) AS label"
        )
        hashed = labelled.withColumn(
            "label_code", F.expr("if(label IS NULL, NULL, xxhash64(label))")
        )
        counts = store(
            _explode_word_hashes(hashed, "label_code")
            .groupBy("label_code", "word_code")
            .count()
        )

        corpus_counts = counts.filter("label_code IS NULL").selectExpr(
            "word_code", "count AS n_overall"
        )
        pseudo_count = (
            smoothing
            * F.col("n_overall")
            / corpus_counts.select(F.sum("n_overall")).scalar()
        )
        weight = (
            F.round(F.log1p(F.col("count") / pseudo_count) * _WEIGHT_SCALE)
            .cast("bigint")
            .alias("weight")
        )
        words = skew_join(counts.dropna(), corpus_counts, "word_code").select(
            "label_code", "word_code", weight
        )
        labels = (
            hashed.filter("label IS NOT NULL")
            .groupBy("label_code", "label")
            .agg(
                F.expr("count(*) AS n_documents"),
                F.expr(f"-log1p(sum(size(words)) / {smoothing}D) AS dilution"),
            )
        )
        publish_tables(
            documents.sparkSession, model_dir, {"words": words, "labels": labels}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "WordModel":
        """Load the latest published model."""
        words = read_published(spark, model_dir, "words", _WORD_SCHEMA)
        return cls(words, read_published(spark, model_dir, "labels", _LABEL_SCHEMA))

    def weigh_all(self, documents: DataFrame) -> DataFrame:
        """Compute each document's ``evidence`` for every ``label``. Columns other than ``words`` must form a unique key.

        Documents are joined to the model once, by word. A zero-weight empty string is added to every document and
        label as a sentinel, so labels that share no words with a document are still scored.
        """
        keys = [*documents.drop("words").columns, "n_words"]
        padded = documents.withColumn("n_words", F.size("words")).withColumn(
            "words", F.array_append("words", "")
        )
        weights = self.words.union(
            self.labels.selectExpr("label_code", "xxhash64('')", "0L")
        )
        weights_by_word = weights.groupBy("word_code").agg(
            F.expr("collect_list(struct(label_code, weight)) AS weights")
        )
        matches = lookup_join(
            _explode_word_hashes(padded, *keys), weights_by_word, "word_code"
        ).select(*keys, F.inline("weights"))
        sums = matches.groupBy(*keys, "label_code").agg(F.expr("sum(weight) AS weight"))
        return skew_join(sums, self.labels, "label_code").selectExpr(
            *keys, "label", "n_documents", _EVIDENCE_EXPR
        )

    def weigh(
        self, candidates: DataFrame, words_per_tile: int = TILE_WORDS
    ) -> DataFrame:
        """Compute the ``evidence`` of each row's ``words`` for its own ``label``. Unknown labels score 0.

        Rows are cogrouped with their label's weights to avoid exploding words. Frequent labels are salted into tiles.
        """
        keys = [*candidates.drop("words", "label").columns, "label_code"]
        hashed = candidates.withColumn("label_code", F.xxhash64("label"))
        n_tiles = F.expr(
            f"ceil(sum(greatest(size(words), 1)) / {words_per_tile}) AS n_tiles"
        )
        tile_counts = SizedTable.of(hashed.groupBy("label_code").agg(n_tiles))
        hashes_expr = "transform(if(size(words) > 0, words, array(NULL)), word -> xxhash64(word)) AS codes"
        salted_rows = tile_counts.join_to(hashed, "label_code").withColumn(
            "tile", F.pmod(F.xxhash64(*keys), "n_tiles")
        )
        replicated_weights = tile_counts.join_to(self.words, "label_code").selectExpr(
            "label_code AS known_code",
            "word_code",
            "weight",
            "explode(sequence(0L, n_tiles - 1)) AS tile",
        )
        n_partitions = get_shuffle_partition_count(candidates.sparkSession)
        salted_rows, replicated_weights = (
            df.repartition(n_partitions, label_col, "tile").groupBy(label_col, "tile")
            for df, label_col in (
                (salted_rows.selectExpr(*keys, "tile", hashes_expr), "label_code"),
                (replicated_weights, "known_code"),
            )
        )
        row_sums = salted_rows.cogroup(replicated_weights).applyInArrow(
            _sum_word_weights, hashed.selectExpr(*keys, "0L AS weight").schema
        )
        sums = row_sums.groupBy(*keys).agg(F.expr("coalesce(sum(weight), 0) AS weight"))
        scored = hashed.selectExpr(*keys, "label", "size(words) AS n_words").join(
            sums, keys
        )
        return skew_join(
            scored, self.labels.drop("label"), "label_code", "left"
        ).selectExpr(
            *keys[:-1],
            "label",
            "coalesce(n_documents, 0) AS n_documents",
            "n_words",
            _EVIDENCE_EXPR,
        )


def _sum_word_weights(rows: pa.Table, weights: pa.Table) -> pa.Table:
    """Replace each row's word hashes (``codes``) with the sum of their weights."""
    word_hashes = rows["codes"].combine_chunks()
    word_weights = (
        weights["weight"]
        .take(pc.index_in(word_hashes.flatten(), weights["word_code"].combine_chunks()))
        .fill_null(0)
    )
    prefix_sums = np.append(0, np.cumsum(word_weights.to_numpy()))
    ends = np.cumsum(word_hashes.value_lengths().to_numpy())
    return rows.drop_columns(["tile", "codes"]).append_column(
        "weight", pa.array(np.diff(prefix_sums[ends], prepend=0))
    )


def _explode_word_hashes(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    exploded = documents.select(
        *passthrough_cols, F.explode_outer("words").alias("word")
    )
    return exploded.select(*passthrough_cols, F.xxhash64("word").alias("word_code"))
