"""Near-duplicate detection by the exact Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. A cheap prefilter then prunes sets with too many unique shingles to
match any other set, and only the remaining candidates enter the similarity join in ``token_groups``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.columns import unwrap_row, wrap_row
from grantgraph.llm.shingles import build_shingle_sets
from grantgraph.llm.token_groups import (
    BLOCK_SETS,
    Threshold,
    link_counts,
    find_spanning_edges,
)
from grantgraph.operators.components import connected_components
from grantgraph.operators.lineage import short_lived_shuffles, store
from grantgraph.operators.skew import lookup_join, skew_join

# The prefilter samples this multiple of the number of unique shingles needed to prune a set. Affects performance only.
_SCREEN_MARGIN = 1.5


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_sets: int = BLOCK_SETS,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) per input row.

    Two documents are linked when the Jaccard similarity of their shingle sets is at least ``similarity``. ASCII letters
    are lowercased, and a text with fewer than ``shingle_words`` words is a single shingle. Texts without words,
    including nulls, have no links. Rows with a null ``doc_id`` have no links and a null component. Rows with the same
    id are each compared using their own text. All shingles are compared, regardless of text length.

    ``count_links`` adds ``n_links``, the exact number of other rows linked to each row, including exact duplicates.
    Pairs are not materialized, but runtime is then quadratic in the size of a cluster of distinct near-duplicates.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    threshold = Threshold.of(similarity)
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    with short_lived_shuffles(docs.sparkSession):
        doc_shingles = store(
            build_shingle_sets(docs, shingle_words, _SCREEN_MARGIN * (1 - similarity))
        )
        sets = doc_shingles.filter("n > 0 AND doc_id IS NOT NULL").groupBy(
            "digest", "n"
        )
        sets = sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("weight"))
        sets = store(sets.withColumn("set_id", F.monotonically_increasing_id()))

        candidate_ids = _filter_candidate_sets(doc_shingles, sets, threshold).select(
            "doc_id"
        )
        full_sets = build_shingle_sets(
            lookup_join(docs, candidate_ids, "doc_id", "left_semi"), shingle_words
        )
        full_sets = full_sets.join(sets, ["doc_id", "digest", "n"]).dropDuplicates(
            ["doc_id", "digest", "n"]
        )
        full_sets = store(
            full_sets.selectExpr("set_id", "n", "shingles AS tokens", "weight")
        )
        edges = find_spanning_edges(full_sets, threshold, block_sets)

        linked = sets.join(
            connected_components(edges).toDF("set_id", "component"), "set_id"
        )
        min_ids = linked.groupBy("component").agg(F.min("doc_id").alias("smallest"))
        labels = sets.join(
            skew_join(linked, min_ids, "component").select("set_id", "smallest"),
            "set_id",
            "left",
        )
        labels = labels.selectExpr(
            "digest", "set_id", "weight", "coalesce(smallest, doc_id) AS name"
        )
        output_exprs = [
            "doc_id",
            "n AS n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(name, doc_id)) AS component_id",
        ]
        if count_links:
            labels = labels.join(
                link_counts(full_sets, threshold, block_sets), "set_id", "left"
            )
            output_exprs.append(
                "if(doc_id IS NULL OR n = 0, 0, weight - 1 + zeroifnull(n_links)) AS n_links"
            )
    return skew_join(doc_shingles, labels, "digest", "left").selectExpr(*output_exprs)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each ``near_duplicate_components`` component, with all its columns.

    Rows with the same id are all kept if any of them is kept. Rows with a null id or no words are always kept.
    """
    by_id = near_duplicate_components(docs, shingle_words, similarity).groupBy("doc_id")
    dup_ids = (
        by_id.agg(F.max("component_id").alias("original"))
        .filter("original < doc_id")
        .select("doc_id")
    )
    return unwrap_row(
        lookup_join(
            wrap_row(docs, doc_id=F.col("doc_id").cast("long")),
            dup_ids,
            "doc_id",
            "left_anti",
        )
    )


def _filter_candidate_sets(
    doc_shingles: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the sets that could meet the threshold, given that shingles unique to one set add no overlap.

    Unique shingles are counted within a single hash range. The count is a lower bound, so there are no false negatives.
    """
    exploded = doc_shingles.join(sets, ["doc_id", "digest"]).selectExpr(
        "set_id", "explode(shingles) AS shingle"
    )
    shingle_counts = exploded.groupBy("shingle").agg(
        F.expr("count(*) AS n_sets"), F.expr("max(set_id) AS set_id")
    )
    unique_counts = (
        shingle_counts.filter("n_sets = 1")
        .groupBy("set_id")
        .agg(F.expr("count(*) AS n_own"))
    )
    max_overlap = F.col("n") - F.zeroifnull("n_own")
    return sets.join(unique_counts, "set_id", "left").filter(
        threshold.within_reach(max_overlap, F.col("n"))
    )
