"""Substring matching of many patterns against many texts, using an inverted index of character n-grams.

A text can contain a pattern only if it contains all of the pattern's n-grams. Each pattern is therefore compared only
with the texts that contain its rarest n-gram. A pattern's n-grams are more than half as long as the pattern itself,
up to ``MAX_GRAM``, so that they remain selective as the number of texts grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.lineage import store, store_with_metrics
from grantgraph.operators.skew import TASK_ROWS, fan_out_join, lookup_join, skew_join

# Maximum n-gram length, a power of two. Texts are tokenized once for each power-of-two length that a pattern needs.
MAX_GRAM = 32

_GRAM_SIZE = f"if(pattern = '', 0, least({MAX_GRAM}, shiftleft(1, length(bin(length(pattern))) - 1)))"


def substring_join(
    texts: DataFrame, patterns: DataFrame, tile_pairs: int = TASK_ROWS
) -> DataFrame:
    """Return the distinct ``text, pattern`` pairs in which the text contains the pattern.

    Both inputs are single-column DataFrames of any size. Matching is exact and literal: null matches nothing, and the
    empty pattern matches every text. N-grams shared by many patterns and texts are joined in tiles of ``tile_pairs``.
    """
    patterns = (
        patterns.toDF("pattern")
        .dropna()
        .distinct()
        .withColumn("size", F.expr(_GRAM_SIZE))
    )
    patterns, metrics = store_with_metrics(
        patterns, sizes="coalesce(bit_or(shiftleft(1L, size)), 0)"
    )
    if not metrics["sizes"]:
        return patterns.selectExpr("pattern AS text", "pattern")
    ngram_sizes = [size for size in range(MAX_GRAM + 1) if metrics["sizes"] >> size & 1]
    when_clauses = " ".join(
        f"WHEN {size} THEN {_ngrams_sql('pattern', size)}" for size in ngram_sizes
    )
    pattern_ngrams = _explode_hashed_ngrams(
        patterns, "pattern", f"CASE size {when_clauses} END"
    )

    texts = store(
        texts.toDF("text")
        .dropna()
        .distinct()
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    text_ngrams = _explode_hashed_ngrams(
        texts,
        "text_id",
        f"concat({', '.join(_ngrams_sql('text', size) for size in ngram_sizes)})",
    )
    inverted_index = store(
        lookup_join(
            text_ngrams, pattern_ngrams.select("gram").distinct(), "gram", "left_semi"
        )
    )

    ngram_counts = skew_join(
        pattern_ngrams, inverted_index.groupBy("gram").count(), "gram", "left"
    )
    rarest_ngrams = store(
        ngram_counts.groupBy("pattern").agg(
            F.expr("min(struct(zeroifnull(count), gram)).gram AS gram")
        )
    )
    candidates = skew_join(
        fan_out_join(inverted_index, rarest_ngrams, "gram", tile_pairs),
        texts,
        "text_id",
    )
    return candidates.filter("contains(text, pattern)").select("text", "pattern")


def _ngrams_sql(column: str, size: int) -> str:
    """Build SQL to extract all n-grams. A lookahead finds them in one pass, whereas ``substr`` rescans for each."""
    return f"regexp_extract_all({column}, r'(?s)(?=(.{{{size}}})).?')"


def _explode_hashed_ngrams(df: DataFrame, key: str, ngrams_expr: str) -> DataFrame:
    exploded = df.selectExpr(
        key, f"explode_outer(array_distinct({ngrams_expr})) AS gram"
    ).filter("gram IS NOT NULL")
    return exploded.withColumn("gram", F.xxhash64("gram"))
