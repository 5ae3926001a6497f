"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1.

Word counts are partially aggregated before the shuffle, and all later steps operate on the vocabulary.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantgraph.llm.single_edits import TILE_WORDS, find_single_edit_neighbours
from grantgraph.operators.lineage import store, store_with_metrics
from grantgraph.operators.skew import skew_join

LATIN_LETTER = r"[A-Za-z\u00C0-\u00FF]"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_FREQUENCY_RATIO = 5


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return a ``doc_id, word`` row per maximal sequence of at least ``min_length`` letters, lowercasing only ASCII.

    Texts of any length are read in full. Null or empty texts produce no rows, and duplicate rows are not removed.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    token = F.col("run")
    # ``lower`` is much faster than ``translate`` and gives the same result for ASCII.
    ascii_lowered = F.when(F.octet_length(token) == F.length(token), F.lower(token))
    word = ascii_lowered.otherwise(F.translate(token, ascii_uppercase, ascii_lowercase))
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = MIN_FREQUENCY_RATIO,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` counts its neighbours: words that differ by one inserted, deleted or substituted code point. The most
    frequent neighbour is its preferred ``form`` if its count ``form_n`` >= ``dominance`` * ``n``, with ties going to
    the first in code point order. ``root`` is the end of the ``form`` chain, or the word itself if it has no form.

    Every row of ``occurrences`` is counted, including duplicates. Null words are skipped and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could lead in a circle"
        )
    words = occurrences.select("word").filter(F.length("word") >= min_length)
    vocabulary = store(
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )

    has_dominant_neighbour = F.col("near_n") >= dominance * F.col("n")
    forms = vocabulary.join(
        find_single_edit_neighbours(vocabulary, tile_words), "word", "left"
    ).select(
        "word",
        F.when(has_dominant_neighbour, F.col("near_word")).alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(has_dominant_neighbour, F.col("near_n")).alias("form_n"),
    )
    forms = store(forms)
    roots = _resolve_roots(
        forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    return forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping. Chains are short, as counts grow geometrically along them."""
    while True:
        next_hops = pointers.selectExpr("word AS root", "root AS further")
        joined, metrics = store_with_metrics(
            skew_join(pointers, next_hops, "root", "left"), n_moved="count(further)"
        )
        pointers = joined.selectExpr("word", "coalesce(further, root) AS root")
        if not metrics["n_moved"]:
            return pointers
