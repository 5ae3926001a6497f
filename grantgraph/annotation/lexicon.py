"""Lexicon lookup tables for tagging, and CURIE normalization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.identifiers import raw_curie
from grantgraph.functions.text import TOKEN, surface_key
from grantgraph.operators.skew import skew_join


class Lexicon:
    """Surface forms of entities, exposed as lookup tables with one row per ``surface_key``.

    ``entries`` has the columns ``surface, db, id, entry_name, weight``. Forms that have no tokens, or that
    equal one of the ``stopwords``, are filtered out and never match.
    """

    def __init__(self, entries: DataFrame, stopwords: DataFrame | None = None):
        self.entries = entries.filter(F.col("surface").rlike(TOKEN)).withColumn(
            "surface_key", surface_key("surface")
        )
        if stopwords is not None:
            self.entries = self.entries.join(
                stopwords.selectExpr("word AS surface_key"), "surface_key", "left_anti"
            )

    def fingerprint(self) -> int:
        """Return an order-independent hash of the distinct entries, for change detection."""
        entries = self.entries.select(
            "surface_key", "db", "id", "entry_name", "weight"
        ).distinct()
        return entries.selectExpr("coalesce(bit_xor(xxhash64(*)), 0)").first()[0]

    def keys(self) -> DataFrame:
        """Return the distinct surface keys."""
        return self.entries.select("surface_key").distinct()

    def matches(self) -> DataFrame:
        """Return each key's distinct candidates as ``matches``, sorted by descending weight, then vocabulary, id and name."""
        ranked = F.sort_array(F.collect_set(_build_candidate_struct()))
        return self.entries.groupBy("surface_key").agg(
            F.transform(ranked, _candidate_to_match).alias("matches")
        )

    def best_terms(self) -> DataFrame:
        """Return the ``raw_curie`` and ``name`` of each key's top-ranked candidate, with an ``is_ambiguous`` flag."""
        best = F.min(_build_candidate_struct())
        worst = F.max(_build_candidate_struct())
        return self.entries.groupBy("surface_key").agg(
            raw_curie(best["term"]).alias("raw_curie"),
            best["term"]["entry_name"].alias("name"),
            (best != worst).alias("is_ambiguous"),
        )

    def entities(self, prefixes: DataFrame) -> DataFrame:
        """Like ``best_terms``, but return the normalized ``entity_id``, which is null if the vocabulary is unknown."""
        normalized = normalize_curies(self.best_terms(), "raw_curie", prefixes)
        return normalized.selectExpr(
            "surface_key", "curie AS entity_id", "is_ambiguous"
        )


def _build_candidate_struct() -> Column:
    """Pack a lexicon row into a struct that sorts the preferred candidate first in ascending order."""
    return F.expr(
        "struct(-weight AS lightness, struct(db, id, entry_name) AS term, weight AS score)"
    )


def _candidate_to_match(candidate: Column) -> Column:
    return candidate.dropFields("lightness")


def normalize_curies(df: DataFrame, column: str, prefixes: DataFrame) -> DataFrame:
    """Add ``curie``: the identifier in ``column`` with its canonical prefix, or null for an unknown vocabulary.

    ``prefixes`` has one row per ``synonym``. If the local id repeats the vocabulary, as in ``chebi:CHEBI:15``,
    that ``embedded_prefix`` is stripped once.
    """
    curie_parts = F.split(column, ":", 2)
    local_id = F.get(curie_parts, 1)
    strip_length = F.when(
        F.startswith(local_id, "embedded_prefix"), F.length("embedded_prefix")
    ).otherwise(0)
    joined = df.withColumn("synonym", F.lower(F.get(curie_parts, 0))).join(
        prefixes, "synonym", "left"
    )
    return joined.select(
        *df.columns,
        F.concat("prefix", F.lit(":"), F.substr(local_id, strip_length + 1)).alias(
            "curie"
        )
    )


def count_curie_spellings(entries: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each distinct ``raw_curie`` in a lexicon table, its ``curie``, and the number of spellings of that CURIE."""
    raw_curies = entries.select(
        raw_curie(F.struct("db", "id")).alias("raw_curie")
    ).distinct()
    normalized = normalize_curies(raw_curies, "raw_curie", prefixes)
    with_counts = skew_join(
        normalized, normalized.groupBy("curie").count(), "curie", "left"
    )
    return with_counts.selectExpr(
        "raw_curie", "curie", "coalesce(count, 0) AS n_spellings"
    )
