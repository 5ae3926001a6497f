"""Line deduplication by per-host frequency: a line found on a large fraction of a host's pages is boilerplate.

Only 64-bit line hashes are shuffled, after partial aggregation in each task. A host has fewer than
``mean lines per page / ratio`` boilerplate lines regardless of its page count, so its hashes fit in one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.binding import let
from grantgraph.llm.columns import WHITE_SPACE, unwrap_row, wrap_row
from grantgraph.operators.lineage import store
from grantgraph.operators.skew import lookup_join, skew_join

BOILERPLATE_RATIO = 0.05
MIN_PAGES = 3

# A page is a duplicate if at least this fraction of its sampled three-word shingles is frequent on its host.
_COPIED_SHARE, _SAMPLED_PHRASES = 0.6, 32


def find_boilerplate_lines(
    pages: DataFrame,
    host_col: str = "host",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    spare_copies: bool = False,
) -> DataFrame:
    """Find lines that appear on more than ``ratio`` of a host's pages.

    Returns ``host``, ``line_key``, ``n_pages`` and ``host_pages``.

    A line must also appear on at least ``min_pages`` pages; otherwise a single-page host would be all boilerplate.
    Lines are trimmed before comparison and counted once per page, and blank lines are ignored. Every row counts as a
    page, even if it is duplicated, empty or null. Rows with a null host are excluded.

    A heavily duplicated page would also be all boilerplate. With ``spare_copies``, lines from pages with little unique
    content (exact and near duplicates) are not counted, so those pages lose only lines that are frequent on the rest.
    """
    if not 0 < ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1")
    pages = pages.select(pages[host_col].alias("host"), "text").filter(
        "host IS NOT NULL"
    )
    host_totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _hash_line))
    if spare_copies:
        pages = store(
            pages.select(
                "host", keys.alias("keys"), _shingle_minhashes().alias("phrases")
            )
        )
        keys = F.col("keys")
        # Halve the ratio because each edit in a near duplicate removes some shared shingles.
        frequent_shingles = _find_frequent_keys(
            pages, F.col("phrases"), host_totals, ratio / 2, min(min_pages, 2)
        ).groupBy("host")
        pages = lookup_join(
            pages,
            frequent_shingles.agg(F.collect_list("key").alias("common")),
            "host",
            "left",
        ).filter(
            f"zeroifnull(array_size(array_intersect(common, phrases))) < {_COPIED_SHARE} * size(phrases)"
        )
    return _find_frequent_keys(
        pages, keys, host_totals, ratio, min_pages
    ).withColumnRenamed("key", "line_key")


def remove_boilerplate(
    pages: DataFrame,
    host_col: str = "host",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove the lines found by ``find_boilerplate_lines`` from ``text``, keeping every row.

    Adds ``n_lines`` (original line count) and ``n_removed`` (lines removed). The remaining lines keep their order and
    exact content, regardless of text length. A page that is all boilerplate becomes empty. Null text stays null and
    has zero lines.
    """
    by_host = find_boilerplate_lines(
        pages, host_col, ratio, min_pages, spare_copies
    ).groupBy("host")
    boilerplate_keys = by_host.agg(
        F.sort_array(F.collect_list("line_key")).alias("keys")
    )
    joined = lookup_join(
        wrap_row(pages, host=pages[host_col]), boilerplate_keys, "host", "left"
    )

    def is_content(line: Column) -> Column:
        return ~let(_hash_line(line), lambda key: _sorted_contains(F.col("keys"), key))

    joined = joined.withColumn("lines", F.split("row.text", "\n")).withColumn(
        "content", F.filter("lines", is_content)
    )
    n_lines = F.zeroifnull(F.array_size("lines"))
    n_kept = F.zeroifnull(F.array_size("content"))
    return unwrap_row(
        joined,
        text=F.array_join("content", "\n"),
        n_lines=n_lines,
        n_removed=n_lines - n_kept,
    )


def _find_frequent_keys(
    pages: DataFrame, keys: Column, host_totals: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Find keys that pass the ``ratio`` and ``min_pages`` thresholds per host. ``keys`` must be distinct per page."""
    page_keys = pages.select("host", F.explode_outer(keys).alias("key")).filter(
        "key IS NOT NULL"
    )
    key_counts = (
        page_keys.groupBy("host", "key")
        .agg(F.count("*").alias("n_pages"))
        .filter(f"n_pages >= {min_pages}")
    )
    return skew_join(key_counts, host_totals, "host").filter(
        F.col("n_pages") / F.col("host_pages") > ratio
    )


def _shingle_minhashes() -> Column:
    """Build a bottom-k MinHash sketch of three-word shingles. Similar texts share most hashes (Broder 1997)."""

    def hash_shingles(words: Column) -> Column:
        return F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )

    words = F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")
    return F.array_distinct(
        F.slice(F.sort_array(let(words, hash_shingles)), 1, _SAMPLED_PHRASES)
    )


def _hash_line(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Binary search an ascending array for ``value``, avoiding an O(page lines * boilerplate lines) cost per page."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.pow(2, bit).cast("int")
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(
        F.log2(F.array_size(sorted_array)).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.coalesce(
        F.get(sorted_array, F.aggregate(bits, F.lit(0), advance)) == value, F.lit(False)
    )
