"""Test spelling variant grouping against a brute-force all-pairs comparison. Misspellings are intentional test data."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from grantgraph.llm import single_edits
from grantgraph.llm.jobs import spelling_variants
from grantgraph.llm.spelling import group_spelling_variants, extract_word_occurrences
from grantgraph.llm.sql import SPELLING_VARIANTS
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    connect_sample_database,
    with_colliding_columns,
)


def is_one_edit(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other, strict=True)) == 1
    shorter, longer = sorted((word, other), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_variants(counts: dict[str, int], dominance: int) -> list[tuple]:
    neighbours = {
        word: sorted(
            (-n, other) for other, n in counts.items() if is_one_edit(word, other)
        )
        for word in counts
    }
    forms = {
        word: ranked[0][1]
        for word, ranked in neighbours.items()
        if ranked and -ranked[0][0] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def make_word_occurrences(spark, counts: dict):
    return make_df(
        spark, "word string", ((word,) for word in Counter(counts).elements())
    )


@pytest.mark.parametrize("tile_words", [2, 64])
def test_variants_match_brute_force_on_dense_vocabulary(spark, tile_words):
    """A small alphabet produces repeated letters, ties and long chains; the CJK words overflow an unsplittable block."""
    rng = random.Random(1)
    words = {"".join(rng.choices("abé🧬", k=rng.randint(0, 7))) for _ in range(900)}
    words |= {f"ab{chr(0x4E00 + n)}ab" for n in range(150)}
    counts = {word: rng.choice([1, 1, 2, 4, 8, 16, 32]) for word in sorted(words)}
    occurrences = with_colliding_columns(
        make_word_occurrences(spark, counts | {None: 9})
    )
    actual = group_spelling_variants(
        occurrences, min_length=0, min_count=1, dominance=2, tile_words=tile_words
    )
    assert actual.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert_rows(actual, brute_force_variants(counts, 2))


def test_handles_thresholds_ties_chains_and_very_long_words(spark):
    long_word = "ab" * 150_000
    counts = {
        "colours": 125,
        "colour": 25,
        "collur": 5,
        "abcdex": 25,
        "abcdey": 25,
        "abcdez": 5,
        "abcde": 900,
    }
    counts |= {
        "rarely": 4,
        "rarels": 24,
        "rarelo": 5,
        long_word: 25,
        long_word[:777] + long_word[778:]: 5,
    }
    expected = [
        ("colours", None, "colours", 125, 1, None),
        ("colour", "colours", "colours", 25, 2, 125),
        ("collur", "colour", "colours", 5, 1, 25),
        *((word, None, word, 25, 2, None) for word in ("abcdex", "abcdey")),
        ("abcdez", "abcdex", "abcdex", 5, 2, 25),
        *(
            (word, None, word, counts[word], 1, None)
            for word in ("rarels", "rarelo", long_word)
        ),
        (long_word[:777] + long_word[778:], long_word, long_word, 5, 1, 25),
    ]
    assert_rows(group_spelling_variants(make_word_occurrences(spark, counts)), expected)


def test_blocking_avoids_all_pairs_comparison_for_words_with_shared_affixes(spark):
    words = [
        f"international{''.join(middle)}ization"
        for middle in product("abcdefgh", repeat=4)
    ]
    vocabulary = make_df(spark, "word string, n long", ((word, 1) for word in words))
    tiles = single_edits._build_tiles(
        single_edits._build_candidate_blocks(vocabulary, "64"), "64"
    )
    assert (
        tiles.agg(F.expr("sum(size(left) * size(right))")).first()[0]
        < len(words) ** 2 / 10
    )
    assert collect_sorted_rows(
        single_edits.find_single_edit_neighbours(vocabulary), "n_near"
    ) == [(4 * 7,)] * len(words)


def test_extracts_alphabetic_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLES écoles,short Strasse1straße"),
        (1, "repeated"),
        (1, "repeated"),
        (None, "without"),
    ]
    docs = with_colliding_columns(
        make_documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 2)])
    )
    expected = [
        "Écoles",
        "écoles",
        "strasse",
        "straße",
        "repeated",
        "repeated",
        "without",
        "é" * 70,
    ]
    assert_rows(extract_word_occurrences(docs).select("word"), zip(expected))


def test_handles_empty_input_and_rejects_dominance_that_allows_cycles(spark):
    empty_df = extract_word_occurrences(make_documents(spark, []))
    assert group_spelling_variants(empty_df).count() == 0
    with pytest.raises(ValueError, match="circle"):
        group_spelling_variants(empty_df, dominance=1)


def test_variants_match_reference_sql_on_sample_corpus(spark, small_dir):
    expected = (
        connect_sample_database(small_dir).sql(SPELLING_VARIANTS).to_arrow_table()
    )
    assert expected["form"].null_count < len(expected)
    assert_rows(spelling_variants(spark, small_dir), expected)
