"""Document-level text statistics, computed with array functions and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.functions.binding import let
from grantgraph.llm.columns import WHITE_SPACE, WORD_PATTERN, null_to_empty, split_words

REPEAT_WINDOW = 8
SYMBOL = r"[#*$%&|<>]"
SENTENCE_ENDS = ".!?…\"'”»。！？"

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "with"),
    *(
        "der",
        "die",
        "und",
        "den",
        "von",
        "zu",
        "das",
        "mit",
        "sich",
        "ist",
        "nicht",
        "ein",
    ),
    *("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "pour"),
    *("el", "y", "los", "del", "se", "las", "por", "para", "con", "una", "no"),
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts for each input row. All counts are 0 for null or empty text.

    ``n_words``, ``n_distinct_words``, ``n_function_words`` (distinct), ``word_chars`` (code points in words),
    ``n_letters``, ``n_capitals``, ``n_symbols``, ``n_lines`` (lines containing a word), ``n_dup_lines`` (duplicates
    of an earlier line), ``n_ended_lines`` (lines with terminal punctuation) and ``n_repeat_words`` (words covered by
    a repeated 8-gram, including its first occurrence).
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select("doc_id", null_to_empty("text").alias("text")).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    # Strip ASCII lowercase letters and spaces: they make up most of the text and no regex count needs them.
    stripped_text = F.col("rest")
    tokenized = tokenized.withColumns(
        {
            "word_chars": F.length(F.concat_ws("", words)),
            "rest": F.regexp_replace(text, "[a-z ]+", ""),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.regexp_count(stripped_text, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_function_words": F.size(
            F.array_intersect(words, F.lit(list(FUNCTION_WORDS)))
        ),
        "n_letters": F.col("word_chars")
        - F.regexp_count(stripped_text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": F.regexp_count(stripped_text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(F.filter(lines, _has_sentence_ending)),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _has_sentence_ending(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(WHITE_SPACE)), F.lit(1)).isin(*SENTENCE_ENDS)


def _count_words_in_repeats(words: Column) -> Column:
    """Count words in repeated windows, compared by 64-bit hash. Most texts have no repeats and skip the sort."""
    window_hashes = F.transform(words, lambda word: F.xxhash64(word))
    width = 1
    while width < REPEAT_WINDOW:
        shift = min(width, REPEAT_WINDOW - width)
        window_hashes = _extend_window_hashes(window_hashes, shift)
        width = width + shift

    def count_words(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(_repeated_positions(hashes), _count_covered_words)
        )

    return let(window_hashes, count_words)


def _extend_window_hashes(window_hashes: Column, shift: int) -> Column:
    """Combine each window's hash with that of the window starting ``shift`` words later."""

    def hash_pairs(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, shift + 1, F.size(hashes)),
            lambda x, i: F.xxhash64(hashes[i], x),
        )

    return let(window_hashes, hash_pairs)


def _repeated_positions(values: Column) -> Column:
    """Return the positions of all values that occur more than once, in ascending order."""

    def keep_duplicates(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda x, i: x.value.isin(
                F.get(entries, i - 1).value, F.get(entries, i + 1).value
            ),
        )

    by_value = F.sort_array(
        F.transform(
            values, lambda value, i: F.struct(value.alias("value"), i.alias("position"))
        )
    )
    return F.sort_array(let(by_value, keep_duplicates)["position"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, truncating each at the next to avoid double counting."""
    lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)
