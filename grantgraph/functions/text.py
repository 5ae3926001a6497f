"""Text tokenization, normalization and escaping."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_token_char_class() -> str:
    """Build a Java regex character class matching the characters that Python considers alphanumeric.

    Text is tokenized in both runtimes, and they use different Unicode versions. Ranges are grouped under an
    enclosing range, so each character is tested against only a few of them.
    """
    is_alnum = np.char.isalnum(np.arange(0x110000, dtype="<u4").view("<U1"))
    is_alnum[:0x80] = False
    bounds = (
        np.flatnonzero(np.diff(is_alnum, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )

    def format_span(ranges: list[list[int]]) -> str:
        return rf"\x{{{ranges[0][0]:x}}}-\x{{{ranges[-1][1] - 1:x}}}"

    groups = (bounds[start : start + 32] for start in range(0, len(bounds), 32))
    non_ascii = "".join(
        f"[{format_span(group)}&&[{''.join(format_span([r]) for r in group)}]]"
        for group in groups
    )
    return f"[a-zA-Z0-9[{format_span(bounds)}&&[{non_ascii}]]]"


# A token is a run of Unicode letters and numbers; a gap is the text between two tokens.
_TOKEN_CHARACTER = _build_token_char_class()
TOKEN = f"{_TOKEN_CHARACTER}++"
GAP_PATTERN = f"[^{_TOKEN_CHARACTER}]*+"
# Unicode whitespace and the four ASCII separator control characters. Spark's trim() only removes U+0020.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

MIN_ABSTRACT_CHARS = 10


def tokens(text: Column | str) -> Column:
    """Tokenize text, preserving case."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def surface_key(text: Column | str) -> Column:
    """Build a match key of lower-cased tokens joined by single spaces, so ``IL-6`` and ``il 6`` compare equal."""
    return F.lower(F.concat_ws(" ", tokens(text)))


def words(text: Column | str) -> Column:
    """Lower-case the text, then tokenize it."""
    return tokens(F.lower(text))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_replace(
        text,
        rf"\A[{_WHITESPACE_CHARS}]++|(?<![{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]++\z",
        "",
    )


def annotatable(text: Column, min_chars: int = MIN_ABSTRACT_CHARS) -> Column:
    """Check that an abstract is not blank and has at least ``min_chars`` characters untrimmed. Never returns null."""
    return (
        text.isNotNull()
        & (F.length(text) >= min_chars)
        & text.rlike(f"[^{_WHITESPACE_CHARS}]")
    )


def flatten_newlines(text: Column | str) -> Column:
    """Replace each line feed and each carriage return with one space."""
    return F.translate(text, "\n\r", "  ")


def escape_newlines(text: Column | str) -> Column:
    """Escape each line feed as a backslash followed by ``n``."""
    return F.replace(text, F.lit("\n"), F.lit(r"\n"))


def escape_text(text: Column | str) -> Column:
    """Backslash-escape line breaks and apostrophes, then strip. Escaping first preserves trailing line breaks."""
    single_line = F.replace(escape_newlines(text), F.lit("\r"), F.lit(r"\r"))
    return strip(F.replace(single_line, F.lit("'"), F.lit(r"\'")))


def normalize_name(name: Column | str) -> Column:
    """Upper-case and trim a name and collapse repeated spaces. Return null if the result is empty."""
    return F.nullif(F.upper(F.trim(F.regexp_replace(name, " +", " "))), F.lit(""))
