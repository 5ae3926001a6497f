"""Shared column expressions and helpers for passing input columns through operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def wrap_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``temp_cols`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unwrap_row(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns from ``row``. Each of ``results`` replaces a column of the same name or is appended."""
    names = df.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in results else name: df["row"][name]
        for name in names
    }
    return df.select(
        *(column.alias(name) for name, column in (input_cols | results).items())
    )
