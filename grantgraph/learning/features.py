"""Feature preparation shared by the models: project word extraction and the train/holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.annotation.records import filter_non_null_text
from grantgraph.functions.text import words
from grantgraph.operators.ranking import first_rows
from grantgraph.operators.skew import ensure_parallelism


def is_held_out() -> Column:
    """Return a predicate that holds out a fifth of core projects, based on the last digit of the project number.

    Renewals reuse their text, so splitting by application would leak training data into the holdout set.
    """
    return F.expr("right(core_project_num, 1) IN ('0', '5')")


def get_first_abstracts(abstracts: DataFrame) -> DataFrame:
    """Return the first abstract of each application."""
    texts = filter_non_null_text(abstracts, "abstract_text", "load_order")
    return first_rows(texts, ["application_id"], ["load_order"]).drop("load_order")


def get_first_records(
    projects: DataFrame, abstracts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the title, first abstract (if any) and ``extra_cols`` of each application that has a title."""
    titles = filter_non_null_text(projects, "project_title", *extra_cols)
    return titles.join(get_first_abstracts(abstracts), "application_id", "left")


def with_words(texts: DataFrame, *keys: str) -> DataFrame:
    """Replace ``project_title`` and ``abstract_text`` with their distinct lower-cased ``words``."""
    distinct_words = F.array_distinct(
        words(F.concat_ws(" ", "project_title", "abstract_text"))
    )
    return (
        ensure_parallelism(texts, *keys)
        .withColumn("words", distinct_words)
        .drop("project_title", "abstract_text")
    )
