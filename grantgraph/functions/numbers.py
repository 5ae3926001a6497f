"""Decimal arithmetic on counts, for cases where floating-point error could break ties incorrectly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(numerator: str, denominator: str) -> Column:
    """Return a sort key for the ratio of two SQL expressions below 10^12. Only equal fractions get equal keys."""
    return F.expr(
        f"CAST({numerator} AS DECIMAL(38, 25)) / CAST({denominator} AS DECIMAL(13, 0))"
    )
