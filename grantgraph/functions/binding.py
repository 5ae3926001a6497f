"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may inline an aliased column into a lambda, where it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]
