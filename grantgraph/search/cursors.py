"""Keyset pagination: a cursor identifies a position in a sorted result by the sort keys of the preceding row.

Selecting the rows after a cursor is a filter that can be pushed down to the scan, so page cost does not depend on
depth and earlier rows are never sorted. Large offsets use the same filter after seeking to a row just before them.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.operators.ranking import top_rows

# The cursor before the first row.
START_CURSOR = "*"
# Offsets up to this size are handled by the heap-based top-N selection, without seeking.
NEAR_ROWS = 10_000

# Target the pivot at this fraction of the remaining gap, so sampling error rarely causes an overshoot.
_AIM = 0.95
_MOST_MISSES = 30
_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class SortKey:
    """A sort column and direction. Nulls sort last in both directions."""

    name: str
    descending: bool = False

    def __str__(self) -> str:
        return f"{self.name} {'desc' if self.descending else 'asc'}"


@dataclass(frozen=True)
class Cursor:
    """The position after the first ``n_passed`` rows in ``order``. ``keys`` holds the last row's sort keys as JSON."""

    order: Sequence[SortKey]
    n_passed: int = 0
    keys: str | None = None

    @classmethod
    def parse(cls, text: str, order: Sequence[SortKey]) -> "Cursor":
        """Parse ``START_CURSOR`` or a cursor produced by ``encode_cursor`` for the same sort order."""
        if text == START_CURSOR:
            return cls(order)
        match json.loads(text):
            case {"order": cursor_order, "n_passed": int(n_passed), "keys": dict(keys)}:
                if cursor_order == list(map(str, order)) and list(
                    keys
                ) == _sort_key_names(order):
                    return cls(order, n_passed, json.dumps(keys))
        raise ValueError("The cursor is not from a search with this order")

    def ahead(self, df: DataFrame) -> Column:
        """Build a predicate that is true for rows after this cursor, and false or null otherwise."""
        if self.keys is None:
            return F.lit(True)
        cursor_keys = json.loads(self.keys)
        is_after = F.lit(False)
        values = F.from_json(F.lit(self.keys), df.select(*cursor_keys).schema, _JSON)
        for key in reversed(self.order):
            column, value = F.col(key.name), values[key.name]
            if cursor_keys[key.name] is None:
                is_after = column.isNull() & is_after
            else:
                key_is_after = column < value if key.descending else column > value
                is_after = (
                    key_is_after | column.isNull() | ((column == value) & is_after)
                )
        return is_after

    def moved_towards(
        self, df: DataFrame, position: int, near_rows: int = NEAR_ROWS
    ) -> "Cursor | None":
        """Seek to a cursor at most ``near_rows`` before ``position``. Return ``None`` if the seek runs out of rows.

        Uses selection by sampling (Floyd and Rivest 1975). Each iteration samples the remaining rows, picks a pivot
        just before the target and counts the rows up to it. It reads only the sort keys and closes most of the gap.
        """
        cursor, n_retries = self, 0
        while (gap := position - cursor.n_passed) > near_rows:
            remaining = df.filter(cursor.ahead(df)).select(*_sort_key_names(self.order))
            sample = remaining.filter(
                F.pmod(F.xxhash64(F.lit(gap + n_retries), *remaining.columns), gap)
                < near_rows
            )
            ranked = top_rows(
                sample, [], to_sort_columns(self.order), max(1, int(_AIM * near_rows))
            )
            (pivot,) = ranked.select(
                F.to_json(F.max_by(_sort_key_struct(self.order), "rank"), _JSON)
            ).first()
            n_rows, n_after = remaining.select(
                F.count("*"),
                F.count_if(Cursor(self.order, keys=pivot).ahead(remaining)),
            ).first()
            if n_rows <= gap:
                return None
            if 0 < n_rows - n_after <= gap:
                cursor = Cursor(self.order, cursor.n_passed + n_rows - n_after, pivot)
                n_retries = 0
            elif (n_retries := n_retries + 1) > _MOST_MISSES:
                raise ValueError("The order leaves too many ties to page through")
        return cursor


def to_sort_columns(order: Sequence[SortKey]) -> list[Column]:
    """Convert sort keys to Spark sort expressions."""
    return [
        (F.desc_nulls_last if key.descending else F.asc_nulls_last)(key.name)
        for key in order
    ]


def encode_cursor(order: Sequence[SortKey]) -> Column:
    """Encode the cursor after each row as JSON that a client can send back. Requires a ``position`` column."""
    fields = {
        "order": F.lit(list(map(str, order))),
        "n_passed": F.col("position") + 1,
        "keys": _sort_key_struct(order),
    }
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())), _JSON
    )


def _sort_key_names(order: Sequence[SortKey]) -> list[str]:
    return list(dict.fromkeys(key.name for key in order))


def _sort_key_struct(order: Sequence[SortKey]) -> Column:
    return F.struct(*_sort_key_names(order))
