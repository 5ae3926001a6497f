"""Expressions over arrays of mentions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK = 64


def all_mentions(title_mentions: Column, abstract_mentions: Column) -> Column:
    """Concatenate a record's title and abstract mentions, in that order. Null arrays are treated as empty."""
    return F.concat(
        F.coalesce(title_mentions, F.array()), F.coalesce(abstract_mentions, F.array())
    )


def top_terms(mentions: Column) -> Column:
    """Return the term of each mention's best match. Mentions without matches are skipped."""
    return F.array_compact(
        F.transform(mentions, lambda mention: F.get(mention["matches"], 0)["term"])
    )


def without_overlaps(spans: Column) -> Column:
    """Remove overlaps from sorted spans, keeping each span that starts at or after the ``end`` of the last one kept.

    A dropped span must not exclude the next one, so this uses a fold instead of comparing adjacent spans.
    Each append copies the array, so the fold runs in chunks to stay cheap for texts with very many spans.
    """

    def make_state(resume_offset: Column, selected_spans: Column) -> Column:
        return F.struct(resume_offset.alias("resume"), selected_spans.alias("kept"))

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        updated_state = make_state(span["end"], F.array_append(acc["kept"], span))
        return F.when(span["start"] >= acc["resume"], updated_state).otherwise(acc)

    def init_state(resume_offset: Column) -> Column:
        return make_state(resume_offset, F.slice(spans, 1, 0))

    def scan_chunk(states: Column, chunk_start: Column) -> Column:
        chunk = F.slice(spans, chunk_start, _SCAN_CHUNK)
        return F.array_append(
            states,
            F.aggregate(
                chunk,
                init_state(F.element_at(states, -1)["resume"]),
                append_if_disjoint,
            ),
        )

    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size(spans), F.lit(1)), F.lit(_SCAN_CHUNK)
    )
    return F.flatten(
        F.aggregate(chunk_starts, F.array(init_state(F.lit(0))), scan_chunk)["kept"]
    )
