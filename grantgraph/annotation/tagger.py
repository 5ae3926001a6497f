"""Dictionary tagging of text columns.

A small lexicon is broadcast, and texts are tagged map-side without a shuffle.
A larger one stays distributed and is joined to candidate phrases from the texts. Both strategies use the same
character table for tokenization and produce the same mentions.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from grantgraph.annotation import scanner
from grantgraph.annotation.phrase_join import tag_by_join
from grantgraph.operators.lineage import cached, store
from grantgraph.operators.skew import BROADCAST_ROWS, can_broadcast, ensure_parallelism
from grantgraph.schemas import INT, STRING, build_struct
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(scanner.__name__)


class Tagger:
    """Matches texts against ``forms``, a table with one row per ``surface_key``.

    Matching is leftmost-longest and resumes after each match, so mentions never overlap. Case and the
    separators between tokens are ignored.
    """

    def __init__(self, forms: DataFrame, broadcast_rows: int = BROADCAST_ROWS):
        with cached(forms):
            if can_broadcast(forms, broadcast_rows):
                self.forms = forms
                self.broadcast = forms.sparkSession.sparkContext.broadcast(
                    forms.toArrow()
                )
            else:
                self.forms, self.broadcast = store(forms), None

    def tag(
        self, df: DataFrame, text_cols: Sequence[str], fields: Sequence[str]
    ) -> DataFrame:
        """Replace each column in ``text_cols`` with its mentions. The other columns must uniquely identify a row.

        The arrays are ordered by start offset and never null. A mention is a struct of ``fields``, chosen from
        the columns of the forms table, the original ``text``, and ``start`` and ``end``, which are zero-based,
        end-exclusive code point offsets.
        """
        keys = [name for name in df.columns if name not in text_cols]
        df = ensure_parallelism(df, *keys)
        if self.broadcast is None:
            return tag_by_join(df, keys, text_cols, self.forms, fields)
        broadcast_forms = self.broadcast

        def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mentions = [
                    scanner.get_cached_scanner(broadcast_forms).mentions(
                        batch[name], fields
                    )
                    for name in text_cols
                ]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(keys).columns, *mentions], [*keys, *text_cols]
                )

        available_fields = build_struct(
            build_struct(text=STRING, start=INT, end=INT), self.forms.schema
        )
        mentions_type = ArrayType(
            StructType([available_fields[name] for name in fields])
        )
        schema = build_struct(
            **{name: df.schema[name].dataType for name in keys},
            **dict.fromkeys(text_cols, mentions_type)
        )
        return df.mapInArrow(tag_batches, schema)
