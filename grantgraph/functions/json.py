"""JSON parsing that detects malformed documents and converts individual invalid fields to null.

Documents are parsed one nesting level at a time with every value read as a string, so type mismatches cannot occur.
For duplicate keys the last value wins. Spark returns the same text for the string ``"[1]"`` and the array ``[1]``, so
every string in a document is first prefixed with a marker. The functions below accept and return these marked values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from grantgraph.functions.binding import let
from grantgraph.functions.parsing import parse_as, parse_iso_date
from grantgraph.schemas import DATE, INT, LONG, STRING, texts

_STRING_MARKER = "$"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_document(text: Column | str) -> Column:
    """Return the marked value if ``text`` is exactly one complete JSON value, otherwise null.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed as the first
    element of an array whose second element must be an unmarked sentinel string, which the input cannot produce.
    """

    def extract_single_value(values: Column) -> Column:
        is_single_value = (F.array_size(values) == 2) & (F.get(values, 1) == "end")
        return F.when(is_single_value, F.coalesce(F.get(values, 0), F.lit("null")))

    marked = F.regexp_replace(text, _STRING_PATTERN, rf'"\{_STRING_MARKER}$1')
    return let(
        F.from_json(
            F.concat(F.lit("["), marked, F.lit(',"end"]')),
            ArrayType(STRING),
            _STRICT_JSON_OPTIONS,
        ),
        extract_single_value,
    )


def json_fields(value: Column, field_names: Sequence[str]) -> Column:
    """Extract ``field_names`` from a JSON object as a struct, or return null if the value is not an object."""
    marked_schema = texts(*(_STRING_MARKER + name for name in field_names))
    return let(
        value,
        lambda x: F.when(
            x.startswith("{"), F.from_json(x, marked_schema).cast(texts(*field_names))
        ),
    )


def json_keys(value: Column) -> Column:
    """Return the keys of a JSON object, or null if the value is not an object."""
    return F.transform(F.json_object_keys(value), _strip_marker)


def json_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null if the value is not an array."""
    return let(
        value, lambda x: F.when(x.startswith("["), F.from_json(x, ArrayType(STRING)))
    )


def json_value(value: Column, data_type: DataType) -> Column:
    """Convert a value to ``data_type``, or null. Unlike a cast, this never truncates or stringifies a container."""
    if isinstance(data_type, StructType):

        def convert_fields(fields: Column) -> Column:
            return F.when(
                fields.isNotNull(),
                F.struct(*(json_value(fields[f.name], f.dataType) for f in data_type)),
            )

        return let(json_fields(value, data_type.names), convert_fields).cast(data_type)
    if isinstance(data_type, ArrayType):
        return F.transform(
            json_elements(value),
            lambda element: json_value(element, data_type.elementType),
        )

    string = F.when(value.startswith(_STRING_MARKER), _strip_marker(value))
    if data_type == DATE:
        return parse_iso_date(string)
    if data_type in (INT, LONG):
        number = value.try_cast("decimal(38, 18)")
        return F.when(number % 1 == 0, number.try_cast(data_type)).otherwise(
            parse_as(string, data_type)
        )
    return parse_as(string.when(value.rlike(r"\A[^{\[]"), value), data_type)


def _strip_marker(string: Column) -> Column:
    return string.substr(2, 2**31 - 2)
