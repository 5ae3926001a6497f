"""Extract typed values from JSON that has been parsed once into a VARIANT.

Results match ``functions.json`` without re-parsing any text. The VARIANT parser rejects objects with duplicate keys
and very large documents, which only ``functions.json`` can read.

These functions accept and return SQL strings: a schema has dozens of fields, and building each field's expression
through the Column API takes longer than running it.
"""

import uuid

from pyspark.sql.types import ArrayType, DataType, StructType

from grantgraph.functions.parsing import INTEGER_PATTERN, ISO_DATE_PATTERN
from grantgraph.schemas import DATE, BOOLEAN, INT, LONG, STRING

_END_SENTINEL = uuid.uuid4().hex


def parse_variant_with_sentinel(text: str) -> str:
    """Parse JSON text into a VARIANT array of its value and a sentinel, or null if parsing fails.

    The parser ignores trailing content after the first value. Wrapping the text in an array forces it to read
    through to a random sentinel that the input cannot predict.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def has_sentinel(variant: str) -> str:
    """Check that ``parse_variant_with_sentinel`` parsed exactly one complete value. If so, it is at ``$[0]``."""
    return f"try_variant_get({variant}, '$[1]', 'string') <=> '{_END_SENTINEL}'"


def unpack_variant(variant: str, data_type: DataType) -> str:
    """Unpack a VARIANT into the structure of ``data_type``, with string scalars and VARIANT array elements.

    Values that do not match the structure become null.
    """
    return f"try_variant_get({variant}, '$', '{_get_unpacked_type(data_type)}')"


def extract_typed_fields(variant: str, unpacked: str, schema: StructType) -> list[str]:
    """Convert each field to its schema type, or null, given a VARIANT object and its ``unpack_variant`` result.

    Unlike a cast, this never truncates a number or stringifies a container.
    """
    field_exprs = (
        (f"variant_get({variant}, '$.{field.name}')", f"{unpacked}.{field.name}", field)
        for field in schema
    )
    return [
        f"{_cast_strictly(field_variant, value, field.dataType)} AS {field.name}"
        for field_variant, value, field in field_exprs
    ]


def _cast_strictly(variant: str, value: str, data_type: DataType) -> str:
    """Cast an unpacked value to ``data_type``, or null if it is invalid.

    Checking the VARIANT's JSON type is slow, so it is only done when the unpacked value is ambiguous.
    """
    if isinstance(data_type, StructType):
        return f"if({value} IS NULL, NULL, struct({', '.join(extract_typed_fields(variant, value, data_type))}))"
    if isinstance(data_type, ArrayType):
        elements = f"transform({value}, element -> {unpack_variant('element', data_type.elementType)})"
        return f"zip_with({value}, {elements}, (element, value) -> {_cast_strictly('element', 'value', data_type.elementType)})"

    is_string = f"schema_of_variant({variant}) = 'STRING'"
    type_name = data_type.simpleString()
    if data_type == STRING:
        return f"if((startswith({value}, '{{') OR startswith({value}, '[')) AND NOT {is_string}, NULL, {value})"
    if data_type in (INT, LONG):
        number = f"try_cast({value} AS DECIMAL(38, 18))"
        is_integer = f"{value} RLIKE r'{INTEGER_PATTERN}' OR {number} % 1 <=> 0 AND NOT {is_string}"
        return f"if({is_integer}, try_cast({number} AS {type_name}), NULL)"
    conditions = {
        DATE: f"{value} RLIKE r'{ISO_DATE_PATTERN}'",
        BOOLEAN: f"{value} IN ('true', 'false')",
    }
    return f"if({conditions.get(data_type, 'true')}, try_cast({value} AS {type_name}), NULL)"


def _get_unpacked_type(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ", ".join(
                f"{field.name}: {_get_unpacked_type(field.dataType)}"
                for field in data_type
            )
            + ">"
        )
    return "array<variant>" if isinstance(data_type, ArrayType) else "string"
