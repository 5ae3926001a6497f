"""Strict parsers for string columns. Invalid values become null instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from grantgraph.schemas import DATE, BOOLEAN, INT, LONG, STRING

# Strings that represent a missing value in export files.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "None")

INTEGER_PATTERN = r"\A-?[0-9]+(\.0+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def null_if_missing(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match one of the missing-value ``markers`` with null."""
    return F.when(~text.isin(*markers), text)


def parse_integer(text: Column, kind: DataType = LONG) -> Column:
    """Parse ASCII digits with an optional minus sign and an optional all-zero fraction, as in ``12.0``."""
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(INTEGER_PATTERN), digits.try_cast(kind))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast(DATE))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in M/D/YYYY or YYYY-MM-DD format."""
    mdy_pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
    ymd_text = F.regexp_replace(text, mdy_pattern, "$3-$1-$2")
    return F.when(text.rlike(mdy_pattern), ymd_text.try_cast(DATE)).otherwise(
        parse_iso_date(text)
    )


def parse_as(text: Column, kind: DataType) -> Column:
    """Parse a string as the given scalar type."""
    if kind == STRING:
        return text
    if kind in (INT, LONG):
        return parse_integer(text, kind)
    if kind == DATE:
        return parse_date(text)
    if kind == BOOLEAN:
        return F.when(text.isin("true", "false"), text == "true")
    return text.try_cast(kind)


def investigator_ids(pi_ids: Column | str) -> Column:
    """The distinct numeric ids in a list such as ``12 (contact); 34;``. Other pieces are ignored."""
    cleaned_ids = F.replace(pi_ids, F.lit("(contact)"), F.lit(""))
    ids = F.regexp_extract_all(
        cleaned_ids, F.lit(r"(?:\A|;) *+([0-9]{1,18}) *+(?=;|\z)"), 1
    )
    return F.array_distinct(ids.cast(ArrayType(LONG)))


def parse_investigator_names(pi_names: Column | str) -> Column:
    """Parse a list such as ``DOE, JO (contact); ROE, AL`` into ``FIRST LAST`` names. Malformed entries are ignored."""
    entries = F.split(F.replace(pi_names, F.lit("(contact)"), F.lit("")), ";")
    name_parts = F.transform(
        entries,
        lambda entry: F.transform(F.split(entry, ","), lambda part: F.trim(part)),
    )
    valid_names = F.filter(
        name_parts, lambda name: (F.size(name) == 2) & ~F.array_contains(name, "")
    )
    return F.transform(valid_names, lambda name: F.concat_ws(" ", name[1], name[0]))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast(INT))
