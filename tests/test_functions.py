"""Unit tests for column expressions, using hand-picked inputs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from grantgraph.functions import identifiers, json, mentions, numbers, parsing, text
from grantgraph.ingest.current import conform_to_schema
from grantgraph.schemas import DATE, INT, LONG, STRING, build_struct
from tests.odd_tables import EDGE_CASE_TEXTS


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="STRING"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_parse_integer_is_strict(apply):
    cases = {
        "12": 12,
        "-012.00": -12,
        "12.5": None,
        "12.": None,
        "$1,200": None,
        " 1": None,
        "1\n": None,
        "+1": None,
    }
    cases |= {"١٢": None, str(2**63 - 1): 2**63 - 1, str(2**63): None, None: None}
    assert apply(parsing.parse_integer, cases) == list(cases.values())
    assert apply(lambda value: parsing.parse_integer(value, INT), [str(2**31)]) == [
        None
    ]


def test_parse_date_accepts_only_valid_dates_in_us_or_iso_format(apply):
    cases = {
        "7/1/1999": date(1999, 7, 1),
        "02/29/2020": date(2020, 2, 29),
        "1900-01-01": date(1900, 1, 1),
    }
    cases |= dict.fromkeys(
        [
            "2/30/1999",
            "2020-7-1",
            "7/1/99",
            "2020-07-01T00",
            " 2020-07-01",
            "2020",
            "0000-01-01",
        ]
    )
    assert apply(parsing.parse_date, cases) == list(cases.values())


def test_null_markers_require_exact_match(apply):
    assert apply(
        parsing.null_if_missing, ["", "NA", "N/A", "NULL", "None", "na", " NA"]
    ) == [None] * 5 + ["na", " NA"]


def test_parses_investigator_ids(apply):
    raw_ids = [
        "12 (contact); 34;",
        "007;7; x;1 2;\t3",
        "1(contact)2",
        "9" * 19,
        "",
        None,
    ]
    assert apply(parsing.investigator_ids, raw_ids) == [
        [12, 34],
        [7],
        [12],
        [],
        [],
        None,
    ]


def test_annotatable_requires_non_blank_text_of_at_least_ten_characters(apply):
    cases = {
        "x" * 9: False,
        "x" + " " * 9: True,
        " \n\x1f\xa0" * 3: False,
        "🧬" * 9: False,
        None: False,
    }
    assert apply(text.annotatable, cases) == list(cases.values())


def test_strip_matches_python_strip(apply):
    values = [f"{chr(code)}x {chr(code)}" for code in range(0x3100)]
    assert apply(text.strip, values) == [value.strip() for value in values]


def test_text_escaping_and_newline_handling(apply):
    assert apply(text.escape_text, [" it's\r\n", "a\\b", "  ", None]) == [
        r"it\'s\r\n",
        "a\\b",
        "",
        None,
    ]
    assert apply(text.escape_newlines, [" it's\r\n"]) == [" it's\r\\n"]
    assert apply(text.flatten_newlines, EDGE_CASE_TEXTS) == [
        t.replace("\r", " ").replace("\n", " ") for t in EDGE_CASE_TEXTS
    ]


def test_surface_key_normalizes_case_and_punctuation_but_preserves_accents(apply):
    assert apply(text.surface_key, ["IL-6", " É. coli² ", "+/-", "a_b"]) == [
        "il 6",
        "é coli²",
        "",
        "a b",
    ]


def test_node_id_propagates_null(apply):
    assert apply(
        lambda _: identifiers.node_id(identifiers.PATENT, "value"), ["RE1", None]
    ) == ["google.patent:USRE1", None]


def test_overlap_removal_ignores_already_dropped_spans(apply):
    overlapping_spans = [(start, start + 2) for start in range(301)]
    actual = apply(
        mentions.without_overlaps,
        [overlapping_spans, []],
        "ARRAY<STRUCT<start: INT, end: INT>>",
    )
    assert [[tuple(span) for span in spans] for spans in actual] == [
        overlapping_spans[::2],
        [],
    ]


def test_json_parsing_requires_single_complete_document(apply):
    valid = ['{"a": [1]}', " [] ", "3"]
    invalid = ['{"a": [1]', '{"a": 1} x', "{}{}", "{},{}", "{}]", "{'a': 1}", "", None]
    assert (
        apply(
            lambda value: json.parse_json_document(value).isNotNull(), valid + invalid
        )
        == [True] * 3 + [False] * 8
    )


def test_exact_ratio_exceeds_double_precision(spark):
    n = 10**11
    assert n / (n + 1) == (n + 1) / (n + 2)
    smaller = numbers.exact_ratio(f"{n}", f"{n + 1}")
    greater = numbers.exact_ratio(f"{n + 1}", f"{n + 2}")
    equal = numbers.exact_ratio("1", "3") == numbers.exact_ratio("7", "21")
    assert tuple(spark.range(1).select(smaller < greater, equal).first()) == (
        True,
        True,
    )


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert spark.range(1).select(
        parsing.utc_date(F.timestamp_seconds(F.lit(-1)))
    ).first()[0] == date(1969, 12, 31)


def test_conform_to_schema_parses_casts_and_adds_missing_columns(spark):
    df = spark.createDataFrame([("12.0", 3, "extra")], "a STRING, b INT, c STRING")
    conformed_df = conform_to_schema(df, build_struct(b=STRING, a=LONG, d=DATE))
    assert (conformed_df.dtypes, tuple(conformed_df.first())) == (
        [("b", "string"), ("a", "bigint"), ("d", "date")],
        ("3", 12, None),
    )
