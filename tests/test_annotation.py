"""Tests for broadcast and join-based mention detection and its derived outputs."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantgraph.annotation.lexicon import normalize_curies
from grantgraph.annotation.records import project_texts, extract_record_terms
from grantgraph.annotation.scanner import FormScanner
from grantgraph.annotation.tagger import Tagger
from grantgraph.functions.text import GAP_PATTERN, TOKEN, surface_key
from grantgraph.plans import annotation
from grantgraph.plans.sql import build_sql
from grantgraph.plans.warehouse import Warehouse
from grantgraph.schemas import ANNOTATION
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, connect_duckdb, table

FIELDS = ["text", "start", "end", "surface_key"]
WORDS = [
    "a",
    "B",
    "ab",
    "É",
    "β²",
    "𝛼",
    "İ",
    "ΟΣ",
    "試",
    "a\u0870",
    "\u2c2f",
    "\U00010570",
    "\U00031350",
]
SEPARATORS = [" ", "-", ". ", "\r\n", "🧬", "́", "\x00", "\xa0_"]

phrases = st.lists(st.sampled_from(WORDS + SEPARATORS), max_size=40).map("".join)
forms = st.lists(st.sampled_from(WORDS), min_size=1, max_size=4).map(
    lambda words: brute_force.normalize_key(" ".join(words))
)


@given(
    st.sets(forms, max_size=12), st.lists(st.none() | phrases | st.text(), max_size=6)
)
@settings(deadline=None, max_examples=300, database=None)
def test_scanner_matches_brute_force(keys, texts):
    scanner = FormScanner(
        pa.table({"surface_key": pa.array(sorted(keys), pa.string())})
    )
    actual = scanner.mentions(pa.array(["skipped a", *texts], pa.string())[1:], FIELDS)
    assert actual.to_pylist() == [brute_force.mentions(text, keys) for text in texts]


@pytest.mark.parametrize("broadcast_rows", [1000, 2], ids=["broadcast", "join"])
def test_broadcast_and_join_tagging_match_brute_force(spark, broadcast_rows):
    rng = random.Random(1)
    keys = {
        brute_force.normalize_key(" ".join(rng.choices(WORDS, k=rng.randint(2, 4))))
        for _ in range(150)
    } | {"a a", "ab"}
    texts = [None, "", "?!", "a " * 1001, "a" + "." * 5000 + "a", "?" * 300 + "ab"]
    texts += [
        "".join(rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(n))
        for n in (1, 9, 63, 64, 65, 130, 700)
    ]
    rows = [(index or None, text, texts[-index]) for index, text in enumerate(texts)]

    tagger = Tagger(
        spark.createDataFrame([(key,) for key in keys], "surface_key STRING"),
        broadcast_rows,
    )
    assert (tagger.broadcast is None) == (broadcast_rows < len(keys))
    tagged_df = tagger.tag(
        spark.createDataFrame(rows, "id INT, one STRING, two STRING"),
        ["one", "two"],
        FIELDS,
    )
    assert_rows(
        tagged_df,
        [
            (
                row_id,
                brute_force.mentions(text_a, keys),
                brute_force.mentions(text_b, keys),
            )
            for row_id, text_a, text_b in rows
        ],
    )


def test_spark_tokenization_and_lowercasing_match_python_for_all_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        " ".join(characters[start : start + 4096])
        for start in range(0, len(characters), 4096)
    ]
    joined_tokens = F.concat_ws(
        "", F.regexp_extract_all("text", F.lit(rf"\G{GAP_PATTERN}({TOKEN})"))
    )
    actual_df = table(spark, "n, text", enumerate(texts)).select(
        "n", surface_key("text"), joined_tokens
    )
    alphanumerics = [
        [character for character in text if character.isalnum()] for text in texts
    ]
    expected = [
        (n, " ".join(chars).lower(), "".join(chars))
        for n, chars in enumerate(alphanumerics)
    ]
    assert_rows(actual_df.toDF("n", "key", "bare"), expected)


def test_project_texts_match_sql_for_skewed_applications(spark, odd_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    warehouse = Warehouse(spark, odd_dir)
    assert_matches_sql(
        project_texts(warehouse.projects, warehouse.abstracts, task_rows=3),
        odd_dir,
        "project_texts",
    )


def test_record_terms_use_last_mention_name_and_skip_unmatched_mentions(spark):
    def make_mention(*terms):
        return ("text", 0, 4, [(term, 1.0) for term in terms])

    title = [
        make_mention(("MESH", "D1", "early"), ("HGNC", "2", "second best")),
        make_mention(),
    ]
    abstract = [
        make_mention(("Mesh", "D1", "late")),
        ("text", 5, 9, None),
        make_mention(("UP", "P1", "other")),
    ]
    annotations_df = spark.createDataFrame(
        [(1, 1, title, abstract), (2, 1, None, [])], ANNOTATION
    )
    assert_rows(
        extract_record_terms(annotations_df),
        [(1, 1, "mesh:D1", "late"), (1, 1, "up:P1", "other"), (2, 1, None, None)],
    )


def test_normalizes_curies(spark):
    prefix_rows = [("chebi", "chebi", "CHEBI:"), ("up", "uniprot", None)]
    prefixes_df = spark.createDataFrame(
        prefix_rows, "synonym STRING, prefix STRING, embedded_prefix STRING"
    )
    cases = {
        "chebi:CHEBI:15": "chebi:15",
        "chebi:15": "chebi:15",
        "chebi:chebi:15": "chebi:chebi:15",
    }
    cases |= {
        "chebi:CHEBI:CHEBI:1": "chebi:CHEBI:1",
        "UP:P01": "uniprot:P01",
        "nosuch:1": None,
        "up": None,
        None: None,
    }
    raw_df = spark.createDataFrame([(curie,) for curie in cases], "raw STRING")
    assert_rows(normalize_curies(raw_df, "raw", prefixes_df), cases.items())


def test_lexicon_update_impact_reports_added_and_removed_links(spark, data_dir):
    conn = connect_duckdb(data_dir)
    new_links = set(conn.sql(build_sql("application_entities")).fetchall())
    conn.sql("CREATE TABLE old_lexicon AS FROM lexicon WHERE lower(db) <> 'prox'")
    conn.sql("CREATE OR REPLACE VIEW lexicon AS FROM old_lexicon")
    old_links = set(conn.sql(build_sql("application_entities")).fetchall())
    assert old_links - new_links and new_links - old_links
    expected = [
        (*link, "added" if link in new_links else "removed")
        for link in old_links ^ new_links
    ]
    assert_rows(annotation.lexicon_update_impact(spark, data_dir), expected)
