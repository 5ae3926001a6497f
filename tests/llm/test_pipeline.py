"""Test each stage of the corpus pipeline on the output of the previous stage."""

import random
from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from grantgraph.operators.lineage import store
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_df, generate_prose, with_colliding_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "karo mite karo."


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build input rows: IDs 0-89 are clean except for a footer, 100-101 duplicate them, and 200-202 have no detectable language."""
    rng = random.Random(1)
    texts = {
        doc_id: generate_prose(
            rng, 80, ("ka ro mi te lu", "zy xo vu qe ph")[doc_id % 2]
        )
        for doc_id in range(90)
    }
    texts[4] = generate_prose(rng, 50_000, "ka ro mi te lu")
    rows = [
        (doc_id, f"{text}\n{FOOTER}", ("aa", "bb")[doc_id % 2], "abc"[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    rows += [
        (100, texts[0], None, "a"),
        (101, texts[1] + " zyxo", "bb", None),
        (None, "karo lute", "aa", "a"),
        rows[3],
    ]
    rows += [(200, None, "aa", "a"), (201, "", "aa", "b"), (202, "1 2 3", None, None)]
    return [(*row, None) for row in rows]


@pytest.fixture(scope="module")
def outputs(spark, rows) -> dict:
    docs = with_colliding_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    outputs = {}
    for name, stage in STAGES:
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, "unused"))
        assert name == "packing" or docs.dtypes == input_dtypes
        outputs[name] = docs.toArrow()
    return outputs


def ids(output) -> Counter:
    return Counter(output["doc_id"].to_pylist())


def test_language_id_assigns_languages_and_drops_undetectable_texts(rows, outputs):
    assert ids(outputs["language_id"]) == Counter(
        doc_id for doc_id, *_ in rows if doc_id is None or doc_id < 200
    )
    assert (100, "aa") in collect_sorted_rows(outputs["language_id"], "doc_id", "lang")


def test_line_dedup_removes_footer_and_updates_char_counts(outputs):
    assert ids(outputs["line_dedup"]) == ids(outputs["language_id"])
    assert all(
        "\n" not in text and len(text) == n > 0
        for text, n in collect_sorted_rows(outputs["line_dedup"], "text", "n_chars")
    )


def test_near_dedup_removes_only_duplicates(outputs):
    assert ids(outputs["line_dedup"]) - ids(outputs["near_duplicates"]) == {
        100: 1,
        101: 1,
    }


def test_mixing_upsamples_small_sources_to_the_cap(outputs):
    before = ids(outputs["near_duplicates"])
    after = ids(outputs["mixing"])
    assert all(after[doc_id] == 3 * before[doc_id] for doc_id in range(0, 90, 3))
    assert set(after) <= set(before) and all(
        after[doc_id] <= 1 for doc_id in range(1, 90, 3)
    )


def test_packing_includes_every_upsampled_copy(outputs):
    packed_doc_ids = [
        doc_id
        for doc_id, start in collect_sorted_rows(outputs["packing"], "doc_id", "start")
        if start == 0
    ]
    assert Counter(packed_doc_ids) == ids(outputs["mixing"])


def test_upsampled_copies_have_distinct_epochs_and_sequences(outputs):
    pieces = collect_sorted_rows(
        outputs["packing"], "doc_id", "start", "sequence_id", "epoch"
    )
    assert len({piece[:3] for piece in pieces}) == len(pieces)
    assert sorted(
        epoch for doc_id, start, _, epoch in pieces if (doc_id, start) == (0, 0)
    ) == [0, 1, 2]


def test_dedup_keeps_one_intact_document_per_cluster_and_removes_footer(spark):
    rng, rows = random.Random(2), []

    def generate_text() -> str:
        return "\n".join(generate_prose(rng, 40) for _ in range(5))

    def make_variant(original: str, n: int) -> str:
        words = original.split(" ")
        return (
            " ".join([*words[: n * 5], f"edit{n}", *words[n * 5 :]]) if n else original
        )

    originals = {source: generate_text() for source in ("six", "exact", "near")}
    for source, n_copies in zip(originals, (6, 33, 33), strict=True):
        copies = [
            make_variant(originals[source], n * (source == "near"))
            for n in range(n_copies)
        ]
        rows += [
            (text, source)
            for text in [*copies, *(generate_text() for _ in range(100 - n_copies))]
        ]
    rows_with_footer = (
        (doc_id, f"{text}\n{FOOTER}", "aa", source, 0)
        for doc_id, (text, source) in enumerate(rows)
    )
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows_with_footer)
    for _, stage in STAGES[1:3]:
        docs = store(stage(spark, docs, "unused"))
    assert sorted(collect_sorted_rows(docs, "text", "source")) == sorted(
        {row for row in rows if "edit" not in row[0]}
    )


def test_handles_empty_corpus_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path), f"{tmp_path}/work").count() == 0
    monkeypatch.setattr("corpus_pipeline.STAGES", [(name, None) for name, _ in STAGES])
    assert "sequence_id" in run(spark, str(tmp_path), f"{tmp_path}/work").columns
