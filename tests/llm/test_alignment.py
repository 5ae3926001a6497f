"""Tests for token alignment, checked against the underlying tokenizers and a brute-force comparison of byte ranges."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grantgraph.llm.alignment import (
    align_tokens,
    coalesce_intervals,
    count_id_pairs,
    score_links,
)
from grantgraph.llm.jobs import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    default_tokenizer,
    token_alignments,
)
from grantgraph.llm.tokens import encoder_factory
from tests.compare import assert_rows, explain_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    connect_sample_database,
    with_colliding_columns,
)

FRAGMENTS = [
    *" \n\t\r\xa0▁.,é試🧬7\x00",
    " ",
    "  ",
    "word",
    "'s",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    return default_tokenizer(BYTE_TOKENIZER), default_tokenizer(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizers(files) -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(files[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=files[1])


@pytest.fixture(scope="module")
def encoders(files) -> list:
    return [encoder_factory(file)() for file in files]


def overlaps(a_offsets: list[int], b_offsets: list[int]) -> list[tuple[int, int]]:
    """Return the index pairs of tokens whose byte ranges overlap."""
    token_indices = (
        [i for i, span in enumerate(pairwise(offsets)) for _ in range(*span)]
        for offsets in (a_offsets, b_offsets)
    )
    return sorted(set(zip(*token_indices, strict=True)))


def reference_alignment(tokenizers, text: str | None) -> dict:
    byte_tokenizer, sp_tokenizer = tokenizers
    if not text or "▁" in text:
        return {"a_ids": [], "b_ids": [], "groups": "", "links": []}
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text)
    b_sizes = (
        (
            1
            if sp_tokenizer.is_byte(b_id)
            else len(sp_tokenizer.id_to_piece(b_id).replace("▁", " ").encode())
        )
        for b_id in b_ids
    )
    a_ids = a_encoding.ids
    a_offsets = [0, *accumulate(map(len, a_encoding.tokens))]
    b_offsets = [0, *accumulate(b_sizes)]
    a_index, b_index = (
        {offset: i for i, offset in enumerate(offsets)}
        for offsets in (a_offsets, b_offsets)
    )
    groups = (
        "|".join(
            ",".join(map(str, ids[index[start] : index[end]]))
            for ids, index in ((a_ids, a_index), (b_ids, b_index))
        )
        for start, end in pairwise(sorted(a_index.keys() & b_index.keys()))
    )
    return {
        "a_ids": a_ids,
        "b_ids": b_ids,
        "groups": ";".join(groups),
        "links": overlaps(a_offsets, b_offsets),
    }


def reference_scores(tokenizers, rows: list[tuple]) -> list[tuple]:
    alignments = [reference_alignment(tokenizers, text) for _, text in rows]
    id_pairs = [
        [(alignment["a_ids"][a], alignment["b_ids"][b]) for a, b in alignment["links"]]
        for alignment in alignments
    ]
    counts = Counter(pair for pairs in id_pairs for pair in set(pairs))
    max_counts = defaultdict(int)
    expected = []
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    for (doc_id, _), alignment, pairs in zip(rows, alignments, id_pairs, strict=True):
        sizes = (
            len(alignment["a_ids"]),
            len(alignment["b_ids"]),
            alignment["groups"].count("|"),
            len(pairs),
        )
        scores = sum(counts[pair] == max_counts[pair[0]] for pair in pairs), sum(
            counts[pair] for pair in pairs
        )
        expected.append(
            (
                doc_id,
                *sizes,
                *scores,
                alignment["groups"]
                and hashlib.sha256(alignment["groups"].encode()).hexdigest(),
            )
        )
    return expected


@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
@settings(deadline=None, database=None)
def test_coalesce_intervals_finds_all_overlaps_and_shared_boundaries(
    a_boundaries, b_boundaries
):
    a = [0, *sorted(a_boundaries), 30]
    b = [0, *sorted(b_boundaries), 30]
    result = coalesce_intervals(np.array(a), np.array(b))
    assert list(zip(result.a_linked, result.b_linked, strict=True)) == overlaps(a, b)
    assert (
        [a[i] for i in result.a_firsts]
        == [b[i] for i in result.b_firsts]
        == sorted(set(a) & set(b))
    )


@given(
    st.lists(
        st.text(min_size=1)
        | st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=300, database=None)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, encoders, texts):
    texts = [text for text in texts if "▁" not in text]
    for encoder, ids_key in zip(encoders, ("a_ids", "b_ids"), strict=True):
        ids, lengths = encoder.encode(
            pa.array([f" {text}" for text in texts], pa.string())
        )
        expected = [reference_alignment(tokenizers, text)[ids_key] for text in texts]
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_edge_case_and_long_texts_match_reference_alignment(spark, files, tokenizers):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a▁b",
        generate_prose(rng, 90_000),
        *("".join(rng.choices(FRAGMENTS, k=6)) for _ in range(80)),
    ]
    aligned_df = align_tokens(
        with_colliding_columns(make_documents(spark, enumerate(texts))).coalesce(2),
        *files,
    )
    assert "Exchange" not in explain_plan(aligned_df)
    actual = aligned_df.toArrow().sort_by("doc_id").to_pylist()
    for row, text in zip(actual, texts, strict=True):
        expected, row["links"] = reference_alignment(tokenizers, text), [
            (link["a"], link["b"]) for link in row["links"]
        ]
        assert {name: row[name] for name in expected} == expected
        pair_counts = Counter(
            (row["a_ids"][a], row["b_ids"][b]) for a, b in row["links"]
        )
        assert {
            (pair["a_id"], pair["b_id"]): pair["n_links"] for pair in row["id_pairs"]
        } == pair_counts


def test_pairs_are_counted_once_per_row_and_all_ties_are_marked_best(
    spark, files, tokenizers
):
    rows = [
        (1, "the the cat"),
        (1, "the the cat"),
        (None, "the 2024"),
        (2, None),
        (3, "▁"),
    ]
    aligned_df = align_tokens(
        make_documents(spark, rows).coalesce(1), *files, details=["id_pairs"]
    )
    scored_df = score_links(
        with_colliding_columns(aligned_df).selectExpr("*", "7 AS row_id")
    )
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    assert_rows(
        scored_df.select(*columns),
        [row[:-1] for row in reference_scores(tokenizers, rows)],
    )
    (year_token_id,) = tokenizers[0].encode(" 2024").ids
    assert_rows(
        count_id_pairs(aligned_df)
        .filter(f"a_id = {year_token_id}")
        .select("n_documents", "is_best"),
        [(1, True)] * 4,
    )


def test_accepts_empty_input_and_rejects_unknown_detail(spark, files):
    assert score_links(align_tokens(make_documents(spark, []), *files)).count() == 0
    with pytest.raises(ValueError, match="offsets"):
        align_tokens(make_documents(spark, []), *files, details=["offsets"])


def test_sample_corpus_matches_reference_scores(spark, small_dir, tokenizers):
    rows = (
        connect_sample_database(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert_rows(token_alignments(spark, small_dir), reference_scores(tokenizers, rows))
