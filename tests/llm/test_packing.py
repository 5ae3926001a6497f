"""Test word-level tokenization against the reference tokenizer and verify that packing is lossless."""

import operator
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grantgraph.llm import tokens
from grantgraph.llm.arrays import BATCH_BYTES, configure_arrow_batch_size
from grantgraph.llm.jobs import default_tokenizer, packed_documents
from grantgraph.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins_by_dot_product,
    pack_examples,
)
from grantgraph.llm.tokens import ID, Encoder, splits_at_spaces
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    generate_prose,
    connect_sample_database,
    with_colliding_columns,
)

FRAGMENTS = [
    *" \n\t\r\xa0\x85　\x1c.,é試🧬7",
    " ",
    "\n\n",
    "word",
    "'s",
    "'",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    tokenizer_json = Path(default_tokenizer()).read_text(encoding="utf-8")
    assert splits_at_spaces(tokenizer_json)
    return Encoder(tokenizer_json, by_word=True)


def collect_sequences(pieces: list[dict]) -> list[list[dict]]:
    """Group pieces by sequence in offset order, asserting that they are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            previous["length"] for previous in sequences[piece["sequence_id"]]
        )
        sequences[piece["sequence_id"]].append(piece)
    return list(sequences.values())


@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=400, database=None)
def test_word_level_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert lengths.tolist() == [len(ids_of(text)) for text in texts]
    assert ids.tolist() == [token_id for text in texts for token_id in ids_of(text)]


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 5)
    for text in ("one two three four five six", "six five seven"):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_encodes_full_text_when_tokenizer_does_not_split_at_spaces():
    tokenizer_json = (
        Path(default_tokenizer())
        .with_name("word_bpe_49k.json")
        .read_text(encoding="utf-8")
    )
    assert not splits_at_spaces(tokenizer_json)
    ids, _ = Encoder(tokenizer_json, by_word=False).encode(
        pa.array(["Two  Words", None])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )


def test_dot_product_packing_pairs_complementary_items():
    """Packing by token count alone would put the two largest items together and require three bins."""
    demands = np.array([[6, 1, 1], [4, 1, 1], [3, 1, 8], [3, 1, 8]]).T
    bins = pack_bins_by_dot_product(demands, np.array([10, 4, 9]))
    assert bins.tolist() == [0, 1, 0, 1]


@given(
    st.lists(
        st.tuples(st.integers(1, 64), st.just(1), st.integers(0, 32)),
        min_size=1,
        max_size=40,
    )
)
@settings(deadline=None, database=None)
def test_bin_assignment_matches_naive_greedy_packing(items):
    capacity = (64, 4, 32)
    pending = dict(enumerate(items))
    expected = {}
    while pending:
        remaining, bin_id = capacity, len(set(expected.values()))
        while candidates := [
            i for i, item in pending.items() if all(map(operator.le, item, remaining))
        ]:
            products = [
                sum(
                    a * b / c**2
                    for a, b, c in zip(items[i], remaining, capacity, strict=True)
                )
                for i in candidates
            ]
            best = candidates[products.index(max(products))]
            remaining, expected[best] = (
                tuple(map(operator.sub, remaining, pending.pop(best))),
                bin_id,
            )
    assert (
        dict(enumerate(pack_bins_by_dot_product(np.array(items).T, np.array(capacity))))
        == expected
    )


def test_instruction_packing_respects_limits_and_preserves_token_ids(spark, ids_of):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=48, segments=4, loss_tokens=20)
    rows = [
        (
            doc_id,
            generate_prose(rng, rng.randrange(8)),
            generate_prose(rng, rng.randrange(5)),
        )
        for doc_id in range(300)
    ]
    rows += [
        (300 + i, text, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(rng, 4000)])
    ]
    rows.append((None, "", "no id"))
    examples = with_colliding_columns(
        make_df(spark, "doc_id long, question string, text string", rows)
    ).coalesce(2)
    packed = pack_examples(
        examples,
        default_tokenizer(),
        limits,
        prompt="question",
        end_id=9,
        pool_pieces=100,
    )
    pieces = packed.toArrow().sort_by("start").to_pylist()

    for doc_id, prompt, text in rows:
        doc_pieces, ids = [piece for piece in pieces if piece["doc_id"] == doc_id], [
            *ids_of(prompt),
            *ids_of(text),
            9,
        ]
        assert (
            np.frombuffer(b"".join(piece["ids"] for piece in doc_pieces), ID).tolist()
            == ids
        )
        assert (
            sum(piece["loss_tokens"] for piece in doc_pieces) == len(ids_of(text)) + 1
        )
        assert len(doc_pieces) == 1 or len(ids) > 48 or len(ids_of(text)) >= 20

    assembled = dict(
        collect_sorted_rows(
            assemble_sequences(packed, limits, pad_id=7), "sequence_id", "ids"
        )
    )
    for sequence in collect_sequences(pieces):
        ids = np.frombuffer(b"".join(piece["ids"] for piece in sequence), ID).tolist()
        assert (
            len(ids) <= 48
            and len(sequence) <= 4
            and sum(piece["loss_tokens"] for piece in sequence) <= 20
        )
        padding = [] if len(ids).bit_count() == 1 else [7] * (48 - len(ids))
        assert (
            np.frombuffer(assembled[sequence[0]["sequence_id"]], ID).tolist()
            == ids + padding
        )


def test_packs_entire_sample_corpus_with_low_padding_and_no_shuffle(
    spark, small_dir, ids_of
):
    rows = (
        connect_sample_database(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    ids = {doc_id: np.array([*ids_of(text), 0], ID) for doc_id, text in rows}
    covered = defaultdict(int)
    packed = packed_documents(spark, small_dir)
    assert "Exchange" not in explain_plan(packed)
    pieces = packed.toArrow()
    for doc_id, start, length, checksum, total, *_ in collect_sorted_rows(pieces):
        assert (start, total, checksum) == (
            covered[doc_id],
            len(ids[doc_id]),
            zlib.crc32(ids[doc_id][start : start + length]),
        )
        covered[doc_id] += length
    assert covered == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    sequence_lengths = [
        sum(piece["length"] for piece in sequence)
        for sequence in collect_sequences(pieces.to_pylist())
    ]
    assert max(sequence_lengths) == 1024 and sum(sequence_lengths) > 0.99 * 1024 * len(
        sequence_lengths
    )


def test_handles_duplicate_rows_and_empty_input(spark):
    packed = pack_examples(
        make_documents(spark, [(1, "a"), (1, "a")]).coalesce(1), default_tokenizer()
    )
    assert collect_sorted_rows(
        packed, "doc_id", "start", "length", "sequence_id", "offset"
    ) == [(1, 0, 2, 0, 0), (1, 0, 2, 0, 2)]
    assert pack_examples(make_documents(spark, []), default_tokenizer()).count() == 0


def test_reduces_arrow_batch_size_unless_explicitly_configured(spark, configure):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: 12345})
    configure_arrow_batch_size(spark)
    assert spark.conf.get(config_key) == "12345"
    spark.conf.unset(config_key)
    configure_arrow_batch_size(spark)
    assert spark.conf.get(config_key) == str(BATCH_BYTES)
