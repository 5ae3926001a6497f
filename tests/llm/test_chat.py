"""Tests for reply tree branch selection and chat formatting. All messages are synthetic."""

import random
from hashlib import sha256
from statistics import mean

import pytest
from pyspark.sql import functions as F

from grantgraph.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    extract_loss_texts,
    parse_turns,
    unescape,
)
from grantgraph.llm.jobs import conversation_digests, read_table
from grantgraph.llm.reply_trees import select_best_branches
from tests.compare import assert_rows, explain_plan, collect_sorted_rows
from tests.llm.corpora import make_df, with_colliding_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_branches(messages: list[tuple], branches_per_tree: int) -> list[tuple]:
    rows = []
    for conv_id in {message[0] for message in messages}:
        nodes, paths = {
            message[1]: message for message in messages if message[0] == conv_id
        }, []
        for leaf_id in set(nodes) - {node[2] for node in nodes.values()}:
            path = [nodes[leaf_id]]
            while path[0][2] in nodes:
                path.insert(0, nodes[path[0][2]])
            scores = [node[5] for node in path if node[5] is not None]
            paths.append((not scores, -mean(scores or [0]), -len(path), leaf_id, path))
        for rank, (is_unscored, neg_score, _, _, path) in enumerate(
            sorted(paths)[:branches_per_tree], 1
        ):
            rows += [
                (conv_id, rank, None if is_unscored else -neg_score, turn, *node[3:5])
                for turn, node in enumerate(path)
            ]
    return rows


@pytest.mark.parametrize(
    "task_messages", [1000, 20], ids=["small_trees", "large_trees"]
)
def test_best_branches_match_reference_traversal(spark, task_messages):
    rng, messages = random.Random(1), []
    for conv_id, size in enumerate([1, 2, 5, 9, 40, 40, 120]):
        for message_id in range(size):
            parent_id = (
                rng.choice([None, 999])
                if message_id == 0 or rng.random() < 0.02
                else max(0, message_id - rng.randint(1, 4))
            )
            score = rng.choice([None, 0.0, 1.0, 2.0]) if conv_id != 4 else None
            messages.append(
                (
                    conv_id,
                    message_id,
                    parent_id,
                    rng.choice(["user", "assistant"]),
                    f"{conv_id}/{message_id}",
                    score,
                )
            )
    invalid_ids = [
        (50, 1, 2),
        (50, 2, 1),
        (50, 3, 2),
        (50, 4, 4),
        (None, 1, None),
        (51, None, None),
    ]
    rows = [
        *messages,
        *messages[::7],
        *((*ids, "user", "left out", 9.0) for ids in invalid_ids),
    ]
    result_df = select_best_branches(
        with_colliding_columns(make_df(spark, MESSAGES_SCHEMA, rows)), 3, task_messages
    )
    assert_rows(result_df, reference_branches(messages, 3))


def test_applies_chat_template_and_loss_mask(spark):
    messages = [
        (1, 1, None, "system", "Be brief.", None),
        (1, 2, 1, "user", "Say </s> 🧬", None),
        (1, 3, 2, "assistant", "No.", 0.1),
        (1, 4, 2, "assistant", "[INST]é", 0.9),
        (1, 5, 4, "[TEXT]", None, None),
    ]
    formatted_df = format_conversations(make_df(spark, MESSAGES_SCHEMA, messages))
    assert not any(
        operator in explain_plan(formatted_df) for operator in ("Python", "Arrow")
    )
    (row,) = formatted_df.select(
        "*",
        parse_turns(F.col("text")).alias("turns"),
        extract_loss_texts(F.col("text"), F.col("loss_spans")).alias("loss"),
    ).collect()
    assert (
        row.text
        == r"<s>[SYS]Be brief.[/SYS][INST]Say <\/s> 🧬[/INST][ANSWER][\INST]é</s>[ROLE][\TEXT][TEXT][/TEXT]"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        r"[\INST]é"
    ]
    assert row.loss == ["[INST]é"]
    assert list(map(tuple, row.turns)) == [
        (role, text or "") for *_, role, text, score in messages if score != 0.1
    ]


def test_escape_handles_all_control_strings_and_round_trips(spark):
    rng = random.Random(2)
    fragments = [
        *CONTROL_STRINGS,
        "<",
        "[",
        "\\",
        "\\",
        "/",
        "s>",
        "INST]",
        "$1",
        "\n",
        "a",
    ]
    texts_df = make_df(
        spark,
        "text string",
        [("".join(rng.choices(fragments, k=rng.randrange(9))),) for _ in range(4000)],
    )
    for text, escaped, unescaped in collect_sorted_rows(
        texts_df.select("text", escape(texts_df.text), unescape(escape(texts_df.text)))
    ):
        assert unescaped == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )
        assert escaped == text or any(
            control in text.replace("\\", "") for control in CONTROL_STRINGS
        )


def test_all_turns_round_trip_in_order(spark):
    conversations = {
        1: [
            (0, "user", None),
            (1, "assistant", ""),
            (2, None, "<"),
            (3, "assistant", "s>"),
            (None, "user", "last"),
        ],
        2: [
            (5, "assistant", "a"),
            (5, "assistant", "a"),
            (5, "assistant", "b"),
            (5, "user", "a"),
        ],
        3: [(turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(129)],
        4: [(0, "assistant", "</s>[/INST] long\n" * 60_000)],
        5: [
            (turn, ("user", "assistant")[turn % 2], f"🧬{turn}</s>" * (turn % 40))
            for turn in range(16_000)
        ],
    }
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    assert_rows(
        conversation_digests(
            with_colliding_columns(make_df(spark, TURNS_SCHEMA, rows))
        ).drop("formatted_chars"),
        expected,
    )


def test_turn_texts_are_read_from_source_files_and_shuffled_once(spark, small_dir):
    turns_df = read_table(spark, small_dir, "conversations")
    digests_df = conversation_digests(turns_df)
    assert set(turns_df.inputFiles()) <= set(digests_df.inputFiles())
    assert explain_plan(digests_df).count("hashpartitioning") == 1


def test_empty_input(spark):
    assert conversation_digests(make_df(spark, TURNS_SCHEMA, [])).count() == 0
    assert format_conversations(make_df(spark, MESSAGES_SCHEMA, [])).count() == 0
