"""Test that quotes link replies to their parents and are stripped. All messages are synthetic."""

import random
import runpy
import sys

from shelfrank import cli
from shelfrank.llm.quotations import format_conversations
from tests.llm.corpus import prose

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def quote_lines(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def conversations(spark, rows, **kwargs):
    messages_df = spark.createDataFrame(rows, MESSAGE_SCHEMA).selectExpr(
        "*", "1 AS message", "2 AS part"
    )
    return (
        format_conversations(messages_df, **kwargs).orderBy("conv_id", "part").collect()
    )


def test_separates_interleaved_threads(spark):
    texts = [
        "How do I bake bread\nwithout yeast?\n\nThanks!",
        "Which flour suits pasta?",
        "On Monday, Sam wrote:\r\n> how do I bake\r\n>   bread without  yeast?\r\n\r\nUse soda.",
        ">Which flour suits pasta?\nSemolina.\n```\n>>> 1 + 1\n```",
        "> > without yeast?\n> Use soda.\nHow much?\n>> Which flour suits pasta?\nNo idea.",
        "> Nobody here said this.\n> How late.\nTrue, 2 > 1.",
        "How late.",
    ]
    rows = [(1, turn, f"r{turn}", text) for turn, text in enumerate(texts)]

    threaded_conv, other_conv = conversations(
        spark, [*rows, (2, 9, "a", "> Use soda.\nNo.")], template="%s: %s|"
    )

    assert [tuple(message) for message in threaded_conv.messages] == [
        (0, "r0", None, 0, texts[0]),
        (2, "r2", 0, 1, "Use soda."),
        (4, "r4", 2, 2, "How much?\nNo idea."),
        (1, "r1", None, 0, texts[1]),
        (3, "r3", 1, 1, "Semolina.\n```\n>>> 1 + 1\n```"),
        (5, "r5", None, 0, "True, 2 > 1."),
        (6, "r6", None, 0, "How late."),
    ]
    assert (
        threaded_conv.n_messages,
        threaded_conv.n_replies,
        threaded_conv.n_unlinked,
    ) == (7, 3, 1)
    assert (other_conv.text, other_conv.n_unlinked) == ("a: No.|", 1)


def test_reconstructs_random_reply_trees_and_splits_long_conversations(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, n_messages in enumerate([150, 1, 7, 20]):
        raw_texts, thread_positions = [], []
        for turn in range(n_messages):
            body = (
                prose(1000 * conv_id + turn, rng.randint(5, 60), line_words=20)
                + f" {turn}"
            )
            parent = (
                rng.choice([None, rng.randrange(turn), *[turn - 1] * 8])
                if turn
                else None
            )
            thread, depth = (turn, -1) if parent is None else thread_positions[parent]
            raw_texts.append(
                body
                if parent is None
                else f"{body}\n\n{quote_lines(raw_texts[parent])}"
            )
            thread_positions.append((thread, depth + 1))
            rows.append((conv_id, turn, "user", raw_texts[turn]))
            expected.append((conv_id, thread, (turn, "user", parent, depth + 1, body)))

    parts = conversations(spark, rows, max_messages=64)

    assert [part.n_messages for part in parts] == [64, 64, 22, 1, 7, 20]
    expected_messages = [message for _, _, message in sorted(expected)]
    assert [
        tuple(message) for part in parts for message in part.messages
    ] == expected_messages


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000, line_words=10)
    rows = [
        (None, None, None, None),
        (None, 2, "b", "> hello\nhi"),
        (None, 1, "a", "hello"),
    ] * 2
    rows += [
        (1, 0, "a", long_text),
        (1, 1, "b", quote_lines(long_text)),
        (1, 2, "c", "tie"),
        (1, 2, "c", ""),
    ]

    null_id_conv, other_conv = conversations(spark, rows)

    assert [tuple(message) for message in null_id_conv.messages] == [
        (1, "a", None, 0, "hello"),
        (2, "b", 1, 1, "hi"),
        (None, "unknown", None, 0, ""),
    ]
    assert [
        (message.reply_to, message.text) for message in other_conv.messages[:2]
    ] == [(None, long_text), (0, "")]
    assert sorted(message.text for message in other_conv.messages[2:]) == ["", "tie"]


def test_empty_input_returns_empty_result(spark):
    assert conversations(spark, []) == []


def test_cli_formats_all_conversations(spark, monkeypatch, small_shop, output_dir):
    argv = [
        "llm",
        "formatted_conversations",
        "--data-dir",
        small_shop,
        "--result",
        output_dir,
    ]
    monkeypatch.setattr(sys, "argv", argv)
    monkeypatch.setattr(cli, "start_session", lambda name: spark)

    runpy.run_module("shelfrank.llm", run_name="__main__")

    parts = spark.read.parquet(output_dir).orderBy("conv_id").collect()
    actual = [
        (part.conv_id, m.turn, m.role, m.text) for part in parts for m in part.messages
    ]
    assert actual == sorted(
        spark.read.parquet(f"{small_shop}/conversations.parquet").collect()
    )
