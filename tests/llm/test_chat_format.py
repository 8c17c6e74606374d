"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
import re
from dataclasses import astuple
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, lit

from terraloom.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
    compute_round_trip_stats,
)
from tests.building import get_executed_plan, make_df
from tests.comparing import as_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    by_id,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "<|sep|>", "<|end|>"),
    ChatTemplate("$1", "é🙂", "[.*]"),
]


def figures(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_digest, len(loss_text), loss_digest


def assert_round_trip(turns, rows: list[tuple]) -> None:
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is not None,
            row[1],
            row[2] or "",
            row[3] or "",
        ),
    )
    expected = {
        conv_id: figures([(role or "", text or "") for _, _, role, text in conv_rows])
        for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[0])
    }
    assert {
        row[0]: row[1:5]
        for row in as_tuples(compute_round_trip_stats(format_conversations(turns)))
    } == expected


def test_formats_example_conversation(spark):
    rows = [
        (1, 2, "assistant", r"\### é</turn>"),
        (1, 1, "user", "there"),
        (1, None, "user", "Hi"),
    ]
    text = (
        "### user<text>Hi<text>there</turn>\n### assistant<text>"
        + r"\\#\## é<\/turn>"
        + "</turn>\n"
    )
    assert as_tuples(format_conversations(make_df(spark, rows, TURNS_SCHEMA))) == [
        (1, text, [{"start": 54, "length": 16}], 2)
    ]


@pytest.mark.parametrize("template", TEMPLATES)
def test_round_trips_adversarial_roles_and_texts(spark, template):
    rng, markers = random.Random(2), astuple(template)
    fragments = [
        "\\",
        "\n",
        " ",
        "x",
        "🙂",
        *markers,
        *(part for marker in markers for part in (marker[:1], marker[1:], marker[:-1])),
    ]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", "tool"]
    chats = [
        [(rng.choice([*roles, make_text()]), make_text()) for _ in range(1 + i % 50)]
        for i in range(200)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted = format_conversations(
        make_df(spark, rows[::-1], TURNS_SCHEMA), template, ["assistant", "tool"]
    )
    parsed_columns = {
        "turns": parse_turns("formatted", template),
        "masked": extract_loss_texts("formatted", "loss_spans"),
    }
    for row, chat in zip(
        by_id(formatted.withColumns(parsed_columns), "conv_id"), chats, strict=True
    ):
        n_messages = len(list(groupby(role for role, _ in chat)))
        span_texts = (
            row["formatted"][span["start"] :][: span["length"]]
            for span in row["loss_spans"]
        )
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == chat
        assert [row["formatted"].count(marker) for marker in markers] == [
            n_messages,
            len(chat),
            row["n_messages"],
        ]
        assert row["masked"] == [
            text for role, text in chat if role in ("assistant", "tool")
        ]
        assert row["masked"] == [
            re.sub(r"(?s)\\(.)", r"\1", text) for text in span_texts
        ]


def test_round_trips_edge_case_rows(spark):
    rows = [
        (i % 3 or None, i % 2 or None, "assistant", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT] * 2)
    ]
    rows += [
        (7, 0, None, None),
        (8, 0, "user", "nothing to learn"),
        (9, 0, "b", "tie"),
        (9, 0, "a", "tie"),
    ]
    rows += [
        (10, i, "user" if i % 7 < 2 else "assistant", f"turn {i}")
        for i in range(30_000)
    ]
    turns = with_conflicting_columns(make_df(spark, rows, TURNS_SCHEMA)).repartition(3)
    assert_round_trip(
        turns.withColumns(
            dict.fromkeys(["formatted", "turns", "messages"], lit("mine"))
        ),
        rows,
    )


def test_sample_data_round_trips_with_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    assert_round_trip(turns, as_tuples(turns))
    plan = get_executed_plan(compute_round_trip_stats(format_conversations(turns)))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_invalid_utf8_does_not_shift_loss_mask(spark):
    truncated_rows = [(1, 0, "user", b"\xf0\x9f"), (1, 1, "assistant", b"ok")]
    binary_df = make_df(
        spark, truncated_rows, TURNS_SCHEMA.replace("t string", "t binary")
    )
    rows = [(1, 0, "user", "\N{REPLACEMENT CHARACTER}"), (1, 1, "assistant", "ok")]
    assert_round_trip(binary_df.withColumn("text", col("text").cast("string")), rows)


def test_composite_key_splits_conversation_into_windows(spark):
    turns = make_df(
        spark, [(1, i, "user", "x") for i in range(5)], TURNS_SCHEMA
    ).withColumn("window", expr("turn div 2"))
    windows = compute_round_trip_stats(
        format_conversations(turns, key=["conv_id", "window"])
    )
    assert sorted(as_tuples(windows.select("conv_id", "window", "n_turns"))) == [
        (1, 0, 2),
        (1, 1, 2),
        (1, 2, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_round_trip_stats(
            format_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "marks",
    [("<", "ab", "cd"), ("a\\", "bc", "de"), ("##", "ab", "cd"), ("ab", "ab", "cd")],
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError, match="ontrol string"):
        ChatTemplate(*marks)
