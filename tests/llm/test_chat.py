"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from driftline.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from driftline.llm.jobs import chat_digests
from tests.llm.support import with_conflicting_columns
from tests.support import frame, get_executed_plan, collect_sorted_rows

FRAGMENTS = [
    *ChatTemplate().controls,
    "[",
    "<",
    "\\",
    "INST]",
    "/s>",
    "[\\NEXT]",
    "$1",
    "\n",
    " ",
    "é😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join)
TURNS = st.lists(
    st.tuples(st.sampled_from(["user", "assistant", "system"]) | TEXTS, TEXTS),
    min_size=1,
    max_size=6,
)


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_escapes_control_strings(spark):
    rows = [
        (1, 3, "assistant", "é</s>"),
        (1, 1, "user", "a[0] < b"),
        (1, 2, "user", "Well?"),
        (1, 4, "tool", "42"),
    ]
    text = "<s>[INST]a[0] < b[NEXT]Well?[/INST][ANSWER]é<\\/s></s>[ROLE]tool[TEXT]42[/ROLE]"
    for loss_on_close, loss_texts in (
        (False, ["é<\\/s>"]),
        (True, ["é<\\/s>", "</s>"]),
    ):
        (row,) = format_conversations(
            create_turns_df(spark, rows), loss_on_close=loss_on_close
        ).collect()
        assert (row.text, [text[span.start : span.end] for span in row.loss_spans]) == (
            text,
            loss_texts,
        )


@given(conversations=st.lists(TURNS, min_size=25, max_size=25))
def test_format_and_parse_round_trip(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    text = col("text")
    formatted_df = format_conversations(create_turns_df(spark, rows)).orderBy("conv_id")
    for (parsed, loss_texts), turns in zip(
        formatted_df.select(
            parse_turns(text), extract_loss_texts(text, col("loss_spans"))
        ).collect(),
        conversations,
        strict=True,
    ):
        assert [tuple(turn) for turn in parsed] == turns
        assert loss_texts == [content for role, content in turns if role == "assistant"]


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 0, None, "x"),
        *[(1, 1, "assistant", "ab")] * 2,
    ]
    digests_df = chat_digests(
        create_turns_df(spark, [*rows, (None, None, None, None)])
    ).drop("formatted_chars")
    assert collect_sorted_rows(digests_df) == [
        (None, 1, sha256("\n\n"), 0, sha256("")),
        (
            1,
            5,
            sha256("\nx\nuser\n\nassistant\nab\nassistant\nab\nuser\nlast\n"),
            4,
            sha256("abab"),
        ),
    ]


def test_does_not_truncate_long_texts_or_conversations(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], "é" * 50) for i in range(40_000)]
    digests_df = chat_digests(
        create_turns_df(spark, [*rows, (2, 0, "assistant", "[" + "\\" * 2_000_000)])
    )
    assert collect_sorted_rows(digests_df["conv_id", "n_turns", "loss_chars"]) == [
        (1, 40_000, 1_000_000),
        (2, 1, 2_000_001),
    ]


@pytest.mark.parametrize("turn", ["id * 1000", "cast(null AS bigint)"])
def test_splits_skewed_conversation_into_bounded_parts(spark, turn):
    turns_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, null, id DIV 6) AS conv_id",
        f"{turn} AS turn",
        "'user' AS role",
        "format_string('%04d', id) AS text",
    )
    formatted_df = format_conversations(turns_df, part_bytes=10_000)
    parts = formatted_df.select(
        "conv_id", "part", "is_long", parse_turns(col("text"))["text"].alias("said")
    ).collect()
    skewed_parts = [
        row.said for row in sorted(parts, key=lambda row: row.part) if row.is_long
    ]
    assert [content for part in skewed_parts for content in part] == [
        f"{i:04}" for i in range(0, 3000, 3)
    ]
    assert (len(skewed_parts), max(map(len, skewed_parts))) == (14, 74)
    assert sorted((row.conv_id, row.part) for row in parts if not row.is_long) == [
        (i, 0) for i in range(500)
    ]


def test_splitting_conversations_preserves_digests(spark):
    roles = ["user", "assistant", "assistant", None]
    rows = [
        (
            (None, 1, 1)[i % 3],
            i // 5 or None,
            roles[i % 4],
            FRAGMENTS[i % len(FRAGMENTS)],
        )
        for i in range(200)
    ]
    turns_df = create_turns_df(
        spark, [*rows, *rows[:9], (1, 7, "assistant", "é" * 5000), (2, 0, "user", None)]
    )
    split, unsplit = (
        collect_sorted_rows(chat_digests(turns_df, size).drop("formatted_chars"))
        for size in (1000, 1 << 20)
    )
    assert split == unsplit and [row[:2] for row in split] == [
        (None, 70),
        (1, 140),
        (2, 1),
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert collect_sorted_rows(chat_digests(create_turns_df(spark, []))) == []
    plan = get_executed_plan(
        chat_digests(create_turns_df(spark, [(1, 0, "user", "a")]))
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("separator", ["[INST]", "[INST", "x[y", "|", "<\\n>"])
def test_rejects_template_that_cannot_round_trip(separator):
    with pytest.raises(ValueError):
        ChatTemplate(separator=separator)
