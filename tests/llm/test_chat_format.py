"""Tests for chat formatting. All conversations are synthetic."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from marketlens.llm.chat_format import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from marketlens.llm.queries import chat_round_trip
from tests.llm.support import EDGE_CASE_TEXTS, sha256, read_table_rows
from tests.support import assert_same_rows, final_plan, make_df, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digests(rows):
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(assistant_text), sha256(
            assistant_text
        )


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [(1, 3, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "user", "b</s>")]
    rows += [(1, 4, "assistant", "d"), (1, 5, "user", None)]
    ((_, formatted, segments),) = collect_rows(
        format_conversations(make_df(spark, TURN_SCHEMA, rows))
    )

    assert formatted == (
        "<s>user[SEP]a[NEXT]b<\\/s></s><s>assistant[SEP]c[NEXT]d</s><s>user[SEP]</s>"
    )
    assert [segment.text for segment in segments if segment.loss] == ["c", "d"]


def test_merges_blocks_of_any_length_and_position(spark):
    rows = [
        (length, turn, "user" if turn < length else "assistant", "x")
        for length in range(1, 70)
        for turn in range(2 * length)
    ]
    expected = []
    for length in range(1, 70):
        block_text = "[NEXT]".join("x" * length)
        expected.append(
            (length, f"<s>user[SEP]{block_text}</s><s>assistant[SEP]{block_text}</s>")
        )
    assert_same_rows(
        format_conversations(make_df(spark, TURN_SCHEMA, rows)).drop("segments"),
        expected,
    )


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"<[\\\\\\$1 ",
    ]
    rng = random.Random(1)
    texts = [("".join(rng.choices(fragments, k=8)),) for _ in range(2000)]
    escaped_df = make_df(spark, "text string", texts).withColumn(
        "escaped", escape(F.col("text"))
    )
    for text, escaped, restored in collect_rows(
        escaped_df.select("*", unescape(F.col("escaped")))
    ):
        assert restored == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *CONTROL_STRINGS,
        "</s>[INST] ok [/INST]",
        "<",
        "/s>",
        "\\",
        "<\\/s>",
    ]
    roles = ["user", "assistant", "assistant", "", None, "[SEP]assistant", "a</s>"]
    rows = [
        tuple(map(rng.choice, ([None, *range(30)], [None, *range(6)], roles, texts)))
        for _ in range(400)
    ]
    rows += rows[:20] + [(99, 0, "assistant", "long " * 300_000)]
    turns = make_df(spark, TURN_SCHEMA, rows).withColumns(
        {"turns": F.lit(1), "formatted": F.lit(2)}
    )
    assert_same_rows(
        chat_round_trip(turns).drop("formatted_chars"), list(expected_digests(rows))
    )


def test_formats_long_conversation_with_and_without_splitting(spark):
    roles = random.Random(3).choices(["user", "assistant"], k=40_000)
    rows = [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    ((formatted,),) = collect_rows(
        format_conversations(make_df(spark, TURN_SCHEMA, rows)), "formatted"
    )
    assert formatted.count("</s>") == len(list(groupby(roles)))

    parts = format_conversations(
        make_df(spark, TURN_SCHEMA, rows), turns_per_part=1000
    ).orderBy("part")
    parsed_parts = collect_rows(parts.select(parse_turns(F.col("formatted"))))
    assert len(parsed_parts) == 40
    assert [tuple(turn) for (part,) in parsed_parts for turn in part] == [
        row[2:] for row in rows
    ]


def test_formats_conversations_table_with_one_shuffle_and_no_python_udfs(
    spark, small_dir
):
    result = chat_round_trip(spark.read.parquet(f"{small_dir}/conversations.parquet"))
    rows = read_table_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    plan = final_plan(result)

    assert_same_rows(result.drop("formatted_chars"), list(expected_digests(rows)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(make_df(spark, TURN_SCHEMA, [])).isEmpty()
