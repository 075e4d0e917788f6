"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role share a block and are separated by a delimiter::

    <s>user[SEP]Hello[NEXT]Anyone there?</s><s>assistant[SEP]Yes.</s>

A control string in a text or role is escaped with a backslash after its first character, so
``</s>`` becomes ``<\\/s>``, and escaping that adds a second backslash. Other text is unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_START = "<s>"
ROLE_END = "[SEP]"
NEXT_TURN = "[NEXT]"
BLOCK_END = "</s>"
# Includes markers from other common chat templates, which a tokenizer may also treat as special.
CONTROL_STRINGS = (
    *(BLOCK_START, ROLE_END, NEXT_TURN, BLOCK_END),
    *("[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)

# Each fold step copies the accumulator, so limit the number of turns per fold.
_TURNS_PER_FOLD = 32
_CONTROL_START = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` into ``formatted`` and ``segments`` per conversation.

    Each segment is a ``(text, loss)`` struct, and their texts concatenate to ``formatted``.
    ``loss`` is true for the texts of ``trained_roles`` and false for all other segments.

    Turns are sorted by turn number (nulls last), then role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored.

    Each conversation is collected into a single value and, once sorted, formatted in linear time.
    To distribute very long conversations across tasks, set ``turns_per_part``: each range of that
    many turn numbers then produces its own row, identified by ``part``.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
            for c in ("role", "text")
        ),
    )
    keys = ["conv_id"]
    if turns_per_part:
        turns_df = turns_df.withColumn("part", F.floor(F.col("turn") / turns_per_part))
        keys.append("part")
    grouped_df = turns_df.groupBy(keys).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return grouped_df.select(
        *keys, _build_segments(F.col("turns"), trained_roles).alias("segments")
    ).select(*keys, F.array_join("segments.text", "").alias("formatted"), "segments")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` turns."""

    def parse_block(fields: Column) -> Column:
        role = unescape(F.substr(fields[0], F.lit(len(BLOCK_START) + 1))).alias("role")
        texts = F.split(fields[1], re.escape(NEXT_TURN))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    blocks = F.array_remove(F.split(formatted, re.escape(BLOCK_END)), "")
    fields = F.transform(blocks, lambda block: F.split(block, re.escape(ROLE_END)))
    return F.flatten(F.transform(fields, parse_block))


def extract_loss_text(segments: Column) -> Column:
    """Concatenate the unescaped text of segments that contribute to the loss, with no separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(loss_segments, lambda segment: unescape(segment["text"])), ""
    )


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return F.regexp_replace(text, _CONTROL_START, r"$0\\")


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    return F.regexp_replace(text, rf"({_CONTROL_START})\\", "$1")


def _build_segments(turns: Column, trained_roles: Sequence[str]) -> Column:
    """Fold sorted turns into segments, grouping consecutive same-role turns into one block."""

    def make_segment(text: Column | str, loss: Column | bool = False) -> Column:
        return F.struct(F.lit(text).alias("text"), F.lit(loss).alias("loss"))

    def make_state(open_role: Column, segments: Column) -> Column:
        return F.struct(open_role.alias("open_role"), segments.alias("segments"))

    def add_turn(acc: Column, turn: Column) -> Column:
        header = make_segment(
            F.concat(F.lit(BLOCK_START), escape(turn["role"]), F.lit(ROLE_END))
        )
        markers = (
            F.when(acc["open_role"].isNull(), F.array(header))
            .when(acc["open_role"] == turn["role"], F.array(make_segment(NEXT_TURN)))
            .otherwise(F.array(make_segment(BLOCK_END), header))
        )
        text = make_segment(escape(turn["text"]), turn["role"].isin(*trained_roles))
        return make_state(
            turn["role"], F.concat(acc["segments"], markers, F.array(text))
        )

    def fold_chunk(start: Column) -> Column:
        indices = F.sequence(start, F.least(start + _TURNS_PER_FOLD, F.size(turns)) - 1)
        empty_segments = F.array().cast("array<struct<text string, loss boolean>>")
        initial_state = make_state(F.get(turns, start - 1)["role"], empty_segments)
        chunk = F.transform(indices, lambda i: F.get(turns, i))
        return F.aggregate(chunk, initial_state, add_turn, lambda acc: acc["segments"])

    starts = F.sequence(F.lit(0), F.size(turns) - 1, F.lit(_TURNS_PER_FOLD))
    return F.concat(
        F.flatten(F.transform(starts, fold_chunk)), F.array(make_segment(BLOCK_END))
    )
