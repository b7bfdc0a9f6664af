"""Formats conversations as training texts with a loss mask, using Spark expressions only.

A block of the text is ``<|turn|>role<|text|>text<|end|>``. Adjacent turns of one role share
a block, with ``<|next|>`` between their texts. Control strings inside roles and texts, of
this template and of other common ones, get a backslash after their first character, and
reading the text back takes it out again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
#: Strings that common chat templates give a meaning to.
OTHER_CONTROL_STRINGS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
                         "<|endoftext|>", "<|startoftext|>"]
_TAILS = "|".join(re.escape(x[1:]) for x in [TURN, TEXT, NEXT, END, *OTHER_CONTROL_STRINGS])


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` restores it exactly."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text",
                         learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` are structs of ``text`` and ``loss`` that make up ``formatted`` when put
    together; ``loss`` marks the texts of ``learned_role``, which a model is to learn.

    Turns stand in order of ``turn_column``, those without a number first; turns with the
    same number are ordered by role and text, and repeated rows all appear. A null role or
    text is empty. Rows without an id form one conversation. Other columns are ignored.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(id_column)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    roles = F.col("turns.role")
    beside = F.arrays_zip(F.col("turns").alias("this"),
                          F.concat(F.array(F.lit(None).cast("string")), roles).alias("before"),
                          F.slice(roles, 2, F.size(roles)).alias("after"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def segments(t: Column) -> Column:
        role = t.this.role
        head = F.when(role.eqNullSafe(t.before), F.lit(NEXT)).otherwise(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)))
        tail = F.when(role.eqNullSafe(t.after), F.lit("")).otherwise(F.lit(END))
        return F.array(segment(head, F.lit(False)), segment(escape(t.this.text), role == learned_role), segment(tail, F.lit(False)))

    made = F.flatten(F.transform(F.filter(beside, lambda t: t.this.isNotNull()), segments))
    return (sorted_turns.select(id_column, made.alias("segments"))
            .select(id_column, F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of role and text."""
    def block_turns(block: Column) -> Column:
        return F.transform(F.split(F.substring_index(block, TEXT, -1), re.escape(NEXT), -1), lambda text: F.struct(
            unescape(F.substring_index(F.substring_index(block, TEXT, 1), TURN, -1)).alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, re.escape(END), -1), lambda block: block != "")
    return F.flatten(F.transform(blocks, block_turns))


def read_learned_text(segments: Column) -> Column:
    """All text under the loss mask, as the conversation had it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")
