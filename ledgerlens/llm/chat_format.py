"""Formats conversations as training text with a loss mask, in Spark expressions only.

The turns of a conversation are collected as structs and sorted. Adjacent turns of one role
become one message::

    <|start|>user<|message|>first text<|next|>second text<|end|>

A control string inside a text or role gets a backslash after its ``<``; one that has
backslashes there already gets one more, so unescaping always restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per conversation: its id, the ``formatted`` text and the same text as ``segments``.

    A segment is a stretch of the text with ``loss``: true for the texts of ``trained_role``
    and nothing else. Turns go by number, those without one first, and equal numbers by role
    and text. Null texts and roles are empty; repeated rows are turns of their own; rows
    without a conversation id form one conversation. Other columns are not read.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(conv_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    n = F.size("turns")

    def role_at(i: Column) -> Column:
        return F.get(F.col("turns"), i)["role"]

    def pieces(t: Column, i: Column) -> Column:
        follows = (i > 0) & (role_at(i - 1) == t["role"])
        before = F.when(follows, F.lit("<|next|>")).otherwise(F.concat(F.lit("<|start|>"), escaped(t["role"]), F.lit("<|message|>")))
        after = F.when((i + 1 < n) & (role_at(i + 1) == t["role"]), F.lit("")).otherwise(F.lit("<|end|>"))
        return F.array(F.struct(before.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escaped(t["text"]).alias("text"), (t["role"] == trained_role).alias("loss")),
                       F.struct(after.alias("text"), F.lit(False).alias("loss")))

    talks = talks.select(F.col("id").alias(conv_col), F.flatten(F.transform("turns", pieces)).alias("segments"))
    return talks.select(conv_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, unescaped and in order: an array of ``role`` and ``text``."""
    messages = F.split(formatted, r"<\|start\|>")

    def turns(message: Column) -> Column:
        head = F.split(F.regexp_replace(message, r"<\|end\|>\z", ""), r"<\|message\|>")
        return F.transform(F.split(head[1], r"<\|next\|>"),
                           lambda text: F.struct(unescaped(head[0]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(F.slice(messages, 2, F.size(messages)), turns))


def loss_text(segments: Column) -> Column:
    """All text that counts for the loss, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests what can be read back from the result."""
    done = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
