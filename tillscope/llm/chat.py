"""Formatting conversations for training, with a loss mask, in Spark expressions only.

A conversation becomes one text. Control strings mark where a turn starts,
where its text starts, where a merged turn continues and where it ends. Any
control string inside a role or text is escaped by one added backslash, so the
original turns can be read back from the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; ``<\\|`` gets one more backslash, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, segments, formatted) for every conversation of ``turns`` (conv_id, turn, role, text).

    Rows are ordered by turn, then role and text; repeated rows are repeated
    turns. Neighbouring turns of one role share a turn mark. Null roles and texts are
    empty; rows without a conv_id form one conversation. ``segments`` holds
    the pieces of ``formatted`` in order, each with ``learned``: whether it is
    under the loss mask, which covers the texts of assistant turns and nothing
    else.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    roles = F.transform("turns", lambda t: t["role"])
    size = F.size("turns")
    nobody = F.array(F.lit(None).cast("string"))
    neighbours = ordered.select(
        "conv_id",
        F.arrays_zip(
            F.col("turns").alias("turn"),
            F.slice(F.concat(nobody, roles), 1, size).alias("before"),
            F.slice(F.concat(roles, nobody), 2, size).alias("after"),
        ).alias("turns"),
    )

    def pieces(t: Column) -> Column:
        role, text = t["turn"]["role"], t["turn"]["text"]
        opening = F.when(
            t["before"].eqNullSafe(role), F.lit(MORE)
        ).otherwise(F.concat(F.lit(TURN), escape(role), F.lit(TEXT)))
        closing = F.when(t["after"].eqNullSafe(role), F.lit("")).otherwise(F.lit(END))
        parts = ((opening, F.lit(False)), (escape(text), role == LEARNED_ROLE), (closing, F.lit(False)))
        return F.array(*[F.struct(p.alias("text"), learned.alias("learned")) for p, learned in parts])

    segments = neighbours.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The original turns, an array of (role, text), read back from a formatted conversation."""

    def of_turn(marked: Column) -> Column:
        role = unescape(F.substring_index(marked, TEXT, 1))
        texts = F.split(F.regexp_extract(marked, r"(?s)<\|text\|>(.*)<\|end\|>$", 1), r"<\|more\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    marked = F.split(formatted, r"<\|turn\|>")
    return F.flatten(F.transform(F.slice(marked, 2, F.size(marked)), of_turn))


def learned_text(segments: Column) -> Column:
    """The text under the loss mask, unescaped and joined."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")
