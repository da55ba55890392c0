"""Chat conversations as training text with a loss mask, in Spark expressions only.

The rows of a conversation become one text.  Adjacent turns of one role form
one message, in which every turn keeps its own mark:

    <|start|>user<|turn|>Hello<|end|><|start|>assistant<|turn|>Hi<|turn|>How are you?<|end|>

Control strings inside texts and roles, those of this template as well as
``<s>``, ``</s>``, ``[INST]`` and ``[/INST]``, get a backslash after their
first character, so a tokenizer never takes them for control tokens; the
change is undone exactly by removing it.

``segments`` is the text in pieces, each with its place in the loss mask:
training learns the turns of the assistant and nothing else.

Turns are ordered by turn number, then role and text; repeated rows are turns
of their own.  A NULL role or text counts as empty, and rows without a
conv_id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TURN, END = "<|start|>", "<|turn|>", "<|end|>"
_CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]))"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]){_CONTROL}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL}", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, messages, segments) of every conversation in ``turns`` (conv_id, turn, role, text)."""
    clean = turns.select(
        "conv_id", F.struct("turn", F.coalesce(escape(F.col("role").cast("string")), F.lit("")).alias("role"),
                            F.coalesce(escape(F.col("text").cast("string")), F.lit("")).alias("text")).alias("turn"))
    ordered = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    # A message starts where the role differs from the turn before, and runs to the next start.
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.get("turns", i)["role"] != F.get("turns", i - 1)["role"]))
    messages = F.transform("starts", lambda s, k: F.struct(
        F.get("turns", s)["role"].alias("role"),
        F.transform(F.slice("turns", s + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - s),
                    lambda t: t["text"]).alias("texts")))

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    segments = F.flatten(F.transform("messages", lambda m: F.concat(
        F.array(piece(F.concat(F.lit(START), m["role"]), F.lit(False))),
        F.flatten(F.transform(m["texts"], lambda t: F.array(
            piece(F.lit(TURN), F.lit(False)), piece(t, m["role"] == LEARNED_ROLE)))),
        F.array(piece(F.lit(END), F.lit(False))))))
    return (ordered.withColumn("starts", starts).withColumn("messages", messages)
            .select("conv_id", "messages", segments.alias("segments")))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def parse(formatted: Column) -> Column:
    """The turns (role, text) read back from a formatted text."""
    messages = F.filter(F.split(formatted, r"<\|end\|>"), lambda m: m != "")

    def turns(message: Column) -> Column:
        parts = F.split(F.substring(message, F.lit(len(START) + 1), F.length(message)), r"<\|turn\|>")
        return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda text: F.struct(
            unescape(F.get(parts, F.lit(0))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(messages, turns))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of formatted conversations, taken from the formatted text and its loss mask.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` all text under the loss mask.
    """
    read = (conversations.select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                                 learned_text(F.col("segments")).alias("learned"))
            .withColumn("turns", parse(F.col("formatted"))))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
