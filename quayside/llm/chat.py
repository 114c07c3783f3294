"""Conversations as training text, with DataFrame operations only.

A turn's content is a list of typed parts.  Each type has its own way into the
text (``PARTS``): text is written out, and an image, a piece of audio or a
document leaves a placeholder.  What the placeholders stand for, and how many
tokens a model spends on it, is recorded in the order of the placeholders.

Turns stand between control strings.  Texts may contain such strings too: every
``<|`` of a text gets one more bar, which reading back takes away again, so no
text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_ROLE_LINE = "<|line|>"

# Tokens for each unit of an attachment: image tiles, seconds of audio, document pages.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


PARTS = {"text": lambda part: escape(F.coalesce(part["text"], F.lit("")))} | {
    kind: lambda part, kind=kind: F.lit(f"<|{kind}|>") for kind in UNIT_TOKENS
}


def text_part(text: str) -> Column:
    """A plain text as the only part of a turn."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), none.cast("string").alias("uri"), none.cast("int").alias("units")))


def flatten(parts: Column) -> Column:
    """A turn's parts as text, each on its own line; parts of an unknown type read as text."""

    def visit(part: Column) -> Column:
        out = PARTS["text"](part)
        for kind in UNIT_TOKENS:
            out = F.when(part["type"] == kind, PARTS[kind](part)).otherwise(out)
        return out

    return F.coalesce(F.array_join(F.transform(parts, visit), "\n"), F.lit(""))


def attachments(parts: Column) -> Column:
    """What the placeholders of a turn stand for, in order: type, reference and token count."""

    def record(part: Column) -> Column:
        tokens = F.lit(0)
        for kind, each in UNIT_TOKENS.items():
            tokens = F.when(part["type"] == kind, F.lit(each)).otherwise(tokens)
        return F.struct(part["type"].alias("type"), part["uri"].alias("uri"), (tokens * F.coalesce(part["units"], F.lit(1))).alias("tokens"))

    return F.transform(F.filter(parts, lambda p: p["type"].isin(*UNIT_TOKENS)), record)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id, turn, role, parts``.

    ``segments`` is the formatted text in pieces, each with whether the model
    learns from it: it does from an assistant's content, and from nothing else.
    ``attachments`` are those of all turns, and ``attachment_tokens`` their sum.

    Turns are ordered by ``turn``, equal ones by role and text.  Null roles and
    texts are empty; rows without ``conv_id`` form one conversation.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(_ROLE_LINE))
    flat = turns.select("conv_id", F.struct("turn", role.alias("role"), flatten(F.col("parts")).alias("text"), attachments(F.col("parts")).alias("attachments")).alias("t"))
    talks = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def pieces(t: Column) -> Column:
        piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
        return F.array(
            piece(F.concat(F.lit(START), t["role"], F.lit("\n")), F.lit(False)),
            piece(t["text"], t["role"] == "assistant"),
            piece(F.lit(END), F.lit(False)),
        )

    talks = talks.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"), F.flatten("turns.attachments").alias("attachments"))
    return talks.withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0), lambda n, x: n + x))


def formatted(segments: str = "segments") -> Column:
    """The formatted text as a whole."""
    return F.array_join(F.col(f"{segments}.text"), "")


def learned(segments: str = "segments") -> Column:
    """All text that the model learns from, as it was written."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as ``array<struct<role, text>>``."""
    blocks = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda b: b != "")

    def turn(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(START) + 1)), "\n", 1)
        content = F.substr(block, F.lit(len(START) + 2) + F.length(role))
        return F.struct(unescape(F.replace(role, F.lit(_ROLE_LINE), F.lit("\n"))).alias("role"), unescape(content).alias("text"))

    return F.transform(blocks, turn)


def digest(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and describe what reading them back gives."""
    talks = format_conversations(conversations.select("conv_id", "turn", "role", text_part("text").alias("parts")))
    talks = talks.select("conv_id", formatted().alias("formatted"), learned().alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return talks.withColumn("turns", read_turns(F.col("formatted"))).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
