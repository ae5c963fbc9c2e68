"""Conversations as training text, checked by reading it back.

A turn is written as ``<|im_start|>role``, a line end, its text and
``<|im_end|>`` with a line end. A deterministic grammar reads that text back:
every ``<|im_end|>`` ends a turn. Each turn is written plainly first and read
back; where the result is not exactly the turn that went in, because its text
holds control strings or something that looks like an escaped one, the turn is
escaped: ``<``, any number of backslashes and ``|`` gets one backslash more.
Reading removes it again, so the second reading always gives the source.

Everything runs as built-in column functions.

Defined results: null roles and texts count as empty; turns without a number
come first; equal turn numbers are ordered by role and text; repeated rows are
repeated turns; rows without a conversation id form one conversation; an empty
table gives no conversations. Columns other than the four are not read. One
conversation is one output row, so a single one must fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE_END = "<|n|>"  # stands for a line end inside a role
TRAINED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.regexp_replace(F.substring(head, F.lit(len(START) + 1), F.length(head)), r"<\|n\|>", "\n")
        return F.struct(
            _unescape(role).alias("role"),
            _unescape(F.substring(piece, F.length(head) + 2, F.length(piece))).alias("text"),
        )

    without_line_end = F.transform(pieces, lambda p, i: F.when(i == 0, p).otherwise(F.substring(p, F.lit(2), F.length(p))))
    return F.transform(F.slice(without_line_end, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, formatted and segments (text, loss), from rows (conv_id, turn, role, text).

    The segments, joined, are the formatted text; those with ``loss`` are what
    a model is trained to write.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    same = F.to_json(read_turns(_render(F.col("role"), F.col("text")))) == F.to_json(F.array(F.struct("role", "text")))
    same = same & ~F.col("text").contains(START) & ~F.col("role").contains("<")
    safe_role = F.regexp_replace(_escape(F.col("role")), "\n", LINE_END)
    written = plain.select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            "text",
            F.when(same, F.col("role")).otherwise(safe_role).alias("safe_role"),
            F.when(same, F.col("text")).otherwise(_escape(F.col("text"))).alias("safe_text"),
        ).alias("t"),
    )
    whole = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), t["safe_role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(t["safe_text"].alias("text"), (t["role"] == TRAINED_ROLE).alias("loss")),
                F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return whole.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and the trained text, read back from the output."""
    turns = read_turns(F.col("formatted"))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")
    read = formatted.select("conv_id", "formatted", turns.alias("turns"), trained.alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
