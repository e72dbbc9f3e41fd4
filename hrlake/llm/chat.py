"""Format conversations as single training texts, with built-in expressions only.

Each run of turns of one role becomes one block:

    <|turn|>role<|text|>first text<|next|>second text<|end|>

Texts and roles may hold anything: a tilde is put into whatever looks like the
start of a control string (`<|`, `<~|`, `<~~|`, ...), and taken out again by the
reader, so no text can forge a turn and every conversation reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", "<$1~|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)~\|", "<$1|")


def _cut(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant", conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: conv_id, formatted text and its segments.

    The segments, joined, are the text; `loss` marks those to train on: the
    texts of `loss_role`. Turns are ordered by turn, role and text, a null turn
    first; repeated rows are turns of their own. A null text or role is empty.
    """
    turn = F.struct(turns[turn_col].alias("turn"), F.coalesce(turns[role_col], F.lit("")).alias("role"), F.coalesce(turns[text_col], F.lit("")).alias("text"))
    grouped = turns.select(turns[conv_col].alias("conv_id"), turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    def parts(t: Column, i: Column) -> Column:
        merged = (i > 0) & (F.get(F.col("turns"), i - 1)["role"] == t["role"])
        head = F.when(merged, F.lit(NEXT)).otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(TURN), escape(t["role"]), F.lit(TEXT)))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")), F.struct(escape(t["text"]).alias("text"), (t["role"] == loss_role).alias("loss")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = grouped.select("conv_id", F.concat(F.flatten(F.transform("turns", parts)), last).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments.text"), "").alias("text"), "segments")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), one for each original row."""

    def block(b: Column) -> Column:
        role, body = F.get(_cut(b, TEXT), F.lit(0)), F.get(_cut(F.get(_cut(b, TEXT), F.lit(1)), END), F.lit(0))
        return F.transform(_cut(body, NEXT), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    blocks = F.filter(_cut(text, TURN), lambda b: b != "")
    return F.flatten(F.transform(blocks, block))


def read_loss_text(segments: Column) -> Column:
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe what was read."""
    read = format_conversations(turns).select("conv_id", F.char_length("text").alias("formatted_chars"), read_turns(F.col("text")).alias("turns"), read_loss_text(F.col("segments")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
