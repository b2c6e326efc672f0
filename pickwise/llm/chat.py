"""Chats as training text: one string per conversation, a loss mask and its attachments.

A turn is a list of typed parts. Text stays text; images, audio and documents become
numbered placeholders, each with its reference and the tokens it will expand to.

Every control string starts with ``<|``. Inside texts and roles that pair gets a tilde
between its characters, and one more if there are tildes already, so texts can neither
open a turn nor end one, and reading a formatted chat gives back what was said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, CONTENT, END = "<|turn|>", "<|says|>", "<|end|>"
ATTACHED = ("image", "audio", "document")
PARTS = "array<struct<type: string, text: string, ref: string, tokens: int>>"


def escape(text: Column) -> Column:
    """``text`` without any control string; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(~*)\|", "<~$1|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<~(~*)\|", "<$1|")


def text_part(text: str) -> Column:
    """The parts of a turn that only has the text in column ``text``."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(0))).cast(PARTS)


def _visited(parts: Column) -> Column:
    """The parts of a turn as one text, attachments being placeholders. Other types are read as text.

    Neighbouring texts are escaped as one: parts that are harmless alone could form a control string together.
    """
    def visit(state: Column, part: Column) -> Column:
        attached = part["type"].isin(*ATTACHED)
        placeholder = F.concat(escape(state["text"]), F.lit("<|"), part["type"], F.lit("|>"))
        return F.struct(
            F.when(attached, F.concat(state["out"], F.array(placeholder))).otherwise(state["out"]).alias("out"),
            F.when(attached, "").otherwise(F.concat(state["text"], F.coalesce(part["text"], F.lit("")))).alias("text"))

    start = F.struct(F.array().cast("array<string>").alias("out"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda state: F.concat(F.array_join(state["out"], ""), escape(state["text"])))


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, parts) into a row for each conversation.

    Columns: conv_id, formatted, loss (array of start and end code points of what
    ``learn_from`` says, end exclusive), attachments (type, ref and tokens in the order of
    their placeholders), attached_tokens. Turns go by number, equal numbers by role and text,
    and repeated rows are repeated turns. Null parts, roles and texts are empty; rows with a
    null conv_id form one conversation. Other columns are ignored.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).select(
        "conv_id", "turn", "role", _visited(F.col("parts")).alias("content"),
        F.filter("parts", lambda part: part["type"].isin(*ATTACHED)).alias("attached"))
    said = said.withColumn("head", F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(CONTENT)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attached")
    size = F.length("head") + F.length("content") + len(END)
    start = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.length("head")
    placed = said.withColumns({"place": F.row_number().over(order), "start": start})
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.concat("head", "content", F.lit(END)).alias("text"), "attached", "start",
        (F.col("start") + F.length("content")).alias("end"), (F.col("role") == learn_from).alias("learnt"),
    ))).alias("turns"))
    learnt = F.filter("turns", lambda turn: turn["learnt"])
    out = chats.select(
        "conv_id", F.array_join(F.transform("turns", lambda turn: turn["text"]), "").alias("formatted"),
        F.transform(learnt, lambda turn: F.struct(turn["start"].alias("start"), turn["end"].alias("end"))).alias("loss"),
        F.transform(F.flatten(F.transform("turns", lambda turn: turn["attached"])), lambda part: F.struct(
            part["type"].alias("type"), part["ref"].alias("ref"),
            F.coalesce(part["tokens"], F.lit(0)).alias("tokens"))).alias("attachments"))
    return out.withColumn("attached_tokens", F.aggregate(
        "attachments", F.lit(0).cast("long"), lambda total, part: total + part["tokens"]))


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: conv_id, turns (array of role and text), learnt (text under the loss mask)."""
    pieces = F.split("formatted", r"<\|end\|>", -1)
    turns = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda turn: F.split(
        F.substring(turn, len(ROLE) + 1, 1 << 30), r"<\|says\|>", 2))
    learnt = F.transform("loss", lambda span: F.col("formatted").substr(
        (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))
    return chats.select(
        "conv_id", "formatted", F.transform(turns, lambda turn: F.struct(
            unescape(turn[0]).alias("role"), unescape(turn[1]).alias("text"))).alias("turns"),
        F.array_join(F.transform(learnt, unescape), "").alias("learnt"))


def chat_digest(chats: DataFrame) -> DataFrame:
    """Figures of chats as read back: n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars."""
    said = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read_chats(chats).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
