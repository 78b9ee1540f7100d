"""Chat formatting: conversations rendered into one training string each.

The turns of a conversation are collected as structs and sorted, adjacent turns of
the same role share one block, and the blocks are joined into

    <|start|>role<|text|>first text<|turn|>second text<|end|>

using Spark expressions only, in time linear in the conversation's length. Control
strings inside a text (these marks, and the sentence and instruction marks of other
common templates) are escaped by one backslash after their first character, so a
text can never open or close a turn; ``unescape`` restores it exactly.

The output holds *pieces*: the formatted string is their concatenation, and a
piece's flag says whether the training loss counts it (assistant texts only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, TURN, END = "<|start|>", "<|text|>", "<|turn|>", "<|end|>"

# What follows the first character of a control string: "|", "s>", "/s>", "INST]", "/INST]".
_REST = r"(\||/?s>|/?INST\])"
_CONTROL = rf"([<\[])(\\*){_REST}"
_ESCAPED = rf"([<\[])\\(\\*){_REST}"


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Exact inverse of ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` with ``pieces``: array<struct<text, loss>>.

    ``turns`` has conv_id, turn, role, text; other columns are ignored. Turns are
    ordered by (turn, role, text) with nulls first, so ties have a fixed order and
    repeated rows stay repeated. A null role or text counts as empty. An empty table
    gives an empty result.
    """
    empty = F.lit("")
    said = turns.select("conv_id", F.struct(
        F.col("turn").alias("turn"), F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text")).alias("said"))
    grouped = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns"))
    n = F.size("turns")

    def pieces(x: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1), F.get("turns", i + 1)
        opens = (i == 0) | (before["role"] != x["role"])
        closes = (i == n - 1) | (after["role"] != x["role"])
        mark = F.when(opens, F.concat(F.lit(START), escape(x["role"]), F.lit(TEXT))).otherwise(F.lit(TURN))
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(x["text"]).alias("text"), (x["role"] == loss_role).alias("loss")),
            F.struct(F.when(closes, F.lit(END)).otherwise(empty).alias("text"), F.lit(False).alias("loss")))

    return grouped.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))


def formatted_text(pieces: Column) -> Column:
    """The training string: all pieces joined."""
    return F.array_join(pieces["text"], "")


def loss_text(pieces: Column) -> Column:
    """The texts that the loss counts, unescaped, in order, with nothing between."""
    kept = F.filter(pieces, lambda p: p["loss"])
    return F.array_join(F.transform(kept, lambda p: unescape(p["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """Read a formatted string back: array<struct<role, text>>, one per original turn."""
    def quoted(mark: str) -> str:
        return mark.replace("|", r"\|")

    def turns_of(block: Column) -> Column:
        parts = F.split(block, quoted(TEXT), 2)
        role = unescape(F.get(parts, F.lit(0)))
        body = F.regexp_replace(F.get(parts, F.lit(1)), quoted(END) + r"\z", "")
        return F.transform(F.split(body, quoted(TURN), -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, quoted(START), -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns_of))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest each formatted conversation from its output alone: its turns, the text
    under the loss mask, and the formatted length, all in code points and SHA-256."""
    text = formatted.select("conv_id", "pieces", formatted_text(F.col("pieces")).alias("formatted"))
    parsed = text.select("conv_id", "formatted", loss_text(F.col("pieces")).alias("loss"),
                         parse_turns(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
