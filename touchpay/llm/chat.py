"""Conversations as training text, with a mark on what a model should learn to say.

A conversation becomes::

    <|start|>ROLE<|message|>TEXT<|next|>TEXT<|end|><|start|>ROLE...

Neighbouring turns of one role share a block, with ``<|next|>`` between their texts. Control
strings of this and of other common templates inside roles and texts are escaped with a
backslash, which is reversible: parsing the result gives back every turn.

The result is kept in pieces, each with a flag that says whether training counts its loss, so
the loss mask never depends on offsets. All steps are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
# Where a control string begins: after its first character, which the backslash follows.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|<?/?SYS>>)"


def escape(text: Column) -> Column:
    """``text`` without any control string; NULL becomes empty."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(plain, _CONTROL, "$1\\\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``formatted`` is the training text and ``pieces`` the same text in order, each piece with
    ``loss`` true for the texts of the role ``learn``. Turns go by number, ties by role and
    text, turns without a number first; repeated rows are kept. A NULL role or text is empty.
    """
    order = ["turn", "role", "text"]
    seen = Window.partitionBy("conv_id").orderBy(*order)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    before = F.lag("role").over(seen)
    same = F.coalesce(before == F.col("role"), F.lit(False))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    opening = F.when(same, F.lit(NEXT)).when(before.isNull(), head).otherwise(F.concat(F.lit(END), head))
    marked = rows.select(
        "conv_id",
        F.struct(
            F.row_number().over(seen).alias("place"),
            opening.alias("opening"),
            escape(F.col("text")).alias("said"),
            (F.col("role") == learn).alias("loss"),
        ).alias("t"),
    )
    gathered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    pieces = F.concat(
        F.flatten(F.transform("turns", lambda t: F.array(piece(t["opening"], no), piece(t["said"], t["loss"])))),
        F.array(piece(F.lit(END), no)),
    )
    return gathered.select("conv_id", pieces.alias("pieces")).select(
        "conv_id", F.array_join(F.col("pieces.text"), "").alias("formatted"), "pieces"
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``, the array (``role``, ``text``) that its text states."""
    blocks = F.slice(F.split("formatted", r"<\|start\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        parts = F.split(block, r"<\|message\|>")
        said = F.split(F.regexp_replace(parts[1], r"<\|end\|>$", ""), r"<\|next\|>")
        return F.transform(said, lambda x: F.struct(unescape(parts[0]).alias("role"), unescape(x).alias("text")))

    return formatted.withColumn("turns", F.flatten(F.transform(blocks, turns)))
