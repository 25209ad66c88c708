"""Formatting conversations as training text with a loss mask, using built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of the template: a turn's start, role end, a further message of the same role, end.
START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
#: What can open a control string here or in other common chat templates: <|...|>, <s>, </s>, [INST], [/INST],
#: <<SYS>>, <</SYS>>. Such a place gets a backslash after its first character; backslashes that stand there
#: already are kept, so that removing one restores the text.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
ESCAPE = (r"([<\[])(\\*)" + CONTROL, r"$1\\$2")
UNESCAPE = (r"([<\[])\\(\\*)" + CONTROL, r"$1$2")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, *ESCAPE)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, *UNESCAPE)


def format_conversations(turns: DataFrame, trained_role: str = "assistant", id_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, the formatted ``text`` and its ``segments``.

    Turns are sorted by number, then role and text; null numbers come first. Null roles and texts
    are empty. Adjacent turns of one role share a block, with a control string between their
    messages. ``segments`` holds the formatted text in pieces, each with ``in_loss``, which is true
    for exactly the messages of ``trained_role``.
    """
    def blank(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(""))

    collected = turns.select(
        F.col(id_col).alias("id"),
        F.struct(F.col(turn_col).alias("turn"), blank(role_col).alias("role"), blank(text_col).alias("text")).alias("said"),
    ).groupBy("id").agg(F.array_sort(F.collect_list("said")).alias("turns"))

    def pieces(said: Column, at: Column) -> Column:
        before = F.get("turns", at - 1)["role"]  # null at the first turn
        opening = F.concat(F.lit(START), escape(said["role"]), F.lit(MESSAGE))
        marker = (F.when(before.isNull(), opening).when(before == said["role"], F.lit(NEXT))
                  .otherwise(F.concat(F.lit(END), opening)))
        return F.array(_segment(marker, F.lit(False)), _segment(escape(said["text"]), said["role"] == trained_role))

    segments = F.concat(F.flatten(F.transform("turns", pieces)), F.array(_segment(F.lit(END), F.lit(False))))
    return collected.select("id", segments.alias("segments")).select(
        F.col("id").alias(id_col), F.array_join("segments.text", "").alias("text"), "segments")


def _segment(text: Column, in_loss: Column) -> Column:
    return F.struct(text.alias("text"), in_loss.alias("in_loss"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text holds, in order."""
    blocks = F.filter(F.split(text, _literally(END)), lambda block: block != "")

    def messages(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring_index(block, MESSAGE, 1), START, -1))
        said = F.split(F.substring_index(block, MESSAGE, -1), _literally(NEXT))
        return F.transform(said, lambda one: F.struct(role.alias("role"), unescape(one).alias("text")))

    return F.flatten(F.transform(blocks, messages))


def read_loss(segments: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    trained = F.filter(segments, lambda piece: piece["in_loss"])
    return F.array_join(F.transform(trained, lambda piece: unescape(piece["text"])), "")


def _literally(marker: str) -> str:
    return marker.replace("|", r"\|")


def formatting_summary(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the trained text as read back from the formatted text."""
    read = format_conversations(turns).select(
        "conv_id", F.length("text").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("text")).alias("turns"), read_loss(F.col("segments")).alias("loss"))
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")
