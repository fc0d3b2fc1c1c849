"""Conversations as training text, built from Spark expressions only.

A run of turns by one speaker is one block::

    <s>[INST]role[/INST]first text<s>second text</s>

A text that itself holds one of the four control strings gets a backslash
after the string's first character (one more, if it has some already), so the
formatted text splits back into exactly the turns it was made of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
# Everything between two texts: ends of blocks, roles, and the mark of a further text.
MARKER = r"(?s)(?:</s>)?<s>(?:\[INST\].*?\[/INST\])?|</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)(/?s>|/?INST\])", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?s>|/?INST\])", "$1$2$3")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """``conv_id``, ``formatted`` and ``mask`` for each conversation.

    ``mask`` lists (n_chars, learned) stretches that cover the formatted text;
    learned ones hold the assistant's texts.  Turns go by number, ties by role
    and text, a NULL number first; repeated rows are turns of their own.  NULL
    texts and roles are empty, and rows without a conversation id make up one
    conversation.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # neighbours in one role merge: the later one continues the block instead of opening its own
    def pieces_of(t: Column, i: Column) -> Column:
        opening = F.concat(F.when(i == 0, "").otherwise("</s>"), F.lit("<s>[INST]"), escape(t.role), F.lit("[/INST]"))
        marker = F.when(F.get("turns", i - 1).role == t.role, F.lit("<s>")).otherwise(opening)
        return F.array(F.struct(marker.alias("text"), F.lit(False).alias("learned")),
                       F.struct(escape(t.text).alias("text"), (t.role == LEARNED_ROLE).alias("learned")))

    closing = F.array(F.struct(F.lit("</s>").alias("text"), F.lit(False).alias("learned")))
    pieces = F.concat(F.flatten(F.transform("turns", pieces_of)), closing)
    built = sorted_turns.select("conv_id", pieces.alias("pieces"))
    return built.select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p.text), "").alias("formatted"),
        F.transform("pieces", lambda p: F.struct(F.char_length(p.text).alias("n_chars"), p.learned.alias("learned")))
        .alias("mask"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted text was made of."""
    blocks = F.filter(F.split(formatted, "</s>"), lambda b: b != "")
    parts = F.transform(blocks, lambda b: F.split(F.substring(b, 10, 2**31 - 1), r"\[/INST\]", 2))
    return F.flatten(F.transform(parts, lambda p: F.transform(
        F.split(p[1], "<s>"), lambda t: F.struct(unescape(p[0]).alias("role"), unescape(t).alias("text")))))


def learned_texts(formatted: Column, mask: Column) -> Column:
    """The texts under the learned stretches of a mask, in order, as they were before escaping.

    Markers and texts take turns, so every second stretch is a text.  Cutting at
    the markers reads the text once; a mask of other lengths fails."""
    texts = F.split(formatted, MARKER, -1)
    stretch = lambda i: F.get(mask, 2 * i - 1)
    fits = lambda t, i: F.when(F.char_length(t) == stretch(i).n_chars, t).otherwise(F.raise_error(F.lit("the mask does not fit its text")))
    return F.transform(F.filter(F.transform(texts, lambda t, i: F.struct(
        F.coalesce(stretch(i).learned, F.lit(False)).alias("learned"), F.when(stretch(i).learned, fits(t, i)).alias("text"))),
        lambda t: t.learned), lambda t: unescape(t.text))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted text and mask hold.

    n_turns and turns_sha256 (role, line break, text, line break of each turn)
    come from the text alone; loss_chars and loss_sha256 from the learned
    stretches; formatted_chars is the length of the text.
    """
    read = formatted.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
                            read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(learned_texts(F.col("formatted"), F.col("mask")), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
