"""Conversations as training examples, one for every reply.

Each assistant turn closes an example of its own: all turns before it are the context, and only the
reply counts towards the loss. An example is one text,

    <|start|>role<|message|>text<|end|>

turn after turn, with the stretch that is trained on given in characters. Where a role or a text
holds such a mark, or anything else that starts with "<" and "|", backslashes keep it apart, and
reading takes them out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
REPLIES = "assistant"


def escaped(text: Column) -> Column:
    r"""``text`` without "<|": one more backslash than there was stands between the two signs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def training_examples(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                      text_column: str = "text") -> DataFrame:
    """(id, example, text, loss_start, loss_end): the examples of every conversation, numbered from 1.

    ``loss_start`` and ``loss_end`` count characters; the end is exclusive. Turns behind the last reply make an example
    with nothing to train on, so that the last example always holds the whole conversation.

    Turns are in order of their number, null first, then role and text; rows that repeat a number are turns
    of their own. Null roles and texts count as empty, and rows with a null id are one conversation. An example holds its
    whole context, so a conversation must fit into one row. Other columns are not carried along.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    turns = conversations.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def formatted(t: Column) -> Column:
        head = F.concat(F.lit(START), escaped(t["role"]), F.lit(MESSAGE))
        return F.struct((t["role"] == REPLIES).alias("reply"), F.length(head).alias("head"), F.concat(head, escaped(t["text"]), F.lit(END)).alias("text"))

    written = turns.select("id", F.transform("turns", formatted).alias("turns"))
    last = F.size("turns")
    closing = F.filter(F.sequence(F.lit(1), last), lambda i: F.element_at("turns", i)["reply"] | (i == last))
    placed = written.select("id", "turns", F.posexplode(closing).alias("before", "at"))
    own = F.element_at("turns", F.col("at"))
    text = F.array_join(F.transform(F.slice("turns", 1, F.col("at")), lambda t: t["text"]), "")
    example = placed.select("id", (F.col("before") + 1).alias("example"), text.alias("text"), own.alias("own"))
    end = F.length("text") - F.when(F.col("own.reply"), len(END)).otherwise(0)
    start = F.when(F.col("own.reply"), F.length("text") - F.length("own.text") + F.col("own.head")).otherwise(end)
    return example.select(F.col("id").alias(id_column), "example", "text", start.alias("loss_start"), end.alias("loss_end"))


def turns_of(text: Column) -> Column:
    """The turns of an example's text, an array of (role, text)."""
    def parts(turn: Column) -> Column:
        halves = F.split(F.substr(turn, F.lit(len(START) + 1)), r"<\|message\|>")
        return F.struct(unescaped(F.element_at(halves, 1)).alias("role"), unescaped(F.element_at(halves, 2)).alias("text"))

    written = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), parts)


def trained_text(examples: DataFrame) -> Column:
    """The text that an example is trained on, as it was in the conversation."""
    start, end = examples["loss_start"], examples["loss_end"]
    return unescaped(F.substr(examples["text"], start + 1, end - start))


def conversations_of(examples: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """(id, turns, replies, chars): each conversation read back from its examples, with all text trained on, in order, and the examples' length."""
    reply = F.struct("example", trained_text(examples).alias("text"))
    whole = examples.groupBy(id_column).agg(F.max_by("text", "example").alias("text"), F.sort_array(F.collect_list(reply)).alias("replies"),
                                            F.sum(F.length("text")).alias("chars"))
    return whole.select(id_column, turns_of(F.col("text")).alias("turns"), F.transform("replies", lambda r: r["text"]).alias("replies"), "chars")
