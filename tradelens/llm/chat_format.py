"""Format conversations as one training text each, with a mask of what to learn.

A text is a run of blocks, one for each stretch of turns with the same role::

    <|im_start|>assistant
    first turn<|im_turn|>second turn<|im_end|>

Texts and roles can hold such control strings themselves. Every ``<`` followed by any
number of backslashes and ``|`` therefore gets one more backslash, so that ``<|`` starts
control strings only and reading a text back gives every turn as it was. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, TURN, BREAK = "<|im_start|>", "<|im_end|>", "<|im_turn|>", "<|im_break|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role and text. Turns are put in order of ``turn`` (null
    first), then role and text; adjacent turns with the same role share a block.
    ``loss_spans`` lists the (start, length) in code points of each assistant turn's
    escaped text in ``formatted``: the parts that a model learns from.

    A null role or text counts as an empty one; a null conv_id is a conversation like
    any other; repeated rows are turns of their own; an empty table gives an empty result.
    """
    turn = F.struct(
        F.col("turn"),
        # Line breaks end a role's line, so a role's own ones become a control string.
        F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(BREAK)).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learn"))
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    previous = F.concat(F.array(F.lit(None).cast("string")),
                        F.transform(F.slice("turns", 1, F.size("turns") - 1), lambda t: t.role))
    pieces = F.transform(
        F.arrays_zip(F.col("turns").alias("turn"), previous.alias("before")),
        lambda p: F.struct(
            F.when(p.before.isNull(), F.concat(F.lit(START), p.turn.role, F.lit("\n")))
            .when(p.before == p.turn.role, F.lit(TURN))
            .otherwise(F.concat(F.lit(END + "\n" + START), p.turn.role, F.lit("\n"))).alias("lead"),
            p.turn.text.alias("text"), p.turn.learn.alias("learn")))
    lengths = F.transform("pieces", lambda p: F.struct(
        F.length(p["lead"]).alias("lead"), F.length(p["text"]).alias("text"), p["learn"].alias("learn")))
    no_spans = F.array().cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), no_spans.alias("spans")),
        lambda done, p: F.struct(
            (done.at + p["lead"] + p["text"]).alias("at"),
            F.when(p["learn"], F.concat(done.spans, F.array(F.struct(
                (done.at + p["lead"]).alias("start"), p["text"].alias("length")))))
            .otherwise(done.spans).alias("spans")),
        lambda done: done.spans)
    body = F.array_join(F.flatten(F.transform("pieces", lambda p: F.array(p["lead"], p["text"]))), "")
    return (ordered.select("conv_id", pieces.alias("pieces"))
            .select("conv_id", F.concat(body, F.lit(END + "\n")).alias("formatted"),
                    spans.alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text) as they came in."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        F.split(F.substring_index(F.substr(block, F.locate("\n", block) + 1),
                                  END, 1), r"<\|im_turn\|>"),
        lambda text: F.struct(
            unescape(F.replace(F.substring_index(block, "\n", 1), F.lit(BREAK), F.lit("\n")))
            .alias("role"), unescape(text).alias("text")))))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it came in, nothing between the parts."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))), "")
