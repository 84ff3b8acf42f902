"""Dialogues rendered from every participant's point of view.

A dialogue of n speakers gives n training texts. In each, one speaker is the assistant, the
others are users called by their names, and only the assistant's words (with their end mark)
count for the loss. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"


def _clean(text: Column) -> Column:
    """A text can't forge a mark of the template."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(messages: DataFrame, narrator: str = "system", conv_col: str = "conv_id",
                        turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per dialogue and speaker: (conversation, perspective, n_turns, dialogue,
    loss_spans, n_loss_chars).

    ``loss_spans`` are (start, end) in characters of ``dialogue``, end exclusive. Messages of
    ``narrator`` or without a speaker are shown as instructions and have no perspective. Every
    message is shown, repeated ones too; messages that share a turn are ordered by speaker and
    text, and those without a turn come last. Null texts are empty. Dialogues in which nobody but
    the narrator speaks, and messages without a conversation, give no row. A dialogue is rendered
    whole, however long it is, and must fit into one row.
    """
    speaker = F.when(F.col(speaker_col) != narrator, F.col(speaker_col))
    rows = messages.select(
        F.col(conv_col).alias("conversation"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit((1 << 62))).alias("turn"), speaker.alias("speaker"),
        _clean(F.col(text_col)).alias("text"),
    ).where("conversation is not null")
    dialogues = rows.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = F.array_distinct(F.filter(F.transform("turns", lambda t: t["speaker"]), lambda s: s.isNotNull()))
    views = dialogues.withColumn("perspective", F.explode(speakers))

    def head(turn: Column) -> Column:
        return (F.when(turn["speaker"].isNull(), "<|system|>\n")
                .when(turn["speaker"] == F.col("perspective"), "<|assistant|>\n")
                .otherwise(F.concat(F.lit("<|user "), _clean(turn["speaker"]), F.lit("|>\n"))))

    shown = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"),
        F.coalesce(t["speaker"] == F.col("perspective"), F.lit(False)).alias("own")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def place(state, turn):
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(turn["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return (views.withColumn("shown", shown)
            .select(F.col("conversation").alias(conv_col), "perspective", F.size("turns").alias("n_turns"),
                    F.concat(F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"])), "\n"), F.lit("\n")).alias("dialogue"),
                    F.aggregate("shown", empty, place)["spans"].alias("loss_spans"))
            .withColumn("n_loss_chars", F.aggregate("loss_spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])))
