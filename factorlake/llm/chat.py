"""Training renderings of dialogues from the perspective of every participant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers that one output row covers.
TURNS_PER_PART = 256

#: Characters that a speaker's name in a turn's head must not hold.
NAME_BREAKS = "% \t\n\v\f\r<>|"

START, END = "<|im_start|>", "<|im_end|>\n"


def speaker_name(role: Column) -> Column:
    """The role with every character of `NAME_BREAKS` as % and its hexadecimal code, so different roles stay apart."""
    name = role
    for character in NAME_BREAKS:
        name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(name, F.lit("%unknown"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each conversation once per participant, with that speaker as the assistant.

    `turns` has conv_id, turn, role (the speaker) and text.  Every speaker but
    `system` is a participant.  In a participant's rendering its turns are
    the assistant's, those of the others are users' with the speaker as name,
    and system turns stay as they are.

    Returns (conv_id, perspective, part, text, masks): text holds the turns in
    order, each as `<|im_start|>assistant`, `<|im_start|>user name=...` or
    `<|im_start|>system`, a line feed, the turn's text and `<|im_end|>`; masks
    lists the trainable spans (begin, length in characters), which are the
    assistant's texts with their end marks.  A part covers `TURNS_PER_PART`
    turn numbers, so a row stays small however long a conversation is;
    parts joined in order are the whole dialogue.  Marks within a text are
    broken up by a blank so that no text can pose as a turn.

    Ties in the turn number are ordered by speaker and text, and exactly
    repeated rows count once.  A null text is empty, a null speaker is the
    participant `%unknown`, a null turn comes first.  Rows without a conv_id are
    left out.  A conversation of system turns alone has no rendering.
    """
    clean = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    turns = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"), speaker_name(F.col("role")).alias("speaker"), clean.alias("said")).distinct()
    people = turns.where("speaker <> 'system'").select("conv_id", F.col("speaker").alias("perspective")).distinct()
    parts = turns.withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / TURNS_PER_PART)).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns"))

    def head(t):
        role = (F.when(t.speaker == F.col("perspective"), F.lit("assistant")).when(t.speaker == "system", F.lit("system"))
                .otherwise(F.concat(F.lit("user name="), t.speaker)))
        return F.concat(F.lit(START), role, F.lit("\n"))

    pieces = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t.said, F.lit(END)).alias("body"), (t.speaker == F.col("perspective")).alias("own")))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<begin:long,length:long>>").alias("spans"))

    def add(state, p):
        begin = state.at + F.length(p.head)
        span = F.array(F.struct(begin.cast("long").alias("begin"), F.length(p.body).cast("long").alias("length")))
        return F.struct((begin + F.length(p.body)).cast("long").alias("at"), F.when(p.own, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

    return (parts.join(people, "conv_id").withColumn("pieces", pieces)
            .select("conv_id", "perspective", "part",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p.head, p.body)), "").alias("text"),
                    F.aggregate("pieces", nothing, add, lambda s: s.spans).alias("masks")))
