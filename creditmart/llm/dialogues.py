"""Training dialogues from every speaker's point of view.

A conversation of several speakers is rendered once for each of them: that
speaker's turns become the assistant's, and are the only ones to learn from; all
others are users with their names. System turns stay as they are.

Long conversations are written in parts of a fixed number of turns, so no task
ever holds a whole conversation of unbounded length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.sources.files import materialize

TURN_END = "<|end|>\n"


def rotate(turns: DataFrame, turns_per_part: int = 64, conversation: str = "conv_id",
           order: str = "turn", speaker: str = "role", text: str = "text",
           system: str = "system") -> DataFrame:
    """One row per conversation, perspective and part.

    Columns: the conversation, ``perspective`` (the speaker shown as assistant),
    ``part`` (from 0), ``rendered`` (the turns of the part in order), ``n_turns``,
    and ``masks``: start and end (characters, end exclusive) of what the
    assistant says in ``rendered``, with the mark that ends its turn.

    A NULL text counts as empty and a NULL speaker as ``unknown``. Turns without
    a number come first; equal numbers are ordered by speaker and text, and
    repeated rows stay. A conversation of system turns only has no perspective
    and gives no row. Rows without a conversation share one without a name.
    """
    said = turns.select(
        F.col(conversation).alias("conv"), F.col(order).alias("at"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("who"),
        F.coalesce(F.col(text), F.lit("")).alias("says"),
        F.monotonically_increasing_id().alias("row"))
    # Parts hold turns of neighbouring numbers. Rows that repeat a number (or have
    # none) beyond the size of a part are dealt over further parts by a stored row
    # number, as their texts may be equal.
    said = materialize(said, "turns")
    crowd = said.groupBy(F.col("conv").alias("c"), F.col("at").alias("a")).agg(
        F.count("*").alias("n")).where(F.col("n") > turns_per_part)
    said = (said.join(crowd, F.col("conv").eqNullSafe(F.col("c")) & F.col("at").eqNullSafe(F.col("a")),
                      "left")
            .withColumn("part", F.floor(F.col("at") / turns_per_part))
            .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("row"),
                                                   F.ceil(F.col("n") / turns_per_part)), F.lit(0))))
    parts = said.groupBy("conv", "part", "slice").agg(
        F.sort_array(F.collect_list(F.struct("at", "who", "says"))).alias("turns"))
    people = said.where(F.col("who") != system).select("conv", F.col("who").alias("perspective")).distinct()
    joined = parts.join(people, parts.conv.eqNullSafe(people.conv)).drop(people.conv)
    own = F.col("perspective")

    def shown(turn):
        head = (F.when(turn.who == system, F.lit("<|system|>\n"))
                .when(turn.who == own, F.lit("<|assistant|>\n"))
                .otherwise(F.concat(F.lit("<|user:"), turn.who, F.lit("|>\n"))))
        return F.struct(head.alias("head"), F.concat(turn.says, F.lit(TURN_END)).alias("body"),
                        ((turn.who == own) & (turn.who != system)).alias("learn"))

    cut = joined.withColumn("shown", F.transform("turns", shown))
    start = F.struct(F.lit(0).cast("bigint").alias("length"),
                     F.array().cast("array<struct<start:bigint,end:bigint>>").alias("masks"))

    def measure(state, turn):
        begin = state.length + F.char_length(turn.head)
        end = begin + F.char_length(turn.body)
        return F.struct(end.alias("length"), F.when(turn.learn, F.concat(state.masks, F.array(
            F.struct(begin.alias("start"), end.alias("end"))))).otherwise(state.masks).alias("masks"))

    return cut.select(
        F.col("conv").alias(conversation), "perspective",
        F.struct("part", "slice").alias("part"),
        F.array_join(F.transform("shown", lambda t: F.concat(t.head, t.body)), "").alias("rendered"),
        F.size("turns").alias("n_turns"),
        F.aggregate("shown", start, measure).masks.alias("masks"))
