"""Preference formatting: the turns that two conversations share become the prompt, the rest two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(turn: Column) -> Column:
    """One turn as text, between the markers that start and end it."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def completion(turns: Column) -> Column:
    """(text, loss): rendered turns, and the character ranges that the assistant wrote.

    A range covers an assistant turn's text and its end marker; the loss is computed there only.
    """
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("loss"))

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(render(turn))
        begin = state["at"] + F.length(turn["role"]) + 5
        own = F.array(F.struct(begin.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["loss"], own))
                        .otherwise(state["loss"]).alias("loss"))

    return F.struct(F.array_join(F.transform(turns, render), "").alias("text"),
                    F.aggregate(turns, start, step, lambda state: state["loss"]).alias("loss"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Formats pairs of conversations for preference training.

    ``turns`` has pair_id, chosen (true or false), turn, role and text, one row per turn.  Returns,
    per pair_id: prompt (the longest common prefix of turns, rendered once), n_prompt_turns, and
    chosen and rejected, each with text and loss (character ranges to train on).

    Null roles read as ``user``, null texts as empty.  Repeated rows count once; turns with the same
    number are ordered by role and text.  Pairs that lack one side, and rows without a pair_id, a side
    or a turn number, are left out.  Two equal conversations have empty completions.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = (turns.where("pair_id IS NOT NULL AND chosen IS NOT NULL AND turn IS NOT NULL").groupBy("pair_id")
             .agg(F.array_sort(F.collect_set(F.when(F.col("chosen"), row))).alias("a"),
                  F.array_sort(F.collect_set(F.when(~F.col("chosen"), row))).alias("b"))
             .where("size(a) > 0 AND size(b) > 0"))
    differs = F.transform(F.arrays_zip("a", "b"), lambda pair: ~(
        pair["a"]["role"].eqNullSafe(pair["b"]["role"]) & pair["a"]["text"].eqNullSafe(pair["b"]["text"])))
    first = F.array_position(differs, F.lit(True))
    shared = F.when(first > 0, first - 1).otherwise(F.size("a")).cast("int")
    parted = sides.withColumn("n_prompt_turns", shared)
    rest = lambda side: F.slice(side, F.col("n_prompt_turns") + 1, F.size(side))
    return parted.select(
        "pair_id", F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_prompt_turns")), render), "").alias("prompt"),
        "n_prompt_turns", completion(rest("a")).alias("chosen"), completion(rest("b")).alias("rejected"))
