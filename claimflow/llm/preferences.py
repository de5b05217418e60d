"""Formatting pairs of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(side: DataFrame, name: str, id_col: str) -> DataFrame:
    """Each conversation's turns in order; exact repeats of a turn count once."""
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return side.groupBy(F.col(id_col).alias("_id")).agg(F.array_sort(F.collect_set(turn)).alias(name))


def _rendered(turn: Column) -> Column:
    """One turn in the template; markers inside the text are broken up so they can't end it."""
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), safe(turn["role"]), F.lit("|>\n"), safe(turn["text"]), F.lit("<|end|>\n"))


def _completion(turns: Column, role: str) -> Column:
    """Text and mask of the turns: character ranges of what ``role`` says, its end marker included."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.char_length(_rendered(turn))
        start = state["at"] + F.char_length(turn["role"]) + 5
        span = F.array(F.struct(start.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return F.aggregate(turns, empty, add)["mask"]


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", role: str = "assistant") -> DataFrame:
    """One training pair per conversation id found on both sides.

    Both inputs have ``id_col``, ``turn``, ``role`` and ``text``. The longest
    run of first turns with equal role and text is the prompt, rendered once.
    The turns after it are the two completions. Returns the id,
    ``prompt_turns``, ``prompt``, ``chosen``, ``rejected``, their masks
    (``chosen_mask``, ``rejected_mask``: character ranges to train on, those
    that ``role`` says) and ``usable`` (both masks have a range).

    A null role counts as ``user``, a null text as empty, a null turn comes
    first. Turns repeated exactly count once; turns that share a number are
    ordered by role and text. Ids on one side only, and null ids, give no row.
    Other columns are ignored.
    """
    both = _turns(chosen, "_a", id_col).join(_turns(rejected, "_b", id_col), "_id")
    shorter = F.least(F.size("_a"), F.size("_b"))
    differs = F.zip_with("_a", "_b", lambda a, b: ~(a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])))
    first = F.array_position(differs, True)
    shared = F.when(first > 0, first - 1).otherwise(shorter).cast("int")
    text = lambda turns: F.array_join(F.transform(turns, _rendered), "")
    out = both.withColumn("_n", shared)
    rest = lambda c: F.slice(F.col(c), F.col("_n") + 1, F.greatest(F.size(c) - F.col("_n"), F.lit(0)))
    out = out.withColumns({"_c": rest("_a"), "_r": rest("_b")})
    out = out.select(
        F.col("_id").alias(id_col),
        F.col("_n").alias("prompt_turns"),
        text(F.slice("_a", F.lit(1), F.col("_n"))).alias("prompt"),
        text(F.col("_c")).alias("chosen"),
        text(F.col("_r")).alias("rejected"),
        _completion(F.col("_c"), role).alias("chosen_mask"),
        _completion(F.col("_r"), role).alias("rejected_mask"),
    )
    return out.withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))
