"""Preference records from pairs of conversations.

A chosen and a rejected conversation share their first turns and then part.  The
longest common run of turns is rendered once as the prompt; the rest of either
side becomes a completion with a mask that covers only what the model should learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def _rendered(messages: Column) -> Column:
    head = lambda m: F.concat(F.lit(TURN_START), m["role"], F.lit(ROLE_END))
    return F.array_join(F.transform(messages, lambda m: F.concat(head(m), m["text"], F.lit(TURN_END))), "")


def _learned(messages: Column, learn: str) -> Column:
    """Character spans [start, stop) of the learner's texts with their end marks."""

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + F.length(m["role"]) + len(TURN_START) + len(ROLE_END)
        end = begin + F.length(m["text"]) + len(TURN_END)
        span = F.array(F.struct(begin.alias("start"), end.alias("stop")))
        return F.struct(end.alias("at"), F.when(m["role"] == learn, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,stop:int>>")
    return F.aggregate(messages, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])


def preference_records(chosen: DataFrame, rejected: DataFrame, learn: str = "assistant", turns_per_row: int = 1024) -> DataFrame:
    """Prompt and masked completions of each pair of conversations.

    Both inputs hold ``conv_id``, ``turn``, ``role`` and ``text``; a pair shares its
    ``conv_id``.  Returns ``conv_id``, ``part``, ``prompt``, ``chosen``,
    ``chosen_mask``, ``rejected`` and ``rejected_mask``.  A mask lists the spans
    [start, stop) of characters to learn.  A row takes up ``turns_per_row`` turns;
    longer conversations go on in the next ``part``, and joining the parts in
    order gives the whole record.

    Turns follow ``turn``, then role and text.  A turn that is repeated exactly
    counts once; null roles and texts count as empty, a null ``turn`` comes first.
    A conversation with no counterpart has an empty prompt.  Other columns are ignored.
    """

    def side(df: DataFrame, bit: int) -> DataFrame:
        return df.select(
            F.col("conv_id").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            F.lit(bit).alias("side"),
        )

    message = ["turn", "role", "text"]
    turns = side(chosen, 1).unionByName(side(rejected, 2)).groupBy("conv_id", *message).agg(F.bit_or("side").alias("side"))
    # Both sides are sorted runs of different messages, so they agree exactly up to the first message that only one of them has.
    here = F.struct(*message)
    parting = turns.groupBy("conv_id").agg(F.min(F.when(F.col("side") != 3, here)).alias("parting"))
    parted = turns.alias("t").join(parting.alias("p"), F.col("t.conv_id").eqNullSafe(F.col("p.conv_id"))).select("t.*", "parting")
    common = F.col("parting").isNull() | (here < F.col("parting"))
    rows = parted.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_row), F.lit(0)).alias("part")).agg(
        F.sort_array(F.collect_list(F.when(common, here))).alias("shared"),
        F.sort_array(F.collect_list(F.when(~common & (F.col("side") != 2), here))).alias("good"),
        F.sort_array(F.collect_list(F.when(~common & (F.col("side") != 1), here))).alias("bad"),
    )
    return rows.select(
        "conv_id",
        "part",
        _rendered(F.col("shared")).alias("prompt"),
        _rendered(F.col("good")).alias("chosen"),
        _learned(F.col("good"), learn).alias("chosen_mask"),
        _rendered(F.col("bad")).alias("rejected"),
        _learned(F.col("bad"), learn).alias("rejected_mask"),
    )
