"""Formatting of preference data: one prompt, and a chosen and a rejected completion.

Two conversations that answer the same request share their first turns. The longest common prefix of
turns is rendered once, as the prompt; what follows it in either conversation is a completion. Spans tell
which characters of a completion bear loss: the assistant's words and the mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def _rendered(turns: Column) -> Column:
    """Text of each turn and how many characters of it open the turn."""
    def turn(x: Column) -> Column:
        opening = F.concat(F.lit("<|"), F.coalesce(x["role"], F.lit("")), F.lit("|>\n"))
        return F.struct(
            F.concat(opening, F.coalesce(x["text"], F.lit("")), F.lit(END)).alias("text"), F.length(opening).alias("opening"),
            F.coalesce(x["role"] == "assistant", F.lit(False)).alias("learned"),
        )

    return F.transform(turns, turn)


def _completion(turns: Column) -> Column:
    """A completion's text, and the spans [start, end) of it that bear loss."""
    start = F.struct(F.lit("").alias("text"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def add(done: Column, x: Column) -> Column:
        at = F.length(done["text"])
        span = F.array(F.struct((at + x["opening"]).alias("start"), (at + F.length(x["text"])).alias("end")))
        return F.struct(F.concat(done["text"], x["text"]).alias("text"), F.when(x["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(_rendered(turns), start, add)


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` without ``chosen`` and ``rejected`` (arrays of role and text), formatted.

    Adds ``shared_turns``, ``prompt``, and for either side ``<side>_text`` and ``<side>_spans``. Null
    conversations are empty. If one conversation is the start of the other, its completion is empty; if
    both are equal, both are. ``usable`` marks the pairs in which both completions bear loss. Columns with
    the names of results are replaced; every row is kept.
    """
    made = ["shared_turns", "prompt", "chosen_text", "chosen_spans", "rejected_text", "rejected_spans", "usable"]
    others = [c for c in pairs.columns if c not in ("chosen", "rejected", *made)]
    empty = F.expr("cast(array() as array<struct<role:string,text:string>>)")
    sides = [F.transform(F.coalesce(c, empty), lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias(c) for c in ("chosen", "rejected")]
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    # Beyond the shorter conversation turns meet nulls and differ.
    apart = F.array_position(same, False).cast("int")
    pairs = pairs.select(*others, *sides).withColumn("shared_turns", F.when(apart > 0, apart - 1).otherwise(F.size("chosen")))
    rest = lambda side: _completion(F.slice(side, F.col("shared_turns") + 1, F.size(side)))
    prompt = F.array_join(F.transform(_rendered(F.slice("chosen", F.lit(1), F.col("shared_turns"))), lambda x: x["text"]), "")
    done = pairs.select(*others, "shared_turns", prompt.alias("prompt"), rest("chosen").alias("_c"), rest("rejected").alias("_r"))
    return done.select(
        *others, "shared_turns", "prompt", F.col("_c.text").alias("chosen_text"), F.col("_c.spans").alias("chosen_spans"),
        F.col("_r.text").alias("rejected_text"), F.col("_r.spans").alias("rejected_spans"),
        ((F.size("_c.spans") > 0) & (F.size("_r.spans") > 0)).alias("usable"),
    )


def conversations_of(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, from one row per turn. Repeated rows count once."""
    ordered = F.array_sort(F.collect_set(F.struct("turn", F.struct("role", "text").alias("said"))))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda x: x["said"]).alias("turns"))
