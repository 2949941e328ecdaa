"""Formats preferred and rejected conversations for preference training.

Two conversations usually agree up to some turn. That part is rendered once as the
prompt; what follows on either side becomes a completion, with the spans that training
should learn from: the assistant's words. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Around each turn: role, text.
OPEN, MIDDLE, CLOSE = "<|", "|>\n", "<|end|>\n"
END = CLOSE.rstrip()
SPANS = "array<struct<start:int,end:int>>"


def turn_lists(turns: DataFrame, name: str) -> DataFrame:
    """Each pair's turns in order, as one list ``name`` of ``(turn, role, text)``."""
    # A text that looks like markup must not open or close a turn: <| becomes <_|, and <_| becomes <__|.
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<(_*)\|", "<_$1|")
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), safe.alias("text"))
    return turns.where("pair_id IS NOT NULL").groupBy("pair_id").agg(F.sort_array(F.collect_set(turn)).alias(name))


def original(text: str) -> Column:
    """A text as it was before it was made safe to render."""
    return F.regexp_replace(text, r"<_(_*)\|", "<$1|")


def header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(MIDDLE))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda x: F.concat(header(x), x["text"], F.lit(CLOSE))), "")


def learned_spans(turns: Column) -> Column:
    """Character ranges of the assistant's texts in ``rendered(turns)``, each with its end mark."""

    def add(seen: Column, turn: Column) -> Column:
        start = seen["end"] + F.length(header(turn))
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), (end + len(END)).alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct((end + len(CLOSE)).alias("end"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as {SPANS})").alias("spans"))
    return F.aggregate(turns, start, add, lambda seen: seen["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One training example for each pair that has turns on both sides.

    Both tables have ``(pair_id, turn, role, text)``. Returns ``pair_id``, the number of
    ``shared_turns``, the ``prompt`` they make, and for either side the completion and
    its mask: character ranges of the completion to learn from. Turns are ordered by
    ``turn``, then role and text; equal rows count once. NULL text is empty, a NULL role is
    the user. Equal conversations give empty completions. A pair is one row, so all of its
    turns must fit into one.
    """
    both = turn_lists(chosen, "c").join(turn_lists(rejected, "r"), "pair_id")
    same = F.zip_with("c", "r", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    both = both.withColumn("shared_turns", shared)
    rest = {x: F.slice(x, F.col("shared_turns") + 1, F.size(x)) for x in ("c", "r")}
    return both.select(
        "pair_id",
        "shared_turns",
        rendered(F.slice("c", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        rendered(rest["c"]).alias("chosen"),
        learned_spans(rest["c"]).alias("chosen_mask"),
        rendered(rest["r"]).alias("rejected"),
        learned_spans(rest["r"]).alias("rejected_mask"),
    )
