"""Positions of regular-expression matches as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "\u0001"
VALUE_MARK = "\u0002"
SPANS = "array<struct<start:int,end:int,value:string>>"


def match_spans(text: Column, pattern: Column | str, value_is_group_2: bool = False) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``, in order.

    Gives ``array<struct<start, end, value>>``; positions count code points from
    0, ``end`` is exclusive.  ``value`` is the whole match, or, with
    ``value_is_group_2``, the second of exactly two groups that make up the match.
    Null text gives null; a pattern must not match control characters.
    """
    clean = F.translate(text, MARK, VALUE_MARK)
    shown = f"$1{VALUE_MARK}$2" if value_is_group_2 else "$0"
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.split(F.regexp_replace(clean, pattern, F.lit(f"{MARK}{shown}{MARK}")), MARK, -1)

    def step(state: Column, part: Column) -> Column:
        inner = F.length(part) - (state["hit"].cast("int") if value_is_group_2 else F.lit(0))
        end = state["at"] + inner
        found = F.substring_index(part, VALUE_MARK, -1) if value_is_group_2 else part
        span = F.array(F.struct(state["at"].alias("start"), end.alias("end"), found.alias("value")))
        return F.struct(
            end.alias("at"),
            (~state["hit"]).alias("hit"),
            F.when(state["hit"], F.concat(state["found"], span)).otherwise(state["found"]).cast(SPANS).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"), F.array().cast(SPANS).alias("found"))
    return F.aggregate(parts, start, step, lambda state: state["found"])
