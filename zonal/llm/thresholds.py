"""Bounds on scores, set by every row that has one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: a bound is a whole number of these parts of one; as a power of two it splits scores without rounding
STEPS = 2 ** 14


def least_kept(rows: DataFrame, score: Column, lost: float) -> float | None:
    """The highest bound that at most a share ``lost`` of all scores (0 to 1) lie under; None without scores.

    Rows are counted by step, so what reaches the driver does not grow with them."""
    counts = sorted(tuple(r) for r in rows.select(F.floor(score * STEPS).alias("step")).where("step is not null").groupBy("step").count().collect())
    spare = lost * sum(n for _, n in counts)
    for step, n in counts:
        spare -= n
        if spare < 0:
            return step / STEPS
    return None
