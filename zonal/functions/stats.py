"""Exact quantiles that stay distributed on skewed groups.

Rows are first counted per (group, value), which splits a hot group across
many tasks and collapses repeats; the exact ``percentile`` aggregate then runs
over the weighted distinct values only.  Its buffer per group holds one entry
per distinct value, never one per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., value, _w): the number of rows per group and value."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    count_col: str | None = None,
    values_col: str | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles per group.

    ``probs`` maps output names to probabilities; the value at p sits at
    position p*(n-1) of the sorted non-null values (so p=0.5 averages the
    middle pair).  All-null groups give null.  ``count_col`` receives the row
    count including nulls, ``values_col`` the non-null count.
    """
    w = weighted_values(df, keys, value)
    aggs = [F.percentile(F.col(value), F.lit(p), F.col("_w")).alias(name) for name, p in probs.items()]
    if count_col:
        aggs.append(F.sum("_w").alias(count_col))
    if values_col:
        aggs.append(F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("_w"))), F.lit(0)).cast("long").alias(values_col))
    return w.groupBy(*keys).agg(*aggs)


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median", **counts) -> DataFrame:
    return exact_quantiles(df, keys, value, {out: 0.5}, **counts)
