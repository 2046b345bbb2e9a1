"""Long-to-wide pivots of yearly panels."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def present_years(df: DataFrame, year_col: str = "year") -> list[int]:
    """Distinct years present, ascending.  A small action whose result is
    bounded by the number of survey years, not by the data size."""
    return sorted(r[0] for r in df.select(year_col).distinct().collect() if r[0] is not None)


def pivot_years(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    prefix: str,
    years: Sequence[int] | None = None,
    agg: Callable = F.avg,
    year_col: str = "year",
) -> DataFrame:
    """One row per key, one column ``<prefix><year>`` per year, ascending.

    Without ``years`` the columns are the years present in ``df`` (so a year
    without any row has no column); pass ``years`` to fix the schema.  Passing
    the values to ``pivot`` avoids Spark's own distinct-values job and keeps
    the columns in year order."""
    if years is None:
        # the long table is computed once: years are read from the stored
        # copy and the pivot runs over it, instead of planning it twice
        from zonal.session import cut_lineage

        df = cut_lineage(df)
        ys = present_years(df, year_col)
    else:
        ys = list(years)
    wide = df.groupBy(*keys).pivot(year_col, ys).agg(agg(value))
    return wide.select(*keys, *[F.col(str(y)).cast("double").alias(f"{prefix}{y}") for y in ys])
