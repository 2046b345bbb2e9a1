"""Sudden breaks in short yearly series: the best split into straight runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: splits whose costs differ by less are equally good
TIE = 1e-9


def _line(years: np.ndarray, values: np.ndarray) -> tuple[float, float, float]:
    """Level in the first year, slope and squared residuals of the least-squares line."""
    x, y = years - years.mean(), values - values.mean()
    slope = float(x @ y / (x @ x))
    off = y - slope * x
    return float(values.mean() + slope * (years[0] - years.mean())), slope, float(off @ off)


def split_series(years: np.ndarray, values: np.ndarray, least: int, cost: float) -> list[int]:
    """Where the runs of the best split start.

    It has the least sum of squared residuals plus ``cost`` for each run of at least ``least``
    values; of equally good ones the fewest runs, then the earliest breaks."""
    n = len(years)
    if n < least:
        return []
    residual = {(i, j): _line(years[i:j], values[i:j])[2] + cost for i in range(n) for j in range(i + least, n + 1)}
    rest = [{n: 0.0}]  # rest[k][i]: least cost of k runs from i to the end
    for _ in range(n // least):
        rest.append({i: min(costs) for i in range(n) if (costs := [residual[i, j] + r for j, r in rest[-1].items() if (i, j) in residual])})
    best = min(r[0] for r in rest if 0 in r)
    runs = next(k for k, r in enumerate(rest) if r.get(0, np.inf) <= best + TIE)
    starts, spent = [0], 0.0
    for k in range(runs - 1, 0, -1):
        i = starts[-1]
        j = min(j for j, r in rest[k].items() if (i, j) in residual and spent + residual[i, j] + r <= best + TIE)
        spent += residual[i, j]
        starts.append(j)
    return starts


def series_breaks(series: DataFrame, key: str, least: int = 3, cost: float = 0.02) -> DataFrame:
    """(``key``, ``break_year``, ``jump``) for every break in the series of (``key``, ``year``, ``value``).

    ``value`` is the logarithm of what is measured; ``jump`` is its relative change from
    one run's line to the next, in the break's year.  A series has one value a year."""
    whole = series.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("s")).select(key, "s.year", "s.value")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, years, values in zip(batch[key], batch["year"], batch["value"]):
                years, values = np.asarray(years, float), np.asarray(values, float)
                starts = split_series(years, values, least, cost)
                ends = [*starts[1:], len(years)]
                lines = [(years[i], *_line(years[i:j], values[i:j])[:2]) for i, j in zip(starts, ends)]
                for (first, level, slope), (year, new_level, _) in zip(lines, lines[1:]):
                    rows.append((name, int(year), float(np.expm1(new_level - level - slope * (year - first)))))
            yield pd.DataFrame(rows, columns=[key, "break_year", "jump"])

    return whole.mapInPandas(find, f"`{key}` string, break_year int, jump double")
