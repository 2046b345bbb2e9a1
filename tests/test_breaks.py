"""Breaks in series against trying every split (made-up values)."""

from __future__ import annotations

import random

import numpy as np
import pytest

from zonal.operators.breaks import series_breaks, split_series


def _cost(years, values):
    fit = np.polyfit(years - years[0], values, 1)
    return float(((np.polyval(fit, years - years[0]) - values) ** 2).sum())


def _splits(n, first=0):
    """All ways to cut values from ``first`` on into runs of three or more, as their starts."""
    if n - first >= 3:
        yield [first]
    for j in range(first + 3, n - 2):
        for rest in _splits(n, j):
            yield [first, *rest]


def _series(pick):
    years = sorted(pick.sample(range(2009, 2024), pick.randint(1, 15)))
    level, values = 7.0, []
    for year in years:
        level += pick.choice([0, 0, 0, 0, 0.4, -0.5])
        values.append(level + 0.02 * (year - 2009) + pick.choice([0, pick.gauss(0, 0.03)]))
    return np.array(years, float), np.array(values)


def test_equals_trying_all_splits():
    pick = random.Random(2)
    for _ in range(300):
        years, values = _series(pick)
        tried = [(sum(_cost(years[i:j], values[i:j]) + 0.02 for i, j in zip(s, [*s[1:], len(years)])), s) for s in _splits(len(years))]
        good = [s for cost, s in tried if cost <= min(tried)[0] + 1e-9]
        assert split_series(years, values, 3, 0.02) == (min(good, key=lambda s: (len(s), s)) if good else [])


def test_jump_is_between_lines(spark):
    rows = [("a", y, float(np.log(1000 * (2 if y >= 2015 else 1)))) for y in range(2009, 2024)] + [("b", 2010, 1.0), ("b", 2011, 9.0)]
    got = series_breaks(spark.createDataFrame(rows, "geoid string, year int, value double"), "geoid").collect()
    assert [tuple(r) for r in got] == [("a", 2015, pytest.approx(1.0))]
