"""Weighted medians against sorting (made-up values)."""

from __future__ import annotations

import random

import pytest

from zonal.functions.selection import weighted_median


def _median(pairs):
    pairs = sorted((v, w) for v, w in pairs if v is not None and w > 0)
    total, upto = sum(w for _, w in pairs), 0
    values = sorted({v for v, _ in pairs})
    for i, v in enumerate(values):
        upto += sum(w for u, w in pairs if u == v)
        if 2 * upto >= total:
            return (v + values[i + 1]) / 2 if 2 * upto == total else v


def test_equals_sorting_also_in_one_huge_group(spark):
    pick = random.Random(1)
    rows = [("huge", pick.lognormvariate(7, 2), pick.randint(1, 10 ** 12)) for _ in range(8000)]
    rows += [(f"g{i}", pick.choice([None, 1.0, 2.0, 2.5, 900.0, -3.0]), pick.choice([0, 1, 1, 2])) for i in range(60) for _ in range(pick.randint(1, 9))]
    rows += [("even", 1.0, 5), ("even", 4.0, 5), ("one", 7.0, 1), ("none", None, 1), ("far", 1e-300, 1), ("far", 1e300, 1), ("far", 2e-300, 1)]
    got = {r["g"]: r["median"] for r in weighted_median(spark.createDataFrame(rows, "g string, v double, w long"), ["g"], "v", "w").collect()}
    groups = {}
    for g, v, w in rows:
        groups.setdefault(g, []).append((v, w))
    want = {g: _median(pairs) for g, pairs in groups.items()}
    assert got == pytest.approx({g: m for g, m in want.items() if m is not None})


def test_no_rows(spark):
    assert weighted_median(spark.createDataFrame([], "g string, v double, w long"), ["g"], "v", "w").count() == 0
