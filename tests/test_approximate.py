"""Approximate aggregates stay within their stated tolerances (checked
against exact values computed here)."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from zonal.operators.estimates import current_estimates
from zonal.plans import estimates as E
from zonal.plans import zones as Z
from zonal.sources.tables import read_estimates


def _rank_ok(values, got, p, n):
    """Some occurrence of ``got`` has a 1-based rank r with |r - ceil(p n)| <= 0.01 n + 1."""
    vals = sorted(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_tracts_within_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in read_estimates(spark, folder).collect():
        exact[(r["state"], r["county"], r["year"])].add(r["tract"])
        rows[(r["state"], r["county"], r["year"])] += 1
    for r in E.approx_distinct_tracts(spark, folder).collect():
        k = (r["state"], r["county"], r["year"])
        n = len(exact[k])
        assert abs(r["tracts"] - n) <= (1 if n <= 10 else 0.1 * n)
        assert r["rows"] == rows[k]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_county_quantiles_within_tolerance(spark, request, which):
    folder = request.getfixturevalue(which)
    cur = current_estimates(read_estimates(spark, folder)).where("value is not null")
    groups = defaultdict(list)
    for r in cur.collect():
        groups[(r["state"], r["county"], r["year"])].append(r["value"])
    for r in E.approx_county_quantiles(spark, folder).collect():
        vals = groups[(r["state"], r["county"], r["year"])]
        assert r["n"] == len(vals)
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(vals, r[col], p, len(vals))
        assert r["p10"] <= r["p50"] <= r["p90"]


def test_zone_median_within_tolerance(spark, small):
    rows = Z.current_in_zones(spark, small, None).where("value is not null")
    groups = defaultdict(list)
    for r in rows.collect():
        groups[(r["nta_code"], r["nta_name"], r["year"])].append(r["value"])
    got = Z.approx_zone_median(spark, small).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["nta_code"], r["nta_name"], r["year"])]
        assert r["n"] == len(vals) and _rank_ok(vals, r["median"], 0.5, len(vals))
