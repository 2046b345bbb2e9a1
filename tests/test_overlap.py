"""Shared areas and cuts against the JTS geometry library that ships with Spark (made-up random shapes)."""

from __future__ import annotations

import random

import numpy as np
import pytest
from builders import box, tract_row
from test_slanted_containment import _star, _wkt

from zonal.operators import spatial
from zonal.operators.overlap import area, common_area, cut
from zonal.sources.tables import SCHEMAS


def _arrays(geom):
    return [[np.array(r) for r in part] for part in geom]


@pytest.fixture(scope="module")
def shapes(spark):
    reader = spark._jvm.org.locationtech.jts.io.WKTReader()
    rnd = random.Random(3)
    drawn = [(g, reader.read(_wkt(g))) for g in (_star(rnd) for _ in range(60))]
    return [(g, j) for g, j in drawn if j.isValid()]


def test_common_area_matches_jts(shapes):
    rnd = random.Random(4)
    for _ in range(250):
        (a, x), (b, y) = rnd.choice(shapes), rnd.choice(shapes)
        assert common_area(_arrays(a), _arrays(b)) == pytest.approx(x.intersection(y).getArea(), abs=1e-12)
    for g, x in shapes:
        assert common_area(_arrays(g), _arrays(g)) == pytest.approx(x.getArea(), rel=1e-9)


def test_holes_share_nothing():
    outer, inner = box(0, 0, 10, 10)[2][0][0], box(2, 2, 4, 4)[2][0][0]
    ringed = _arrays([[outer, inner[::-1]]])
    assert area(ringed) == 96
    assert common_area(ringed, _arrays([[inner]])) == 0
    assert common_area(ringed, _arrays(box(3, 3, 5, 5)[2])) == 3


def test_halves_add_up(shapes):
    for g, x in shapes:
        whole = _arrays(g)
        for axis in (0, 1):
            at = float(whole[0][0][:, axis].mean())
            halves = [cut(whole, axis, at, low) for low in (True, False)]
            assert sum(map(area, halves)) == pytest.approx(x.getArea(), rel=1e-9)
            assert all((part[0][:, axis] <= at).all() for part in halves[0])


def test_sizes_far_apart_need_few_cells(spark):
    # two tracts of a degree, and a zone a thousandth of that
    tracts = spark.createDataFrame([tract_row("17031000100", box(0, 0, 1, 1)), tract_row("17031000200", box(1, 0, 2, 1))],
                                   SCHEMAS["tract_boundaries"])
    zones = spark.createDataFrame([("A", "small", box(0.5, 0.5, 0.501, 0.501)), ("B", None, box(0, 0, 2, 1))],
                                  SCHEMAS["zone_boundaries"])
    u, z = spatial.prepare(tracts, ["GEOID"], prefix="u_"), spatial.prepare(zones, ["nta_code", "nta_name"], prefix="z_")
    cells = [spatial._explode_cells(spatial._at_levels_of(u, "u_", z, "z_", 0), "u_"), spatial._own_cells(u, "u_"),
             spatial._explode_cells(spatial._at_levels_of(z, "z_", u, "u_", 1), "z_"), spatial._own_cells(z, "z_")]
    assert sum(c.count() for c in cells) <= 40
    got = {(r["GEOID"][-3:], r["nta_code"], round(r["common"], 9)) for r in spatial.shared_areas(tracts, zones).collect()}
    assert got == {("100", "A", 1e-6), ("100", "B", 1.0), ("200", "B", 1.0)}
