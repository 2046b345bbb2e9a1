"""Unions of touching areas against the JTS geometry library that ships with Spark (made-up shapes)."""

from __future__ import annotations

import random

import numpy as np
import pytest
from builders import box, tract_row, write_tables

from zonal.plans.boundaries import county_outlines


def jts(spark, parts):
    """The shape as JTS reads it."""
    rings = [["(" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + ")" for ring in part] for part in parts]
    return spark._jvm.org.locationtech.jts.io.WKTReader().read("MULTIPOLYGON (" + ", ".join("(" + ", ".join(p) + ")" for p in rings) + ")")


def union(spark, shapes):
    whole = jts(spark, shapes[0])
    for s in shapes[1:]:
        whole = whole.union(jts(spark, s))
    return whole


def _check(spark, got, shapes):
    want, have = union(spark, shapes), jts(spark, got["geometry"]["coords"])
    assert have.isValid() and got["tracts"] == len(shapes)
    assert have.symDifference(want).getArea() == pytest.approx(0, abs=1e-8)
    assert (got["area"], got["perimeter"]) == (pytest.approx(want.getArea()), pytest.approx(want.getLength()))
    assert got["geometry"]["kind"] == ("MultiPolygon" if want.getNumGeometries() > 1 else "Polygon")


def _quilt(seed, plain=False, size=6):
    """Cells of a bent grid; unless ``plain``, each with extra points of its own on straight sides and corners a hair off."""
    pick = random.Random(seed)
    corner = {(i, j): (-87 + 0.1 * (i + pick.uniform(-0.3, 0.3)), 41 + 0.1 * (j + pick.uniform(-0.3, 0.3))) for i in range(size + 1) for j in range(size + 1)}
    cells = []
    for i in range(size):
        for j in range(size):
            if plain:
                ring = [list(corner[c]) for c in ((i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1))]
                cells.append([[ring + ring[:1]]])
                continue
            ring = []
            for (x, y), (u, v) in zip(*(lambda c: (c, c[1:] + c[:1]))([corner[i, j], corner[i + 1, j], corner[i + 1, j + 1], corner[i, j + 1]])):
                ring.append([x + pick.uniform(-3e-10, 3e-10), y])
                for at in sorted(pick.random() for _ in range(pick.choice([0, 0, 3]))):
                    ring.append([x + at * (u - x), y + at * (v - y)])
            cells.append([[ring + ring[:1]]])
    return cells


def test_outlines_equal_jts_union(spark, tmp_path):
    some = {"001": lambda i: i not in (8, 9, 14, 21, 28), "003": lambda i: i % 2}  # holes that touch at corners; stripes and parts
    plain = {county: [c for i, c in enumerate(_quilt(county, True)) if some[county](i)] for county in some}
    counties = {
        **{county: [c for i, c in enumerate(_quilt(county)) if some[county](i)] for county in some},
        "005": [box(0, 0, 2, 2)[2], box(2, 2, 3, 3)[2], box(5, 5, 6, 6)[2]],  # two touch in a point, one stands alone
        "007": [[[box(0, 0, 9, 9)[2][0][0], box(3, 3, 6, 6)[2][0][0][::-1]]], box(3, 3, 6, 6)[2]],  # a hole and what fills it
        "009": [[[box(0, 0, 9, 9)[2][0][0][::-1]]], box(9, 4, 10, 5)[2]],  # a shell stored clockwise
    }
    rows = [tract_row(f"17{county}{i:06}", ("Polygon", 4269, shape)) for county, shapes in counties.items() for i, shape in enumerate(shapes)]
    rows += [rows[3], tract_row("17001999999", None), tract_row("17011000100", None), tract_row("17001999998", ("Polygon", 4269, []))]
    folder = write_tables(spark, str(tmp_path), tract_boundaries=rows)
    got = {r["COUNTYFP"]: r for r in county_outlines(spark, folder).collect()}
    assert set(got) == set(counties)
    for county, shapes in counties.items():
        _check(spark, got[county], plain.get(county, shapes))


def test_outlines_of_the_landed_layer(spark, small):
    tracts = {}
    for r in spark.read.parquet(f"{small}/tract_boundaries.parquet").collect():
        if r["geometry"] and r["geometry"]["coords"]:
            tracts.setdefault((r["STATEFP"], r["COUNTYFP"]), {})[r["GEOID"]] = r["geometry"]["coords"]
    got = {(r["STATEFP"], r["COUNTYFP"]): r for r in county_outlines(spark, small).collect()}
    assert set(got) == set(tracts)
    for county, shapes in tracts.items():
        _check(spark, got[county], list(shapes.values()))


def _side_with_points(a, b, n):
    return [[a[0] + (b[0] - a[0]) * k / n, a[1] + (b[1] - a[1]) * k / n] for k in range(n)]
