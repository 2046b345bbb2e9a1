"""Boundary queries against results derived from JTS (ships with Spark)."""

from __future__ import annotations

from collections import defaultdict

import pytest

from zonal.plans import boundaries as B
from zonal.sources.tables import read_tracts, read_zones


def _wkt(g):
    if g is None or not g["coords"]:
        return None
    parts = ["(" + ",".join("(" + ",".join(f"{x!r} {y!r}" for x, y in r) + ")" for r in p) + ")" for p in g["coords"]]
    return "MULTIPOLYGON(" + ",".join(parts) + ")"


@pytest.fixture(scope="module", params=["small", "odd"])
def truth(request, spark):
    folder = request.getfixturevalue(request.param)
    jts = spark._jvm.org.locationtech.jts
    reader = jts.io.WKTReader()
    factory = jts.geom.GeometryFactory()
    tracts, points, areas, all_ids = {}, {}, {}, set()
    for r in read_tracts(spark, folder).collect():
        all_ids.add(r["GEOID"])
        areas[r["GEOID"]] = (r["ALAND"], r["AWATER"])
        points[r["GEOID"]] = factory.createPoint(jts.geom.Coordinate(float(r["INTPTLON"]), float(r["INTPTLAT"])))
        w = _wkt(r["geometry"])
        if w:
            tracts[r["GEOID"]] = reader.read(w)
    zones, zone_rows = {}, {}
    for r in read_zones(spark, folder).collect():
        key = (r["nta_code"], r["nta_name"])
        w = _wkt(r["geometry"])
        zone_rows[key] = w is None
        if w:
            zones[key] = reader.read(w)
    within, overlap, point_in = defaultdict(set), defaultdict(set), defaultdict(set)
    for g, a in tracts.items():
        for k, b in zones.items():
            if not a.getEnvelopeInternal().intersects(b.getEnvelopeInternal()):
                continue
            if a.within(b):
                within[g].add(k)
            if a.relate(b).matches("T********"):
                overlap[g].add(k[0])
    for g, p in points.items():
        for k, b in zones.items():
            if b.covers(p):
                point_in[g].add(k)
    return folder, dict(tracts=tracts, zones=zone_rows, within=within, overlap=overlap, point_in=point_in,
                        areas=areas, all_ids=all_ids)


def test_units_in_no_zone(spark, truth):
    folder, t = truth
    want = {g: len(t["overlap"][g]) for g in t["tracts"] if not t["within"][g]}
    assert {r["GEOID"]: r["overlapping_zones"] for r in B.units_in_no_zone(spark, folder).collect()} == want


def test_units_in_many_zones(spark, truth):
    folder, t = truth
    want = {}
    for g, ks in t["within"].items():
        codes = sorted({k[0] for k in ks})
        if len(codes) >= 2:
            want[g] = (codes, len(codes))
    got = {r["GEOID"]: (r["zones"], r["n_zones"]) for r in B.units_in_many_zones(spark, folder).collect()}
    assert got == want


def test_empty_zones(spark, truth):
    folder, t = truth
    held = {k for ks in t["within"].values() for k in ks}
    want = {k: null for k, null in t["zones"].items() if k not in held}
    got = {(r["nta_code"], r["nta_name"]): r["null_geometry"] for r in B.empty_zones(spark, folder).collect()}
    assert got == want


def test_land_area_by_zone(spark, truth):
    folder, t = truth
    acc = defaultdict(lambda: [0, 0, 0])
    for g, ks in t["within"].items():
        for k in ks:
            acc[k][0] += 1
            acc[k][1] += t["areas"][g][0]
            acc[k][2] += t["areas"][g][1]
    got = {(r["nta_code"], r["nta_name"]): [r["tracts"], r["aland"], r["awater"]] for r in B.land_area_by_zone(spark, folder).collect()}
    assert got == dict(acc)


def test_interior_point_assignment(spark, truth):
    folder, t = truth
    want = set()
    for g in t["all_ids"]:
        ks = t["point_in"].get(g) or {(None, None)}
        want |= {(g,) + k for k in ks}
    assert {tuple(r) for r in B.interior_point_assignment(spark, folder).collect()} == want
