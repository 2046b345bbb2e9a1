"""The grid spatial join against an independent geometry engine (the JTS
library that ships with Spark), over whole small tables."""

from __future__ import annotations

import pytest

from zonal.operators import spatial
from zonal.plans import boundaries
from zonal.sources.tables import read_tracts, read_zones


def _wkt(g):
    if g is None or not g["coords"]:
        return None
    parts = ["(" + ",".join("(" + ",".join(f"{x!r} {y!r}" for x, y in r) + ")" for r in p) + ")" for p in g["coords"]]
    return "MULTIPOLYGON(" + ",".join(parts) + ")"


def _jts_pairs(spark, folder):
    reader = spark._jvm.org.locationtech.jts.io.WKTReader()
    tracts = {}
    for r in read_tracts(spark, folder).select("GEOID", "geometry").collect():
        w = _wkt(r["geometry"])
        if w:
            tracts[r["GEOID"]] = reader.read(w)
    zones = {}
    for r in read_zones(spark, folder).collect():
        w = _wkt(r["geometry"])
        if w:
            zones[(r["nta_code"], r["nta_name"])] = reader.read(w)
    out = {}
    for g, a in tracts.items():
        env = a.getEnvelopeInternal()
        for k, b in zones.items():
            if env.intersects(b.getEnvelopeInternal()):
                out[(g,) + k] = (bool(a.within(b)), bool(a.relate(b).matches("T********")))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_pairs_and_containment_match_jts(spark, request, which):
    folder = request.getfixturevalue(which)
    truth = _jts_pairs(spark, folder)
    rel = spatial.containment_pairs(read_tracts(spark, folder), read_zones(spark, folder), mode="intersects")
    ours = {(r["GEOID"], r["nta_code"], r["nta_name"]): (r["within"], r["meets"]) for r in rel.collect()}
    assert set(ours) == set(truth)
    assert ours == truth


def test_left_join_keeps_every_tract_once_per_zone(spark, small):
    sj = boundaries.spatial_join_within(spark, small)
    rows = sj.collect()
    assert len(rows) == len(set(tuple(r) for r in rows))
    tracts = {r["GEOID"] for r in read_tracts(spark, small).select("GEOID").collect()}
    assert {r["GEOID"] for r in rows} == tracts
    # a tract without a zone appears once, with a null zone
    for g in {r["GEOID"] for r in rows if r["nta_code"] is None}:
        assert sum(1 for r in rows if r["GEOID"] == g) == 1


def test_join_plan_is_an_equi_join(spark, small):
    u = spatial.prepare(read_tracts(spark, small), ["GEOID"], prefix="u_")
    z = spatial.prepare(read_zones(spark, small), ["nta_code", "nta_name"], prefix="z_")
    plan = spatial.candidate_pairs(u, z)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "_cx" in plan and ("SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan)


def test_point_assignment_includes_boundary_excludes_holes(spark):
    from builders import box

    holed = ("Polygon", 4269, [[box(0, 0, 10, 10)[2][0][0], [[4.0, 4.0], [4.0, 6.0], [6.0, 6.0], [6.0, 4.0], [4.0, 4.0]]]])
    zones = spark.createDataFrame([("H", "holed", holed)], "nta_code string, nta_name string, geometry struct<kind:string,srid:int,coords:array<array<array<array<double>>>>>")
    pts = spark.createDataFrame(
        [("edge", 0.0, 5.0), ("inside", 2.0, 2.0), ("hole", 5.0, 5.0), ("hole_edge", 4.0, 5.0), ("out", 11.0, 1.0)],
        "GEOID string, x double, y double",
    )
    got = {r["GEOID"] for r in spatial.point_zone_matches(pts, zones).collect()}
    assert got == {"edge", "inside", "hole_edge"}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_contains_mode_finds_every_within_pair(spark, request, which):
    folder = request.getfixturevalue(which)
    tracts, zones = read_tracts(spark, folder), read_zones(spark, folder)
    fast = {tuple(r) for r in spatial.within_matches(tracts, zones).collect()}
    full = spatial.containment_pairs(tracts, zones, mode="intersects").where("within")
    assert fast == {tuple(r) for r in full.select("GEOID", "nta_code", "nta_name").collect()}
