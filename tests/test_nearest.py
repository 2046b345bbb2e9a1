"""Nearest zones against distances of the JTS geometry library that ships with Spark."""

from __future__ import annotations

import pytest
from builders import box, tract_row, write_tables
from test_outlines import jts

from zonal.functions.crs import forward_xy, to_state_plane
from zonal.plans.boundaries import ZONE, nearest_zone
from zonal.sources.tables import read_tracts, read_zones


def _expected(spark, folder, in_no_zone):
    """Distances from every lost tract's point to every zone."""
    from pyspark.sql import functions as F

    zones = {(r["nta_code"], r["nta_name"]): jts(spark, r["g"]["coords"]) for r in read_zones(spark, folder).select(*ZONE, to_state_plane("geometry").alias("g")).collect()
             if r["g"] and r["g"]["coords"]}
    x, y = forward_xy(F.col("INTPTLON").cast("double"), F.col("INTPTLAT").cast("double"))
    out = {}
    for r in read_tracts(spark, folder).select("GEOID", x.alias("x"), y.alias("y")).distinct().collect():
        if r["GEOID"] in in_no_zone:
            point = spark._jvm.org.locationtech.jts.io.WKTReader().read(f"POINT ({r['x']!r} {r['y']!r})")
            away = {z: g.distance(point) for z, g in zones.items()}
            out |= {(r["GEOID"], *z): d for z, d in away.items() if d <= min(away.values()) + 0.01}
    return out


def _found(spark, folder):
    return {tuple(r)[:3]: r["distance"] for r in nearest_zone(spark, folder).collect()}


def test_near_far_and_equal_distances(spark, tmp_path):
    def tract(number, x, y):
        row = list(tract_row(f"17031{number:06}", box(x - 0.01, y - 0.01, x + 0.01, y + 0.01)))
        return (*row[:10], f"{y:+.7f}", f"{x:+.7f}", row[12])

    hollow = [box(-74.4, 40.6, -74.0, 41.0)[2][0][0], box(-74.3, 40.7, -74.1, 40.9)[2][0][0][::-1]]
    rows = [tract(1, -74.2, 40.8), tract(2, -74.35, 40.65), tract(3, -73.0, 41.5), tract(4, -110.0, 33.0), tract(5, -74.0, 40.7)]
    folder = write_tables(spark, str(tmp_path), tract_boundaries=[*rows, rows[0], (*rows[3][:3], "17031000006", *rows[3][4:12], None)], zone_boundaries=[
        ("H", "hollow", ("Polygon", 4269, [hollow])), ("H", None, ("Polygon", 4269, [hollow])), ("F", "far", box(-73.5, 41, -73.4, 41.1)), ("N", "none", None)])
    got = _found(spark, folder)
    lost = {f"17031{n:06}" for n in (1, 3, 4, 5, 6)}  # the second lies in the hollow zone
    assert got == pytest.approx(_expected(spark, folder, lost), abs=1e-3) and {g for g, *_ in got} == lost
    assert got["17031000005", "H", None] == 0 and len([k for k in got if k[0] == "17031000001"]) == 2


def test_landed_layers(spark, small):
    got = _found(spark, small)
    assert got == pytest.approx(_expected(spark, small, {g for g, *_ in got}), abs=1e-3) and got


def test_no_zones(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), tract_boundaries=[tract_row("17031000100", box(0, 0, 1, 1))], zone_boundaries=[])
    assert nearest_zone(spark, folder).count() == 0
