"""Jobs that weigh boundaries by shared area, on made-up tables small enough to check by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from zonal.functions.crs import to_degrees, to_state_plane
from zonal.plans import zones
from zonal.sources.tables import SCHEMAS, read_zones

SLANTED = ("Polygon", 4269, [[[[0.0, 0.0], [2.0, 0.0], [0.0, 2.0], [0.0, 0.0]]]])


def _estimate(geoid, value, year=2023):
    return ("made up", value, geoid[:2], geoid[2:5], geoid[5:], year, dt.datetime(2024, 1, 1), 1)


def test_zones_in_feet_give_the_same_map(spark, small):
    layer = read_zones(spark, small).withColumn("geometry", to_state_plane("geometry"))
    rents = [f"rent_{y}" for y in range(2009, 2024)]
    got = zones.delivered_zone_price_map(spark, small, layer).select("nta_code", "nta_name", *rents)
    want = zones.estimates_zone_price_map(spark, small).select("nta_code", "nta_name", *rents)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    flow = zones.zone_price_map_run(spark, small, zones=layer, slack=0.001).features.drop("geometry")
    assert sorted(flow.collect(), key=repr) == sorted(zones.zone_price_map_run(spark, small).features.drop("geometry").collect(), key=repr)


def test_unknown_coordinate_system_stops(spark):
    layer = spark.createDataFrame([("A", "a", ("Polygon", 9999, SLANTED[2]))], SCHEMAS["zone_boundaries"])
    with pytest.raises(Exception, match="unknown coordinate system: srid 9999"):
        layer.select(to_degrees("geometry")).collect()
