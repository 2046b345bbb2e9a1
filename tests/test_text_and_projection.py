"""Estimate parsing, tract keys and the state-plane projection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonal.functions.crs import forward_xy, inverse_lonlat, to_state_plane, to_wgs84
from zonal.functions.text import compose_geoid, estimate_category, parse_estimate


def test_parse_estimate_edge_cases(spark):
    # made-up landed texts, including blanks, decimals, junk and overflow
    cases = [
        (" 1234 ", 1234.0, "number"),
        ("1234.0", 1234.0, "number"),
        ("+5", 5.0, "number"),
        ("-7.5e2", -750.0, "number"),
        ("N/A", None, "invalid"),
        ("", None, "invalid"),
        ("   ", None, "invalid"),
        (None, None, "null"),
        ("12d", None, "invalid"),
        ("NaN", None, "invalid"),
        ("inf", None, "invalid"),
        ("1e999", None, "invalid"),
        ("1_000", None, "invalid"),
        ("-666666666", -666666666.0, "no_estimate"),
        ("-222222222", -222222222.0, "no_estimate"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select("t", parse_estimate("t").alias("v")).select("t", "v", estimate_category("t", "v").alias("c")).collect()
    assert [(r["t"], r["v"], r["c"]) for r in got] == cases


def test_compose_geoid_propagates_null(spark):
    df = spark.createDataFrame([("17", "031", "000100"), ("17", None, "000100")], "state string, county string, tract string")
    assert [r[0] for r in df.select(compose_geoid()).collect()] == ["17031000100", None]


@pytest.mark.parametrize(
    "lon,lat,x,y",
    [
        (-74.0, 40 + 10 / 60, 984250.000, 0.000),
        (-74.0, 40.75, 984250.000, 212521.887),
        (-74.25, 40.5, 914721.932, 121539.394),
        (-73.75, 40.875, 1053388.148, 258162.517),
    ],
)
def test_state_plane_reference_points(spark, lon, lat, x, y):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    fx, fy = forward_xy(F.col("lon"), F.col("lat"))
    r = df.select(fx.alias("x"), fy.alias("y")).first()
    assert r["x"] == pytest.approx(x, abs=1e-3)
    assert r["y"] == pytest.approx(y, abs=1e-3)
    bx, by = inverse_lonlat(F.lit(r["x"]), F.lit(r["y"]))
    back = df.select(bx.alias("lon"), by.alias("lat")).first()
    assert abs(back["lon"] - lon) < 1e-9 and abs(back["lat"] - lat) < 1e-9


def test_round_trip_of_every_tract(spark, small):
    tracts = spark.read.parquet(f"{small}/tract_boundaries.parquet")
    fwd = tracts.select("GEOID", "geometry", to_state_plane("geometry").alias("p"))
    back = fwd.select(
        "GEOID", F.flatten(F.flatten("geometry.coords")).alias("a"), to_wgs84("p").alias("g"), F.col("p.srid").alias("fwd_srid")
    )
    back = back.select("a", F.flatten(F.flatten("g.coords")).alias("b"), F.col("g.srid").alias("back_srid"), "fwd_srid")
    err = back.select(
        F.aggregate(
            F.arrays_zip("a", "b"), F.lit(0.0),
            lambda acc, z: F.greatest(acc, F.abs(z["a"][0] - z["b"][0]), F.abs(z["a"][1] - z["b"][1])),
        ).alias("e")
    )
    assert err.agg(F.max("e")).first()[0] < 1e-9
    srids = {tuple(r) for r in back.select("back_srid", "fwd_srid").distinct().collect()}
    assert srids <= {(4326, 2263), (None, None)}
