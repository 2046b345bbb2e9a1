"""The geometry text of maps and collections, worked out by hand for a square, two islands and none (made-up rows)."""

from __future__ import annotations

import json

from builders import CPI, body, box, tract_row, write_tables

from zonal.plans.boundaries import county_feature_collections, load_units
from zonal.plans.params import RunParams
from zonal.plans.zones import all_states_zone_price_map, attach_zone, export_features, stage_counts, zone_price_map

SQUARE = box(0, 0, 2, 1)
ISLANDS = ("MultiPolygon", 4269, [box(0, 0, 1, 1)[2][0], box(3, 0, 4, 1)[2][0]])
AS_JSON = {"A": {"type": "Polygon", "coordinates": SQUARE[2][0]}, "B": {"type": "MultiPolygon", "coordinates": ISLANDS[2]}, "C": None}


def _folder(spark, path):
    import datetime as dt

    when = dt.datetime(2024, 1, 1)
    good = body([("17031000100", "1000"), ("17031000200", "3000"), ("17031000300", "5"), ("17999000100", "8")])
    return write_tables(
        spark, str(path), price_index=list(CPI.items()),
        survey_responses=[(1, 2023, "17", "u1", 200, "application/json", when, good), (2, 2023, "17", "u2", 500, "text/plain", when, "made-up error")],
        tract_boundaries=[tract_row("17031000100", box(0, 0, 1, 1)), tract_row("17031000200", box(1, 0, 2, 1)), tract_row("17031000300", None)],
        zone_boundaries=[("A", "square", SQUARE), ("B", "islands", ISLANDS), ("C", "none", None)])


def test_maps_write_standard_geometry(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    for job in (zone_price_map, all_states_zone_price_map, export_features):
        rows = {r["nta_code"]: r for r in job(spark, folder).collect()}
        assert {c: r["geometry"] and json.loads(r["geometry"]) for c, r in rows.items()} == AS_JSON
        assert [rows[c]["rent_2023"] for c in "ABC"] == [2000, 1000, None]


def test_collections_write_standard_geometry(spark, tmp_path):
    (county,) = county_feature_collections(spark, _folder(spark, tmp_path)).collect()
    shapes = {f["properties"]["GEOID"]: f["geometry"] for f in json.loads(county["collection"])["features"]}
    assert county["features"] == 3 and shapes["17031000100"] == {"type": "Polygon", "coordinates": box(0, 0, 1, 1)[2][0]} and shapes["17031000300"] is None


def test_unmatched_observations_stay(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    params = RunParams(counties=("031",))
    got = sorted((r["geoid"][-3:], r["B25064_001E"], r["nta_code"]) for r in attach_zone(spark, folder, params).collect() if r["nta_code"] != "B")
    assert got == [("100", 1000, "A"), ("200", 3000, "A"), ("300", 5, None)]
    assert load_units(spark, folder, params).count() == 3


def test_every_stage_is_counted(spark, tmp_path):
    counts = {r["stage"]: r["rows"] for r in stage_counts(spark, _folder(spark, tmp_path), RunParams(counties=("031",))).collect()}
    assert counts == {"observations": 3, "units": 3, "zones": 3, "crosswalk": 4, "unmapped_observations": 1, "zone_years": 2, "features": 3, "failed_responses": 1}
